"""Packing of tokenized documents into training sequences of several lengths.

Every partition packs its own documents, so nothing is shuffled.  Documents
are routed to tiers by length: a document of 300 tokens goes to the 512-token
tier.  From the longest tier down, each document opens a window of its tier;
the gap behind it is filled with the longest documents of shorter tiers that
fit, and what is then still open with a part cut from the next one.  Windows
are therefore full, and since their lengths are powers of two none is padded.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from enrolstat.llm.tokens import WordTokens, encoded

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, window long, step_id long")

# Documents wait in the pool of a task until it holds this many tokens.
POOL_TOKENS = 1_000_000

Piece = tuple[int, int, int, int | None, int, bytes]


class Packer:
    """Packs the documents of one partition; a piece is (length, serial number,
    start, doc_id, document's tokens, ids)."""

    def __init__(self, partition: int, windows: tuple[int, ...], step_tokens: int):
        self.windows = sorted(windows, reverse=True)
        self.step_tokens = step_tokens
        self.first = partition << 32
        self.sequences = count()
        self.serial = count()
        self.filled: dict[int, int] = {}
        self.pool: list[Piece] = []
        self.pooled = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Full windows of a long document leave at once; its rest is pooled."""
        total, longest = len(ids) // 4, self.windows[0]
        start = 0
        while total - start >= longest:
            self._emit(longest, [(longest, 0, start, doc_id, total, ids[4 * start:4 * (start + longest)])])
            start += longest
        if start < total:
            self.pool.append((total - start, next(self.serial), start, doc_id, total, ids[4 * start:]))
            self.pooled += total - start
        if self.pooled >= POOL_TOKENS:
            self.pack()

    def pack(self) -> None:
        """Fill windows, tier by tier, until what is left cannot fill one."""
        pool, left = sorted(self.pool), self.pooled
        for window, shorter in zip(self.windows, [*self.windows[1:], 0]):
            while left >= window and pool[-1][0] > shorter:
                piece = pool.pop()
                if piece[0] > window:     # too little was left for a window of its tier
                    piece, rest = self._cut(piece, window)
                    insort(pool, rest)
                content, gap = [piece], window - piece[0]
                while gap:
                    at = bisect_right(pool, gap, key=lambda p: p[0])
                    if at and (pool[at - 1][0] > gap // 2 or at == len(pool)):
                        piece = pool.pop(at - 1)
                    else:
                        piece, rest = self._cut(pool.pop(at), gap)
                        insort(pool, rest)
                    content.append(piece)
                    gap -= piece[0]
                self._emit(window, content)
                left -= window
        self.pool, self.pooled = pool, left

    def finish(self) -> None:
        """Cut what is left at the end into ever smaller powers of two."""
        self.pack()
        rest = self.pool[::-1]
        left = sum(p[0] for p in rest)
        while left:
            window = min(self.windows[0], 1 << (left.bit_length() - 1))
            content, gap = [], window
            while gap:
                piece = rest.pop()
                if piece[0] > gap:
                    piece, tail = self._cut(piece, gap)
                    rest.append(tail)
                content.append(piece)
                gap -= piece[0]
            self._emit(window, content)
            left -= window
        self.pool = []

    def _cut(self, piece: Piece, length: int) -> tuple[Piece, Piece]:
        size, serial, start, doc_id, total, ids = piece
        return ((length, serial, start, doc_id, total, ids[:4 * length]),
                (size - length, serial, start + length, doc_id, total, ids[4 * length:]))

    def _emit(self, window: int, content: list[Piece]) -> None:
        """One sequence.  Its training step has sequences of one length only,
        and as many of them as make up the step's tokens."""
        sequence = self.first + next(self.sequences)
        at = self.filled.get(window, 0)
        self.filled[window] = at + window
        step = self.first + (at // self.step_tokens << 12) + window
        offset = 0
        for length, _, start, doc_id, total, ids in content:
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, sequence, offset, window, step))
            offset += length

    def take(self) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PIECES.split(", ")]
        if self.rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*self.rows)], names)
        self.rows = []


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1,
                   windows: tuple[int, ...] = (2048, 1024, 512, 256),
                   step_tokens: int = 1 << 19) -> DataFrame:
    """Where each token of ``documents`` (doc_id, text) lies in the sequences.

    A document is its text's ids, without added tokens, and ``end_id``; a null
    or empty text has the end id only, and a repeated row is packed again.
    Each result row is a piece of a document: its place in the document
    (``start``, ``length``, ``doc_tokens``), the CRC-32 of its ids, its place
    in a sequence (``sequence_id``, ``offset``), the sequence's length
    (``window``) and the training step to use it in (``step_id``): the
    sequences of a step have one length, and full steps have equally many
    tokens.  Other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTokens(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId(), windows, step_tokens)
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded(batch["text"], known)):
                packer.add(doc_id, b"".join(ids)[len(known.line_break):] + end)
            yield from packer.take()
        packer.finish()
        yield from packer.take()
        del known, packer
        pa.system_memory_pool().release_unused()   # the worker process lives on

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
