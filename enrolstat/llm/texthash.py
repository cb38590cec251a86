"""Vectorised hashes of the words and word shingles of a batch of texts.

The functions run inside Spark tasks on one Arrow batch at a time.  A word is
a run of bytes that are no separators; A-Z count as a-z.  Hashes have 64 bits
and are the same on every machine, so tasks can exchange them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.Generator(np.random.PCG64(20240501))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _RNG.integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)
_TURN = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

WHITE_SPACE = bytes([32, *range(9, 14)])
# Every ASCII character but letters and digits; used where punctuation is noise.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

# Texts are hashed in slices of about this many bytes, which bounds the
# working arrays to some twenty megabytes unless a single text is longer.
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: first row, bytes, and where each row starts
    (with the end of the last).  A null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        yield row, raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def text_slices(texts: pa.Array, size: int) -> Iterator[tuple[int, list[str]]]:
    """Some texts of a string column at a time, about ``size`` bytes, with the
    first one's row number.  A null counts as an empty text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
        yield row, [t or "" for t in texts.slice(row, stop - row).to_pylist()]
        row = stop


def words(data: np.ndarray, rows: np.ndarray, separators: bytes = WHITE_SPACE,
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word in a slice, and where each row's words
    start (with the end of the last)."""
    part_of_word = np.ones(256, bool)
    part_of_word[list(separators)] = False
    value = np.where(part_of_word, _BYTE, np.uint64(0))
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(rows), np.int64)
    inside = part_of_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = rows[:-1][rows[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts, np.zeros(len(rows), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    factor = _PLACE[place & 1023]
    far = np.flatnonzero(place >= len(_PLACE))
    factor[far] = mix(place[far].astype(np.uint64)) | np.uint64(1)
    hashes = np.add.reduceat(value[data[starts[0]:]] * factor, starts - starts[0])
    return mix(hashes), starts, np.searchsorted(starts, rows)


def word_beginnings(data: np.ndarray, rows: np.ndarray, starts: np.ndarray, lengths: range,
                    separators: bytes = WHITE_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, which words have at least that many bytes, and the hash
    of their first ones.  ``starts`` are the words' first bytes."""
    value = _BYTE.copy()
    value[list(separators)] = 0
    end = rows[np.searchsorted(rows, starts, "right")]
    which = np.arange(len(starts))
    total = np.zeros(len(starts), np.uint64)
    for k in range(max(lengths) + 1 if lengths else 0):
        if k in lengths:
            yield which, mix(total + np.uint64(k))
        long = starts + k < end
        which, starts, end, total = which[long], starts[long], end[long], total[long]
        here = value[data[starts + k]]
        inside = here > 0
        which, starts, end = which[inside], starts[inside], end[inside]
        total = total[inside] + here[inside] * _PLACE[k]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _TURN[k % 64]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    for row, data, rows in byte_slices(texts):
        hashes, _, at = words(data, rows)
        runs = windows(hashes, size)
        for k in range(len(rows) - 1):
            a, b = at[k], at[k + 1]
            if b - a >= size:
                yield row + k, np.unique(runs[a:b - size + 1])
            else:
                yield row + k, windows(hashes[a:b], int(b - a)) if b > a else runs[:0]
