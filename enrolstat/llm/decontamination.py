"""Benchmark passages in documents, also in another order, by string tiling.

Runs of neighbouring words tell which documents share something with which
benchmark items.  For each such pair the longest common run is marked in both
texts, then the longest one that touches no marked word, and so on.  The share of
the item's words that end up marked tells how much of it the document gives away,
in whatever order.  Common runs are found by their Karp-Rabin hashes, which need no
more memory than the texts, however often these repeat themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolstat.llm.texthash import NOT_ALPHANUMERIC, byte_slices, windows, words

# Benchmark text in one lookup table; a larger benchmark has several.
BLOCK_CHARS = 20_000_000

_BASE = 0x9E3779B97F4A7C15

OVERLAPS = "array<struct<item_id: long, coverage: double, tiles: int>>"


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()))


class _Runs:
    """The words of a text, by their hashes, and which of them are marked."""

    def __init__(self, hashes: np.ndarray):
        self.words = hashes
        powers, back = (np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), pow(_BASE, way, 1 << 64), np.uint64)])
                        for way in (1, -1))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
        self.back = back
        self.marked = np.zeros(len(hashes), bool)

    def free(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` unmarked words, and where they start."""
        before = np.concatenate([[0], np.cumsum(self.marked)])
        at = np.flatnonzero(before[length:] == before[:len(before) - length])
        return (self.sums[at + length] - self.sums[at]) * self.back[at], at


def tile(document: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Longest-first, non-overlapping matches (start, start in item, length) of at
    least ``shortest`` words, which are given by their hashes.

    Of equally long matches, the first in the item goes first, with the first free
    place in the document.
    """
    text, wanted, tiles = _Runs(document), _Runs(item), []
    longest = min(len(document), len(item))
    while longest >= shortest:
        low = shortest - 1          # the longest length that is known to match
        while low < longest:
            middle = (low + longest + 1) // 2
            if np.isin(wanted.free(middle)[0], text.free(middle)[0]).any():
                low = middle
            else:
                longest = middle - 1
        if longest < shortest:
            break
        hashes, at = text.free(longest)
        order = np.argsort(hashes, kind="stable")
        hashes, at = hashes[order], at[order]
        runs, item_at = wanted.free(longest)
        first, end = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, "right")
        tried: dict[int, int] = {}
        for j, a, b in zip(item_at.tolist(), first.tolist(), end.tolist()):
            if a == b or wanted.marked[j:j + longest].any():
                continue
            k = tried.get(a, a)
            while k < b and text.marked[at[k]:at[k] + longest].any():
                k += 1
            if k < b:
                i = int(at[k])
                tiles.append((i, j, longest))
                text.marked[i:i + longest] = wanted.marked[j:j + longest] = True
            tried[a] = k
        longest -= 1
    return tiles


def benchmark_overlaps(text: Column, benchmark: DataFrame, threshold: float = 0.5,
                       shortest: int = 5) -> Column:
    """The benchmark items of which a whole text covers at least ``threshold``.

    ``benchmark`` has item_id and text.  Matches have at least ``shortest``
    words; case and punctuation do not count.  An item of fewer words is found where
    all of them follow each other.  One that is null or has no words is never found,
    and a null or empty text covers nothing.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = [_overlaps(text, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow(),
                       threshold, shortest) for k in range(blocks)]
    return found[0] if blocks == 1 else F.concat(*found)


def _overlaps(text: Column, items: pa.Table, threshold: float, shortest: int) -> Column:
    ids, found = items["item_id"].to_pylist(), []
    for _, data, rows in byte_slices(_lower(items["text"])):
        hashes, _, at = words(data, rows, NOT_ALPHANUMERIC)
        found += [hashes[a:b] for a, b in zip(at[:-1], at[1:])]
    sizes = np.array([len(w) for w in found])
    # By length of their runs: those in any item, and how often each item has them.
    seeds = {}
    for length in range(1, shortest + 1):
        own = [k for k, n in enumerate(sizes) if min(n, shortest) == length]
        runs = [np.unique(windows(found[k], length), return_counts=True) for k in own]
        if own:
            run, times = (np.concatenate(x) for x in zip(*runs))
            order = np.argsort(run, kind="stable")
            seeds[length] = run[order], np.repeat(own, [len(r) for r, _ in runs])[order], times[order]

    def shared(hashes: np.ndarray, length: int) -> np.ndarray:
        """Items that enough runs of a text are also in to reach the threshold."""
        run, item, times = seeds[length]
        own = np.unique(windows(hashes, length))
        first, end = np.searchsorted(run, own), np.searchsorted(run, own, "right")
        many = end - first
        place = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        most = np.bincount(item[place], times[place], len(sizes)) * length
        return np.flatnonzero((most >= threshold * sizes) & (most > 0))

    @F.arrow_udf(OVERLAPS)
    def overlaps(texts: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(texts))]
        for row, data, rows in byte_slices(_lower(texts)) if seeds else ():
            hashes, _, at = words(data, rows, NOT_ALPHANUMERIC)
            for length, (run, _, _) in seeds.items():
                runs = windows(hashes, length)
                met = np.flatnonzero(run[np.minimum(np.searchsorted(run, runs), len(run) - 1)] == runs)
                for k in np.unique(np.searchsorted(at, met, "right") - 1):
                    own = hashes[at[k]:at[k + 1]]
                    for item in shared(own, length):
                        tiles = tile(own, found[item], length)
                        coverage = sum(n for _, _, n in tiles) / int(sizes[item])
                        if tiles and coverage >= threshold:
                            out[row + k].append({"item_id": ids[item], "coverage": coverage, "tiles": len(tiles)})
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()),
                                                 ("tiles", pa.int32())])))

    return overlaps(text)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row for each document and benchmark item that it gives away: doc_id,
    item_id, the share of the item's words and the number of passages."""
    found = benchmark_overlaps(F.col("text"), benchmark, threshold)
    return documents.select("doc_id", "text").select("doc_id", F.inline(found))
