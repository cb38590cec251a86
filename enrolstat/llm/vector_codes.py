"""Short codes for vectors, from codebooks learned in exact whole numbers.

Vectors become whole numbers and are cut into parts.  Each part has a codebook
of up to 256 entries and is coded by its nearest one.  Matrix products find it:
the fast routines for them work in doubles, which hold whole numbers below
2**53 only, so numbers are split into limbs small enough that no product sum
goes beyond that, and the products of the limbs are put together again as
integers.  Results are therefore the same on every machine, in any order of
rows, and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = (1 << 63) - 1
# Rows whose distances to all entries a task holds at once.
_ROWS = 4096


def limb_bits(width: int) -> int:
    """Bits of a limb, so that ``width`` products of two limbs add up to at most 2**53."""
    return (53 - max(width - 1, 1).bit_length()) // 2


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Doubles that give ``numbers`` (integers of any size) when limb k is
    multiplied by 2**(k * bits) and all are added; none is beyond 2**bits."""
    found = []
    while numbers.size and np.abs(numbers).max() > 1 << bits:
        found.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*found, numbers.astype(np.float64)]


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every entry, all of whole numbers.

    The result has 64-bit integers if all distances fit, else Python's own.
    """
    width = rows.shape[1]
    reach = sum(int(np.abs(m).max()) if m.size else 0 for m in (rows, entries))
    if 2 * width * reach ** 2 > LONGEST:
        rows, entries = rows.astype(object), entries.astype(object)
    else:
        rows, entries = rows.astype(np.int64), entries.astype(np.int64)
    bits = limb_bits(width)
    products = np.zeros((len(rows), len(entries)), rows.dtype)
    right = limbs(entries, bits)
    for i, x in enumerate(limbs(rows, bits)):
        for j, y in enumerate(right):
            products += (x @ y.T).astype(np.int64).astype(rows.dtype) << bits * (i + j)
    return (rows * rows).sum(axis=1)[:, None] - 2 * products + (entries * entries).sum(axis=1)[None, :]


@dataclass(frozen=True)
class Codebooks:
    """For each part of a vector, its entries as rows of whole numbers."""

    parts: list[np.ndarray]
    dimension: int
    scale: int

    @property
    def cuts(self) -> list[int]:
        return [self.dimension * k // len(self.parts) for k in range(len(self.parts) + 1)]

    def split(self, vectors: pa.Array) -> Iterator[list[np.ndarray]]:
        """The parts of some vectors at a time, as whole numbers."""
        flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
        every = flat.reshape(len(vectors), self.dimension)
        for at in range(0, len(every), _ROWS):
            whole = np.floor(every[at:at + _ROWS] * self.scale)
            small = not whole.size or np.abs(whole).max() < 1 << 62
            whole = whole.astype(np.int64) if small else np.frompyfunc(int, 1, 1)(whole)
            yield [whole[:, a:b] for a, b in zip(self.cuts, self.cuts[1:])]

    def decode(self, code: str) -> np.ndarray:
        """The vector that a code stands for, in the units of the input."""
        places = bytes.fromhex(code)
        return np.concatenate([p[k] for p, k in zip(self.parts, places)]).astype(np.float64) / self.scale


def usable(vector: Column, scale: int) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float("inf"))),
                      F.lit(False))


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry moved to the mean, rounded down, of the parts nearest to it.

    A task adds up its parts by limbs, so sums of any size stay exact; Spark adds
    up those sums, and only one sum per component of an entry reaches the driver.
    """
    bits = 24
    schema = "part int, entry int, place int, limb int, total long"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for split in books.split(batch.column(0)):
                for part, (rows, entries) in enumerate(zip(split, books.parts)):
                    nearest = squared_distances(rows, entries).argmin(axis=1)
                    member = (nearest == np.arange(len(entries))[:, None]).astype(np.float64)
                    counted = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
                    for limb, x in enumerate(limbs(counted, bits)):
                        found = (member @ x).astype(np.int64)
                        totals[part, limb] = totals.get((part, limb), 0) + found
        for (part, limb), total in totals.items():
            entry, place = np.nonzero(total)
            same = [np.full(len(entry), k, np.int32) for k in (part, limb)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (same[0], entry.astype(np.int32), place.astype(np.int32), same[1],
                                       total[entry, place])], ["part", "entry", "place", "limb", "total"])

    sums = [np.zeros((len(p), p.shape[1] + 1), object) for p in books.parts]
    added = vectors.mapInArrow(add_up, schema).groupBy("part", "entry", "place", "limb").agg(F.sum("total").alias("total"))
    for r in added.toLocalIterator():
        sums[r["part"]][r["entry"], r["place"]] += r["total"] << bits * r["limb"]
    moved = [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), p) for s, p in zip(sums, books.parts)]
    return Codebooks(moved, books.dimension, books.scale)


def fit_codebooks(vectors: DataFrame, entries: int = 256, parts: int = 4, rounds: int = 4,
                  scale: int = 1024) -> Codebooks | None:
    """Codebooks learned from all ``vectors`` (vec_id, embedding); none if no vector is usable.

    A component x becomes floor(scale * x).  The codebooks start as the parts of
    the usable vectors with the smallest ids and are improved ``rounds`` times.
    An entry that no part is nearest to stays.  Where vectors differ in length,
    the most common length counts (of equals, the greatest), and other vectors
    are left out.  A dimension that ``parts`` does not divide gives parts that
    differ by one component.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a part's code has two hex digits, for 1 to 256 entries")
    good = vectors.where(usable(F.col("embedding"), scale))
    lengths = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if lengths is None:
        return None
    good = good.where(F.size("embedding") == lengths["n"]).select("vec_id", "embedding")
    first = good.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    shape = Codebooks([np.zeros((0, 0), object)] * parts, lengths["n"], scale)
    pieces = list(shape.split(pa.array([r["embedding"] for r in first], pa.list_(pa.float64()))))
    books = Codebooks([p.astype(object) for p in pieces[0]], lengths["n"], scale)
    for _ in range(rounds):
        books = _improved(good.select("embedding"), books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with ``code``, two hex digits for each part, and ``error``, the
    squared distance in whole numbers, instead of ``embedding``.

    Ties go to the entry that comes first.  Vectors that are not usable or have
    another dimension are left out.  An error too large for a long is given as
    the largest long.  Other columns stay, but for their own ``code`` and ``error``.
    """
    kept = [c for c in vectors.columns if c.lower() not in ("embedding", "code", "error")]
    ready = vectors.where(usable(F.col("embedding"), books.scale) & (F.size("embedding") == books.dimension))

    @F.arrow_udf("code string, error long")
    def nearest(embeddings: pa.Array) -> pa.Array:
        codes, errors = [], []
        for split in books.split(embeddings):
            found = [squared_distances(rows, entries) for rows, entries in zip(split, books.parts)]
            places = [d.argmin(axis=1) for d in found]
            text = np.stack(places, axis=1).astype(np.uint8).tobytes().hex()
            step = 2 * len(places)
            codes += [text[k:k + step] for k in range(0, len(text), step)]
            least = [d[np.arange(len(d)), p].tolist() for d, p in zip(found, places)]
            errors += [min(sum(e), LONGEST) for e in zip(*least)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, pa.int64())],
                                          ["code", "error"])

    return ready.select(*kept, nearest("embedding").alias("_found")).select(*kept, "_found.code", "_found.error")
