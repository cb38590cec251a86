"""Groups of documents whose word shingles overlap, found without a miss.

Two sets whose Jaccard similarity reaches the threshold share at least one of
their first few shingles in any common order.  Documents meet on those, and
those of like size are laid out in tiles.  In a tile, a bitmap that records for
each bit whether an odd number of shingles hash to it bounds the overlap of two
sets from above.  Only sets that pass are put together and compared exactly.
Equal sets count as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolstat.llm.texthash import shingle_sets
from enrolstat.operators.components import connected_components
from enrolstat.operators.joins import broadcast_if_small
from enrolstat.session import materialize

# Documents whose shingles tell which ones are common; it only affects speed.
SAMPLE_ROWS = 10_000
COMMON_IN_SAMPLE = 8
MOST_COMMON = 1_000_000

# Copies of a set stay in place if they are one in so many of all documents.
MOST_COPIED = 10_000

# A group with more sets than this is split into blocks, compared two by two.
BLOCK_ROWS = 1024

SETS = "row_key long, doc_id long, n_shingles long, set_key long, first array<long>, bitmap binary"


def _bitmap(shingles: np.ndarray) -> bytes:
    """Parity bits, at least two for each shingle."""
    width = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _fold(bits: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps as narrower ones: halves add up bit by bit."""
    while bits.shape[1] > width:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def _like(sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes (the smaller one first) can be similar."""
    return 100 * sizes >= percent * others


class _Bitmaps:
    """Bitmaps of several widths, by row."""

    def __init__(self, bitmaps: list[bytes]):
        lengths = np.array([len(b) for b in bitmaps])
        self.width = lengths
        self.place = np.zeros(len(bitmaps), np.int64)
        self.of_width = {}
        for width in np.unique(lengths):
            own = np.flatnonzero(lengths == width)
            self.place[own] = np.arange(len(own))
            self.of_width[width] = np.frombuffer(b"".join(bitmaps[k] for k in own), np.uint64).reshape(len(own), -1)

    def can_overlap(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
        """Whether the bound on the overlap of rows a and b lets them be similar."""
        odd = np.zeros(len(a), np.int64)
        widths = self.width[a] * (1 << 32) + self.width[b]
        for both in np.unique(widths):
            own = np.flatnonzero(widths == both)
            one, two = divmod(int(both), 1 << 32)
            narrow = min(one, two) // 8
            left = _fold(self.of_width[one][self.place[a[own]]], narrow)
            right = _fold(self.of_width[two][self.place[b[own]]], narrow)
            odd[own] = np.bitwise_count(left ^ right).sum(1)
        total = sizes[a] + sizes[b]
        return (100 + percent) * (total - odd) // 2 >= percent * total


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row is linked with, over any way."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows that come sorted by their keys, cut between groups only, and where
    each group starts."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        starts = _starts(held, keys)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]).combine_chunks(), starts[:-1]
            held = held.slice(starts[-1])
    if held is not None and len(held):
        yield held.combine_chunks(), _starts(held, keys)


def _starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(max(len(rows) - 1, 0), bool)
    for key in keys:
        column = rows[key].to_numpy()
        changed |= column[1:] != column[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1]) if len(rows) else np.empty(0, np.int64)


def _common_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """Shingles that many documents of a sample share."""
    share = min(1.0, SAMPLE_ROWS / max(documents.count(), 1))

    def count(batches):
        for batch in batches:
            sets = [s for _, s in shingle_sets(batch["text"], size)]
            found, n = np.unique(np.concatenate(sets), return_counts=True) if sets else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(np.asarray(found, np.uint64).view(np.int64)),
                                              pa.array(np.asarray(n, np.int64))], ["shingle", "n"])

    counts = (documents.select("text").where(F.rand(seed=1) < share).mapInArrow(count, "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_IN_SAMPLE))
    top = counts.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def _shingled(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Size and key of each document's set; for the first of equal sets in a task
    also its bitmap and the shingles on which it meets others, rare ones first."""
    common = _common_shingles(documents, size)

    def describe(batches):
        seen = set()
        for batch in batches:
            sizes, keys, firsts, bitmaps = [], [], [], []
            for _, shingles in shingle_sets(batch["text"], size):
                key = int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
                first = bitmap = None
                if len(shingles) and key not in seen:
                    seen.add(key)
                    place = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
                    often = common[place] == shingles if len(common) else np.zeros(len(shingles), bool)
                    needed = len(shingles) + (-percent * len(shingles) // 100) + 1
                    first = np.concatenate([shingles[~often], shingles[often]])[:needed].view(np.int64)
                    bitmap = _bitmap(shingles)
                sizes.append(len(shingles))
                keys.append(key)
                firsts.append(first)
                bitmaps.append(bitmap)
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                [c.split()[0] for c in SETS.split(", ")])

    return documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text").mapInArrow(describe, SETS)


def _meeting(sets: DataFrame, percent: int) -> DataFrame:
    """Shingles on which different sets of like size meet, with these sets."""
    def keep(batches):
        held = held_has = None
        for batch in batches:
            rows = np.stack([batch[c].to_numpy() for c in ("shingle", "n_shingles", "set_key")])
            if held is not None:
                rows = np.concatenate([held, rows], 1)
            if not rows.shape[1]:
                continue
            same = (rows[0, 1:] == rows[0, :-1]) & (rows[2, 1:] == rows[2, :-1])
            rows = rows[:, np.concatenate([[True], ~same])]
            near = (rows[0, 1:] == rows[0, :-1]) & _like(rows[1, :-1], rows[1, 1:], percent)
            has = np.concatenate([[bool(held_has)], near]) | np.concatenate([near, [False]])
            held, held_has = rows[:, -1:], has[-1]
            yield _meetings(rows[:, :-1][:, has[:-1]])
        if held_has:
            yield _meetings(held)

    return (sets.where("bitmap IS NOT NULL").select(F.explode("first").alias("shingle"), "n_shingles", "set_key")
            .repartition("shingle").sortWithinPartitions("shingle", "n_shingles", "set_key")
            .mapInArrow(keep, "shingle long, n_shingles long, set_key long"))


def _meetings(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["shingle", "n_shingles", "set_key"])


def _in_tiles(rows: DataFrame, group: str, percent: int) -> DataFrame:
    """Rows with ``tile``: 0, or for a group beyond BLOCK_ROWS one copy for each
    tile that the row is compared in.

    Such a group is cut into bands of size, so wide that a set can only be similar to
    those of its own band and of the next ones, and a band into blocks.  A tile has
    two blocks, of one band or of neighbours.
    """
    width = math.log(1.001 * max(100 / percent, 1.1))
    banded = rows.withColumn("_band", F.floor(F.log(F.col("n_shingles").cast("double")) / width).cast("long"))
    blocks = banded.groupBy(group, "_band").agg(F.count("*").alias("n"))
    large = (blocks.groupBy(group).agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(
        F.struct("_band", F.ceil(F.col("n") / BLOCK_ROWS).alias("n")))).alias("_blocks"))
        .where(F.col("n") > BLOCK_ROWS).drop("n"))
    band = F.col("_band")
    own = F.pmod(F.xxhash64("set_key"), F.col("_blocks")[band])

    def others(of: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.coalesce(F.try_element_at("_blocks", of), F.lit(0)))

    def tile(low: Column, first: Column, second: Column, step: int) -> Column:
        return F.shiftleft(2 * low + step + 1, 48) + F.shiftleft(first, 24) + second

    # Each sequence ends with one number too many, so that a band without blocks has none.
    within = F.transform(others(band), lambda k: tile(band, F.least(own, k), F.greatest(own, k), 0))
    above = F.transform(others(band + 1), lambda k: tile(band, own, k, 1))
    below = F.transform(others(band - 1), lambda k: tile(band - 1, k, own, 1))
    every = F.concat(*[F.slice(t, 1, F.size(t) - 1) for t in (within, above, below)])
    return (banded.join(broadcast_if_small(large), group, "left")
            .withColumn("tile", F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(every)))
            .drop("_band", "_blocks"))


def _likely_links(meeting: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between set keys that connect all sets whose bitmaps allow
    them to be similar."""
    def compare(batches):
        for rows, starts in _whole_groups(batches, ["shingle", "tile"]):
            bitmaps = _Bitmaps(rows["bitmap"].to_pylist())
            sizes, keys = rows["n_shingles"].to_numpy(), rows["set_key"].to_numpy()
            end = np.repeat(np.append(starts[1:], len(rows)), np.diff(np.append(starts, len(rows))))
            names, node = np.unique(keys, return_inverse=True)
            root, left, step = np.arange(len(names)), np.arange(len(rows)), 0
            while len(left):
                # Rows are sorted by size: once a later row is too large, all further ones are.
                step += 1
                left = left[left + step < end[left]]
                left = left[_like(sizes[left], sizes[left + step], percent)]
                apart = left[root[node[left]] != root[node[left + step]]]
                linked = apart[bitmaps.can_overlap(apart, apart + step, sizes, percent)]
                if len(linked):
                    every = np.arange(len(names))
                    root = _roots(len(names), np.concatenate([every, node[linked]]),
                                  np.concatenate([root, node[linked + step]]))
            tied = np.flatnonzero(root != np.arange(len(names)))
            yield pa.RecordBatch.from_arrays([pa.array(names[tied]), pa.array(names[root[tied]])], ["a", "b"])

    bitmaps = sets.where("bitmap IS NOT NULL").groupBy("set_key").agg(F.first("bitmap").alias("bitmap"))
    return (_in_tiles(meeting, "shingle", percent).join(bitmaps, "set_key")
            .select("shingle", "tile", "n_shingles", "set_key", "bitmap")
            .repartition("shingle", "tile").sortWithinPartitions("shingle", "tile", "n_shingles", "set_key")
            .mapInArrow(compare, "a long, b long").distinct())


def _exact_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each cluster; ``members``
    has cluster, set_key, n_shingles and a text of the set."""
    def compare(batches):
        for rows, starts in _whole_groups(batches, ["cluster", "tile"]):
            keys, links = rows["set_key"].to_numpy(), []
            for at, stop in zip(starts, np.append(starts[1:], len(rows))):
                sets = [s for _, s in shingle_sets(rows["text"].slice(at, stop - at), size)]
                order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
                sets, own = [sets[k] for k in order], keys[at:stop][order]
                sizes, bitmaps = np.array([len(s) for s in sets]), _Bitmaps([_bitmap(s) for s in sets])
                root = np.arange(len(sets))
                for k in range(len(sets) - 1):
                    others = np.arange(k + 1, np.searchsorted(sizes * percent, 100 * sizes[k], "right"))
                    others = others[root[others] != root[k]]
                    here = np.full(len(others), k)
                    for other in others[bitmaps.can_overlap(here, others, sizes, percent)] if len(others) else ():
                        if root[k] == root[other]:
                            continue
                        shared = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                        if 100 * shared >= percent * (sizes[k] + sizes[other] - shared):
                            root[root == root[other]] = root[k]
                            links.append((own[k], own[other]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (_in_tiles(members, "cluster", percent).select("cluster", "tile", "set_key", "text")
            .repartition("cluster", "tile").sortWithinPartitions("cluster", "tile", "set_key")
            .mapInArrow(compare, "a long, b long"))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): the number of its shingles and
    ``component_id``, the smallest doc_id that links lead to.

    Words are separated by ASCII white space and A-Z count as a-z.  A document's
    set holds its distinct runs of ``size`` words, or its whole word sequence if
    it is shorter.  Two documents are linked when their sets' Jaccard similarity
    is at least ``percent`` hundredths.  A text that is null or has no words has
    an empty set and stays alone.  Repeated rows are linked with each other;
    a null doc_id is greater than any other.
    """
    sets = materialize(_shingled(documents, size, percent), "shingle-sets")
    meeting = materialize(_meeting(sets, percent), "meeting-sets")
    likely = materialize(_likely_links(meeting, sets, percent), "likely-links")
    clusters = connected_components(likely).select(F.col("node").alias("set_key"), F.col("component").alias("cluster"))

    # One text for each set in a cluster.
    rows = (sets.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("row_key").alias("row_key"))
            .join(clusters, "set_key"))
    members = (documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
               .join(broadcast_if_small(rows), "row_key").dropDuplicates(["set_key"]))
    links = materialize(_exact_links(members, size, percent), "similar-sets")
    joined = connected_components(links).select(F.col("node").alias("set_key"), "component")

    smallest = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    smallest = smallest.join(joined, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = materialize(smallest.join(least, "component").select("set_key", "component_id", "copies"), "set-groups")
    return _of_documents(sets, of_set)


def _of_documents(sets: DataFrame, of_set: DataFrame) -> DataFrame:
    """The group of every document, by that of its set.

    Sets that one in MOST_COPIED documents has, or more, are sent to every task:
    there are at most so many, and their copies stay where they are.  Documents
    without words need no group at all.
    """
    many = F.col("copies") * MOST_COPIED >= sets.count()
    often = F.broadcast(of_set.where(many).drop("copies"))
    some = sets.where("n_shingles > 0").select("doc_id", "n_shingles", "set_key")
    rest = some.join(often, "set_key", "left_anti").join(of_set.where(~many).drop("copies"), "set_key")
    alone = sets.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return some.join(often, "set_key").unionByName(rest).unionByName(alone, allowMissingColumns=True).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that a group's smallest doc_id stands for.

    Of rows with one doc_id, one stays.  Documents without words all stay, as
    does every null doc_id.
    """
    groups = materialize(similar_documents(documents, size, percent), "document-groups")
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = documents.join(broadcast_if_small(copies), "doc_id", "left_anti")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated.select("doc_id"))
        kept = (kept.join(repeated, "doc_id", "left_anti")
                .union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])))
    return kept.select(*documents.columns)
