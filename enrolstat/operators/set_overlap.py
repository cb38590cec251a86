"""All pairs of sets that overlap enough, without comparing every pair.

Two sets that share many items also share a rare one.  Items are put in order
from rare to common, and sets are compared only if one of the first items of one
is among the first of the other; how many are the first follows from the least
overlap, so no pair is lost.  An item that very many sets hold is last in almost
all of them and brings few comparisons.  Equal sets are compared once.

Sets are rows, not arrays, so a single one may hold a large share of all items:
the place of the last of its first items comes from a quantile sketch, which may
name a few more than needed, never fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolstat.session import materialize

SKETCH_ACCURACY = 10_000


def overlapping_sets(members: DataFrame, min_overlap: float) -> DataFrame:
    """Pairs of sets whose shared items are at least ``min_overlap`` of the items
    that either has.

    ``members`` has one or more rows for each ``set_id`` and ``item`` in it; rows
    with a null in either are left out.  Returns set_a < set_b, size_a, size_b,
    shared and overlap.  The number of rows is that of such pairs, so sets with
    many equals give many.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    items = materialize(members.where("set_id IS NOT NULL AND item IS NOT NULL").select("set_id", "item").distinct(),
                        "set-items")
    # Two checksums that do not depend on order tell equal sets.
    sets = materialize(items.groupBy("set_id").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("item")).alias("_sum"),
        F.bit_xor(F.xxhash64("item", F.lit(1))).alias("_other")), "sets")
    content = ["size", "_sum", "_other"]
    groups = materialize(sets.groupBy(*content).agg(F.min("set_id").alias("first"), F.count("*").alias("copies")), "set-groups")
    named = sets.join(groups, content).select("first", "set_id", "size")

    unlike = _unlike_pairs(items.join(groups.select(F.col("first").alias("set_id"), "size"), "set_id"), min_overlap)
    a = named.select(F.col("first").alias("first_a"), F.col("set_id").alias("a"))
    b = named.select(F.col("first").alias("first_b"), F.col("set_id").alias("b"))
    pairs = unlike.join(a, "first_a").join(b, "first_b").select("a", "b", "size_a", "size_b", "shared")
    copied = groups.where("copies > 1").select("first")
    equal = named.join(copied, "first", "left_semi")
    equal = (equal.select("first", F.col("set_id").alias("a"), F.col("size").alias("size_a"))
             .join(equal.select("first", F.col("set_id").alias("b"), F.col("size").alias("size_b")), "first")
             .where("a < b").select("a", "b", "size_a", "size_b", F.col("size_a").alias("shared")))
    swap = F.col("a") > F.col("b")
    return pairs.unionByName(equal).select(
        F.least("a", "b").alias("set_a"), F.greatest("a", "b").alias("set_b"),
        F.when(swap, F.col("size_b")).otherwise(F.col("size_a")).alias("size_a"),
        F.when(swap, F.col("size_a")).otherwise(F.col("size_b")).alias("size_b"), "shared",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("overlap"))


def _unlike_pairs(items: DataFrame, least: float) -> DataFrame:
    """Pairs among sets that all differ: first_a, first_b, their sizes and shared.

    Of a pair, the smaller set is looked up and the other looks.  The smaller one
    shares 2t/(1+t) of its items or more, if t is the least overlap, and the larger
    one t of its own; so one shared item lies among the rest of either.
    """
    frequency = items.groupBy("item").agg(F.count("*").alias("_sets"))
    fraction = F.xxhash64("item").bitwiseAND((1 << 20) - 1) / float(1 << 20)
    ordered = materialize(items.join(frequency, "item").withColumn("_rarity", F.col("_sets") + fraction), "set-order")
    # Twice the sketch's error on top, so that it never names too few.
    looks, found = (min(1.0, share + 2 / SKETCH_ACCURACY) for share in (1 - least, (1 - least) / (1 + least)))
    ends = ordered.groupBy("set_id").agg(
        F.percentile_approx("_rarity", [looks, found], SKETCH_ACCURACY).alias("_end"))
    # An item of one set only cannot be shared.
    ranked = materialize(ordered.where("_sets > 1").join(ends, "set_id"), "set-ends")

    looked_up = ranked.where("_rarity <= _end[1]").select(
        "item", F.col("set_id").alias("first_a"), F.col("size").alias("size_a"))
    looks = ranked.where("_rarity <= _end[0]").select(
        "item", F.col("set_id").alias("first_b"), F.col("size").alias("size_b"))
    order = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("first_a") < F.col("first_b")))
    pairs = (looked_up.join(looks, "item").where(order & (F.col("size_a") >= least * F.col("size_b")))
             .select("first_a", "first_b", "size_a", "size_b").distinct())
    sets = ranked.select("set_id", "item")
    return (pairs.join(sets.withColumnRenamed("set_id", "first_a"), "first_a")
            .join(sets.withColumnRenamed("set_id", "first_b"), ["first_b", "item"])
            .groupBy("first_a", "first_b", "size_a", "size_b").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= least * (F.col("size_a") + F.col("size_b") - F.col("shared"))))
