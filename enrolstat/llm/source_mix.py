"""A mix of sources in given proportions, drawn by Pareto order sampling.

Every source has a target in words.  Where the target exceeds the source, each
document is taken whole as often as all of them fit.  What is still missing is
sampled: a document's random odds are divided by the odds of its inclusion, and
the documents with the smallest quotients are taken until the target is met.
Such a sample has a fixed size, and each document has its due chance.

No source is ever sorted as a whole.  The words of its documents are first added
up in narrow bins of the quotient's logarithm, none of which holds more than about
one in 20,000 documents; only those of the bin in which the target is met are put
in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolstat.operators.joins import broadcast_if_small
from enrolstat.session import materialize

# Bins for each doubling of the quotient.
BINS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, each source's part of all words.

    Sources in order of their code points, a null last, have the given weights in
    turn.  No source gives more than ``most`` times its size: what it cannot give,
    the others share by weight.  That comes down to one amount per weight for all
    sources below their limit.  With sources in the order in which they reach it,
    the amount is the greatest of those that follow from taking a number of them
    as used up.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(most)
    ready = sizes.withColumn("_weight", weight).withColumn("_limit", limit)
    everything = Window.partitionBy()
    used_up = Window.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(used_up), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(used_up), F.lit(0))
    amount = ready.withColumn("_amount", left / weight_left)
    return amount.select("source", "source_size", F.least(
        F.col("_limit").cast("double"), F.max("_amount").over(everything) * F.col("_weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How often each of ``documents`` (doc_id, text, source) goes into the mix.

    Per row: doc_id, source, ``size`` in words, ``source_size``, ``target``, the
    source's words in the mix; ``copies``, how often the document is taken; and
    ``taken``, the words it then gives.  ``source_targets`` has the rules for
    targets.  Documents are taken in order while they fit; the last one taken is
    that which fits best into the gap left.  Chance depends on ``seed`` and doc_id
    alone, so a second run gives the same mix.  A null or empty text has no words.
    A repeated row is a document of its own; which of equal rows is taken more
    often is left open.  Other columns are ignored, and an empty table gives an
    empty mix.
    """
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                         F.monotonically_increasing_id().alias("_row")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = materialize(targets.withColumn("whole", whole)
                       .withColumn("need", F.col("target") - whole * F.col("source_size")), "mix-plan")

    # The order is null where a source needs all of its documents once more, or none.
    share = F.try_divide("need", "source_size")
    order = F.log2(chance / (1 - chance)) - F.log2(F.try_divide(share, 1 - share))
    ranked = _with(sized, plan).withColumn("_at", F.when(order.isNotNull(), F.struct(
        order.alias("order"), F.col("doc_id").alias("doc_id"), F.col("size").alias("size"), F.col("_row").alias("row"))))
    binned = ranked.where("_at IS NOT NULL").withColumn("_bin", F.floor(F.col("_at.order") * BINS))

    in_bins = binned.groupBy("source", "need", "_bin").agg(F.sum("size").alias("_words"))
    before = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin")) - F.col("_words")
    met = (in_bins.withColumn("_before", before)
           .where((F.col("_before") <= F.col("need")) & (F.col("_before") + F.col("_words") > F.col("need")))
           .select("source", F.col("_bin").alias("_met"), "_before"))
    so_far = F.col("_before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0))
    # The first document that no longer fits, and the gap before it.
    first_out = (_with(binned, materialize(met, "mix-bins")).where("_bin = _met").withColumn("_so_far", so_far)
                 .where("_so_far > need").groupBy("source")
                 .agg(F.min("_at").alias("_end"), F.min_by(F.col("need") - F.col("_so_far") + F.col("size"), "_at").alias("_gap")))
    placed = _with(ranked, materialize(first_out, "mix-ends"))

    misfit = F.abs(F.col("size") - F.col("_gap"))
    fill = (placed.where((F.col("_at") >= F.col("_end")) & (misfit < F.col("_gap"))).groupBy("source")
            .agg(F.min_by("_row", F.struct(misfit, "_at")).alias("_fill")))
    more = F.coalesce(F.col("_at") < F.col("_end"), F.col("need") > 0) | F.coalesce(F.col("_row") == F.col("_fill"), F.lit(False))
    copies = (F.col("whole") + more.cast("int")).cast("long")
    return _with(placed, materialize(fill, "mix-fill")).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def _with(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with what ``sources`` says of their source, if anything."""
    facts = broadcast_if_small(sources.withColumnRenamed("source", "_source"))
    return documents.join(facts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
