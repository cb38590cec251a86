"""Approximate reports: sketches where an exact answer costs a distinct
shuffle of every value.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task
  keeps a fixed-size register array per group, so the shuffle carries a few
  kilobytes per group whatever the number of rows.
* Quartiles use Spark's quantile sketch (``percentile_approx``), whose rank
  error is bounded by ``1 / accuracy`` of the group size.
* Heavy agencies need only per-agency sums, which partial aggregation makes
  small before the shuffle, so their totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is five deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
QUARTILES = [0.25, 0.5, 0.75]
# Share of all generated cards that makes an agency heavy.
HEAVY_SHARE = 0.01


def approx_pincode_count(e: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return e.agg(F.approx_count_distinct("pincode", rsd).cast("double")
                  .alias("approx_pincode_count"))


def approx_districts_per_state(e: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct districts per state.  The sketch keeps few values as
    they are, so small counts come out exact.  It skips empty text, which is a
    name like any other here, so every name is given a first character."""
    name = F.concat(F.lit("="), F.col("district"))
    return e.groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(name, sketch_bits)).cast("double")
         .alias("approx_district_count"))


def approx_age_quantiles_by_state(e: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 25th, 50th and 75th percentile ages per state."""
    q = (e.filter(F.col("age").isNotNull())
          .groupBy("state")
          .agg(F.percentile_approx("age", QUARTILES, accuracy).alias("q")))
    return q.select("state", *[F.col("q")[i].cast("bigint").alias(name)
                               for i, name in enumerate(["p25", "p50", "p75"])])


def approx_heavy_agencies(e: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Agencies whose generated cards reach ``share`` of all cards."""
    per_agency = e.groupBy("private_agency").agg(F.sum("generated").alias("g"))
    total = per_agency.agg(F.sum("g")).scalar()
    return (per_agency.filter(F.col("g") >= F.lit(share) * total)
                      .select("private_agency", F.col("g").cast("double").alias("est_generated")))
