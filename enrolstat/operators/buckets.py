"""Equal-width age buckets, closed on the right.

Bucket 1 is ``[lo, lo + width]``; bucket i > 1 is
``(lo + (i-1)*width, lo + i*width]``.  ``width = ceil((hi - lo) / buckets)``,
so the last upper edge may pass the greatest age.  With width 0 every age
falls in bucket 1, labelled ``lo_lo``.

The input is first reduced to one row per distinct age (and per any extra
group column), with partial aggregation before the shuffle, so the bounds and
the bucket arithmetic run over a few hundred rows whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolstat.functions import pct


def _bounds_of(ages: DataFrame, buckets: int) -> DataFrame:
    return (ages.agg(F.min("age").alias("lo"), F.max("age").alias("hi"))
                .withColumn("width",
                            F.ceil((F.col("hi") - F.col("lo")) / F.lit(buckets)).cast("bigint")))


def age_bounds(e: DataFrame, buckets: int = 10) -> DataFrame:
    """One row: least and greatest non-null age and the bucket width."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    return _bounds_of(e.select("age").filter(F.col("age").isNotNull()), buckets)


def ages_of(e: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Generated (g) and rejected (r) per non-null age and group columns."""
    return (e.filter(F.col("age").isNotNull())
             .groupBy(*group, "age")
             .agg(F.sum("generated").alias("g"), F.sum("rejected").alias("r")))


def acceptance_by_bucket(e: DataFrame, buckets: int = 10,
                         group: Sequence[str] = ()) -> DataFrame:
    """Acceptance percentage per age bucket (and per group columns).

    Columns: group columns, bucket, age_group, percentage_summary.  Rows with a
    null age are dropped first.  Bounds are taken over the whole input, not
    per group.
    """
    return acceptance_from_ages(ages_of(e, group), buckets, group)


def acceptance_from_ages(per_age: DataFrame, buckets: int = 10,
                         group: Sequence[str] = ()) -> DataFrame:
    """acceptance_by_bucket over a table already reduced by ages_of."""
    lo, width = _scalar_bounds(per_age, buckets)
    placed = in_buckets(per_age, buckets)
    agg = (placed.groupBy(*group, "bucket")
                 .agg(F.sum("g").alias("g"), F.sum("r").alias("r")))
    low = lo + (F.col("bucket") - 1) * width
    high = lo + F.col("bucket") * width
    return agg.select(
        *group,
        "bucket",
        F.concat_ws("_", low.cast("string"), high.cast("string")).alias("age_group"),
        pct("g", F.col("g") + F.col("r")).alias("percentage_summary"),
    )


def _scalar_bounds(per_age: DataFrame, buckets: int) -> tuple[Column, Column]:
    """Least age and bucket width as scalar subqueries: computed once over the
    small table and used as values, with no join."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    width = F.ceil((F.max("age") - F.min("age")) / F.lit(buckets)).cast("bigint")
    return per_age.agg(F.min("age")).scalar(), per_age.agg(width).scalar()


def in_buckets(per_age: DataFrame, buckets: int = 10) -> DataFrame:
    """A table reduced by ages_of, with the number of each age's ``bucket``."""
    lo, width = _scalar_bounds(per_age, buckets)
    idx = F.when(width == 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil((F.col("age") - lo) / width)))
    return per_age.withColumn("bucket", idx.cast("bigint"))
