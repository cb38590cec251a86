"""Summary statistics computed in one aggregate pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statistics in the order they are reported.
SUMMARY_STATISTICS = ["count", "mean", "stddev", "min", "max"]


def _stat(name: str, c: str):
    col = F.col(c)
    return {
        "count": F.count(col),
        "mean": F.avg(col),
        "stddev": F.stddev_samp(col),
        "min": F.min(col),
        "max": F.max(col),
    }[name].cast("double")


def summary_aggregates(columns: Sequence[str]) -> list:
    """Aggregate expressions for every (column, statistic), aliased
    ``<column>__<statistic>``, to place in one ``agg`` call.

    stddev is the sample deviation (n - 1), NULL for fewer than two values.
    """
    return [_stat(s, c).alias(f"{c}__{s}") for c in columns for s in SUMMARY_STATISTICS]


def summary_wide(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Five rows (count, mean, stddev, min, max), one double column each."""
    one = df.agg(*summary_aggregates(columns))
    rows = [F.struct(F.lit(s).alias("summary"),
                     *[F.col(f"{c}__{s}").alias(c) for c in columns])
            for s in SUMMARY_STATISTICS]
    return one.select(F.inline(F.array(*rows)))


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate, held to [-1, 1] against rounding.
    NULL when either side is constant; rows where one is NULL are skipped."""
    raw = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).cast("double")
    return F.when(raw.isNotNull(), F.greatest(F.least(raw, F.lit(1.0)), F.lit(-1.0)))


def pearson(df: DataFrame, x: str, y: str, out: str = "correlation") -> DataFrame:
    """Unweighted Pearson correlation over rows where both are non-null.

    NULL for fewer than two rows or when either column is constant.
    """
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.agg(correlation(F.col(x), F.col(y)).alias(out))
