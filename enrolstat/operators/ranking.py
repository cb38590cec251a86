"""Top-k operators.

A global top-k is a sort followed by a limit, which Spark plans as a
per-partition top-k merged on one task (``TakeOrderedAndProject``): only k rows
per partition cross the network.  A per-group top-k ranks with ``row_number``
over a window; Spark pushes the rank filter below the shuffle as a partial
``WindowGroupLimit``, so each group ships at most k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of df under the given ordering."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, ranks without gaps or ties.

    Apply it to aggregated rows: the window shuffles by the group columns.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
              .filter(F.col(rank_col) <= k))


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """top_k with a 1-based rank column; only the k kept rows are ranked."""
    kept = top_k(df, order, k)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
