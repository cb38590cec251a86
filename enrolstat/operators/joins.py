"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is shipped to every executor: at about
# 100 bytes a row that is some 50 MB at most.  The postal directory (about
# 17,000 rows, fixed) stays far below it.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast only after counting that it is small enough.

    The count runs once, on the small side only.  A larger side is left to
    Spark's own choice: a shuffled join that adaptive execution can still turn
    into a broadcast, or split when a key is skewed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
