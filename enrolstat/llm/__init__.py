"""Jobs that turn a text corpus into training data for language models."""

from __future__ import annotations

from pyspark.sql import SparkSession

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def for_texts(spark: SparkSession) -> SparkSession:
    """The session, with at most 2,000 rows or about a megabyte at a time on their
    way between Spark and Python.  Texts are long, and both sides hold such a batch
    several times over.  A smaller number of rows stays, as does any set size."""
    if not 0 < int(spark.conf.get(ARROW_ROWS)) <= 2000:
        spark.conf.set(ARROW_ROWS, "2000")
    if spark.conf.get(ARROW_BYTES, None) is None:
        spark.conf.set(ARROW_BYTES, "1m")
    return spark
