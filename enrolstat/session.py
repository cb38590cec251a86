"""Session construction and the shared work folder.

Jobs that write tables or keep streaming progress put their files under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "enrolstat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, as the session names it.

    It must be set (``spark.checkpoint.dir`` or ``setCheckpointDir``) and must
    be a folder every executor can reach, such as a distributed file system.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write tables or streams")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for databases and tables."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under a new shared folder and read it back.

    Used for small intermediate tables that several answers, or several
    rounds of an iterative job, read: the result is computed once, its
    lineage ends at the written files, and a lost executor re-reads them
    instead of recomputing the input.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str):
    """The Parquet files at ``path``, or no rows if nothing is there yet; a folder
    that cannot be read is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
