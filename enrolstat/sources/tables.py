"""Typed readers for the Parquet tables in a data folder.

Each table lives at ``<data_dir>/<name>.parquet``.  Readers select the known
columns in their canonical order so that column pruning and filter pushdown
reach the Parquet scan; a cast to the canonical type is a no-op when the file
already has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrolstat.schema import (DIRECTORY_SCHEMA, ENROLMENT_SCHEMA,
                              FEED_LINE_SCHEMA, MANIFEST_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def enrolment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed enrolment table: one row per group of applicants."""
    return _typed(read_table(spark, data_dir, "enrolment_counts"), ENROLMENT_SCHEMA)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered lines: file_name, line_no, line, received_at."""
    return _typed(read_table(spark, data_dir, "enrolment_feed_lines"), FEED_LINE_SCHEMA)


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that registrars announced, one row per file."""
    return _typed(read_table(spark, data_dir, "feed_manifest"), MANIFEST_SCHEMA)


def pincode_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The official place of each postal code; fixed size, does not grow."""
    return _typed(read_table(spark, data_dir, "pincode_directory"), DIRECTORY_SCHEMA)
