"""Catalog tables for parsed enrolment rows.

* An external table is comma-delimited text at a folder the caller names;
  dropping the table keeps the files.
* A managed table is Parquet owned by the catalog, under its database's
  folder; dropping the table removes the files.
* A day-partitioned table lets a load replace whole enrolment days: a
  dynamic partition overwrite rewrites only the days present in the new rows.
* A table of loads grows by one partition with every load of new rows.

Other loads are Spark writes (``insertInto`` with overwrite), so loading twice
leaves one copy, and every row passes the parser before it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrolstat.operators.joins import broadcast_if_small
from enrolstat.schema import ENROLMENT_COLUMNS, ENROLMENT_FIELDS
from enrolstat.session import materialize, read_or_empty, unique_name

PREVIEW_ROWS = 25


def _ident(name: str) -> str:
    parts = name.split(".")
    return ".".join(f"`{p.replace('`', '``')}`" for p in parts)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(partition_last: str | None = None) -> str:
    fields = [(n, t) for n, t in ENROLMENT_FIELDS if n != partition_last]
    fields += [(n, t) for n, t in ENROLMENT_FIELDS if n == partition_last]
    return ", ".join(f"`{n}` {t.simpleString().upper()}" for n, t in fields)


def create_database(spark: SparkSession, database: str, location: str | None = None,
                    reset: bool = False) -> None:
    """Create the database if absent; with ``reset``, drop it first.

    The drop does not cascade: a database that still holds tables is refused.
    """
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS {_ident(database)} RESTRICT")
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{where}")


def _rows(spark: SparkSession, rows: DataFrame | str) -> DataFrame:
    """Typed rows, or the strict load of the delimited files at a path."""
    if isinstance(rows, str):
        from enrolstat.sources.feed import ingest_csv
        return ingest_csv(spark, rows)
    return rows


def load_external_table(spark: SparkSession, rows: DataFrame | str, database: str, table: str,
                        location: str) -> DataFrame:
    """Replace the contents of a comma-delimited external table with ``rows``
    (typed rows, or a path of delimited enrolment files, loaded strictly).

    The table is created at ``location`` if absent.  Text is quoted only when
    needed and surrounding spaces are kept, so empty text is written as
    ``""`` and reads back as ``''``.  NULL is written as a marker with commas,
    which no parsed field can hold, and only a line feed ends a row.
    """
    create_database(spark, database)
    name = f"{_ident(database)}.{_ident(table)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl()}) USING csv "
        f"OPTIONS (sep ',', dateFormat 'yyyyMMdd', nullValue ',null,', lineSep '\\n', quote '\"', escape '\"', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
        f"COMMENT 'Enrolment rows parsed from delivered feed lines' "
        f"LOCATION {_literal(location)}")
    _rows(spark, rows).select(*ENROLMENT_COLUMNS).write.insertInto(name, overwrite=True)
    return spark.table(name).select(*ENROLMENT_COLUMNS)


def load_managed_table(spark: SparkSession, rows: DataFrame | str, database: str, table: str,
                       database_location: str | None = None, reset: bool = False) -> DataFrame:
    """Replace the contents of a catalog-owned Parquet table with ``rows``
    (typed rows, or a path of delimited enrolment files, loaded strictly)."""
    create_database(spark, database, database_location, reset)
    name = f"{_ident(database)}.{_ident(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl()}) USING parquet "
              f"COMMENT 'Enrolment rows parsed from delivered feed lines'")
    _rows(spark, rows).select(*ENROLMENT_COLUMNS).write.insertInto(name, overwrite=True)
    return spark.table(name).select(*ENROLMENT_COLUMNS)


def create_day_partitioned_table(spark: SparkSession, rows: DataFrame, database: str,
                                 table: str, location: str) -> str:
    """Create an enrolment table partitioned by reg_date and fill it."""
    create_database(spark, database)
    name = f"{_ident(database)}.{_ident(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl('reg_date')}) USING parquet "
              f"PARTITIONED BY (reg_date) LOCATION {_literal(location)}")
    _insert_by_day(rows, name, replace_all=True)
    return name


def _insert_by_day(rows: DataFrame, name: str, replace_all: bool) -> None:
    spark = rows.sparkSession
    ordered = rows.select(*[c for c in ENROLMENT_COLUMNS if c != "reg_date"], "reg_date")
    location = (spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"])
    # The mode is set on this write alone: a session-wide setting could be
    # changed by a parallel load, which would then remove all other days.
    # Rebalance groups rows of a day into few files; adaptive execution splits
    # a day that holds a large share of all rows across writers.
    (ordered.hint("rebalance", "reg_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
            .partitionBy("reg_date").parquet(location))
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def create_table_of_loads(spark: SparkSession, rows: DataFrame, database: str,
                          table: str, location: str) -> str:
    """Create an enrolment table that ``add_load`` appends to and fill it."""
    create_database(spark, database)
    name = f"{_ident(database)}.{_ident(table)}"
    spark.sql(f"CREATE TABLE {name} ({_columns_ddl()}, load_no BIGINT) USING parquet "
              f"PARTITIONED BY (load_no) LOCATION {_literal(location)}")
    first = f"{location}/load_no=-1"
    rows.select(*ENROLMENT_COLUMNS).write.parquet(first)
    add_load(spark, name, -1, first)
    return name


def add_load(spark: SparkSession, table: str, load_no: int, folder: str) -> None:
    """Append the rows of the Parquet files in ``folder`` to a table of loads.

    The files stay where they are and become a partition.  If a load is added again,
    as by a job that was interrupted, its new folder takes the place of the old one.
    """
    partition = f"PARTITION (load_no = {load_no})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {_literal(folder)}")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {_literal(folder)}")


def replace_days(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Overwrite exactly the days present in ``rows``; other days stay.

    Rerunning with the same rows rewrites the same days with the same rows,
    so the table ends the same.
    """
    _insert_by_day(rows, table, replace_all=False)
    return spark.table(table).select(*ENROLMENT_COLUMNS)


def replace_slices(spark: SparkSession, table: str, rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Replace all rows of the given ``slices`` (reg_date, registrar) of a
    day-partitioned table by ``rows``; all other rows stay.

    Only days with such a slice are written again.  Their new contents are stored
    first, so a failure while they are put together leaves the table as it was.
    """
    slices = broadcast_if_small(slices.select("reg_date", "registrar").distinct())
    days = slices.select("reg_date").distinct()
    stay = (spark.table(table).join(broadcast_if_small(days), "reg_date", "left_semi")
            .join(slices, ["reg_date", "registrar"], "left_anti"))
    new = materialize(stay.select(*ENROLMENT_COLUMNS).unionByName(rows.select(*ENROLMENT_COLUMNS)), "replaced-days")
    empty = [r[0] for r in days.join(new.select("reg_date").distinct(), "reg_date", "left_anti").collect()]
    _insert_by_day(new, table, replace_all=False)
    known = {r[0] for r in spark.table(table).select("reg_date").distinct().collect()} if empty else set()
    nothing = ", ".join(f"CAST(NULL AS {t.simpleString()})" for n, t in ENROLMENT_FIELDS if n != "reg_date")
    for day in known.intersection(empty):   # a dynamic overwrite leaves days without new rows alone
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (reg_date = DATE '{day}') SELECT {nothing} WHERE false")
    return spark.table(table).select(*ENROLMENT_COLUMNS)


def post_months(rows: DataFrame, ledger: str) -> DataFrame:
    """Add to the folder ``ledger`` those ``rows`` whose posting_month it does not
    have yet, and return all of its rows.

    Each call stores its rows under a name of its own and then enters the months
    with that name; rows of a call that did not get so far are never read.
    """
    spark = rows.sparkSession
    entry = "posting_month date, posting string"
    posted = read_or_empty(spark, f"{ledger}/posted", entry)
    new = rows.join(F.broadcast(posted.select("posting_month")), "posting_month", "left_anti")
    posting = unique_name("posting")
    new.write.parquet(f"{ledger}/rows/posting={posting}")
    stored = spark.read.schema(rows.schema).parquet(f"{ledger}/rows/posting={posting}")
    months = stored.select("posting_month", F.lit(posting).alias("posting")).distinct()
    months.coalesce(1).write.mode("append").parquet(f"{ledger}/posted")
    every = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("posting", T.StringType())])).parquet(f"{ledger}/rows")
    valid = spark.read.schema(entry).parquet(f"{ledger}/posted")
    return every.join(F.broadcast(valid), ["posting_month", "posting"], "left_semi").select(*rows.columns)


def preview(df: DataFrame, n: int = PREVIEW_ROWS, order_by=None) -> DataFrame:
    """n rows as a quick look at a loaded table: any n, or the first n under
    ``order_by`` (column names or expressions), planned as a bounded top-n."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
