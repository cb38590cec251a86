"""Streaming jobs over the agency feed.

Lines are read as a stream of files in arrival order.  Each job:

* parses lines with the same rules as the batch loader;
* drops lines that an earlier micro-batch has brought, however long ago: the
  keys of all lines are kept in a table by day of arrival, and as copies of a
  line share their time of arrival, a batch is compared only with the days that
  it holds lines of;
* writes each micro-batch with ``foreachBatch`` into a new folder
  ``batch_id=N/attempt=T``; if a batch runs again after a restart, its new
  attempt is written beside the old one and readers keep only the latest
  attempt of each batch, so every batch counts exactly once and nothing is
  deleted;
* keeps its progress in a checkpoint folder, so a stopped job resumes where
  it left off.

Aggregating jobs write per-batch partial aggregates (small, exact and
independent of arrival order); the report reads them back and combines the
partials.  The running state totals are written anew after each batch, from
those of the batch before alone.  The incremental load makes what each batch wrote
a part of the enrolment table, without another copy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from enrolstat.functions import count_if
from enrolstat.plans import feed as _feed_sql
from enrolstat.schema import ENROLMENT_COLUMNS, FEED_LINE_SCHEMA, LINE_KEY, MANIFEST_SCHEMA
from enrolstat.sources.catalog import add_load
from enrolstat.sources.feed import OUTCOME_VALID, STORED_SCHEMA, parse_lines, parsed_for_storage

# Files of line keys that a batch writes for each day of arrival.
KEY_FILES_PER_DAY = 4
# A line is on time when it arrives within this many hours of its day's end.
ON_TIME_HOURS = 48
# An announced file is overdue when no line arrived within this many hours.
OVERDUE_HOURS = 24


def single_file_source(path: str) -> str:
    """A glob naming exactly one file, so a finished table can feed a stream.

    A file stream source watches a folder or a glob; production jobs point it
    at the landing folder instead.
    """
    head, dot, ext = path.rpartition(".")
    return f"{head}[.]{ext}" if dot else path


def read_line_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines (file_name, line_no, line, received_at) as a stream of files."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_manifest_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _read_if_there(reader: DataFrameReader, path: str) -> DataFrame | None:
    """None if nothing is at ``path``; a folder that cannot be read is an error."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


_SEEN_SCHEMA = "file_name string, line_no bigint, arrival_day date, batch_id bigint"


def _seen_dir(out_dir: str) -> str:
    return f"{out_dir}-seen-lines"


def _new_lines(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """Each line of ``batch`` once, without those that earlier batches brought,
    with its ``arrival_day`` (in UTC).  A batch that runs again does not see the
    keys that it wrote before."""
    day = F.floor(F.unix_seconds("received_at") / 86400)
    batch = batch.withColumn("arrival_day", F.date_from_unix_date(F.coalesce(day, F.lit(0)).cast("int")))
    days = ",".join(str(r[0]) for r in batch.select("arrival_day").distinct().collect())
    reader = batch.sparkSession.read.schema(_SEEN_SCHEMA).option("basePath", seen_dir)
    seen = _read_if_there(reader, f"{seen_dir}/arrival_day={{{days}}}") if days else None
    if seen is not None:
        seen = seen.filter(F.col("batch_id") < batch_id).select(*[F.col(c).alias(f"_{c}") for c in LINE_KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE_KEY]
        batch = batch.join(seen, same, "left_anti")
    return batch.dropDuplicates(LINE_KEY)


def _attempt() -> str:
    """A name that sorts after every earlier attempt of the same batch; the
    leading letter keeps partition discovery reading it as text."""
    return f"t{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _attempt_dir(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch_id={batch_id}/attempt={_attempt()}"


def _batch_writer(out_dir: str, build: Callable[[DataFrame], DataFrame],
                  ) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("errorifexists").parquet(_attempt_dir(out_dir, batch_id))
    return write


def _new_line_writer(out_dir: str, build: Callable[[DataFrame, int], DataFrame],
                     partition_by: tuple[str, ...] = (),
                     publish: Callable[[SparkSession, int, str], None] | None = None,
                     ) -> Callable[[DataFrame, int], None]:
    """Writes what ``build`` makes of a batch's new lines, and their keys, and tells
    ``publish`` the folder.  If any of it fails, the batch runs again and does all anew."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, batch_id, _seen_dir(out_dir)).persist()
        folder = _attempt_dir(out_dir, batch_id)
        try:
            (build(lines.drop("arrival_day"), batch_id).write.mode("errorifexists")
                .partitionBy(*partition_by).parquet(folder))
            (lines.select(*LINE_KEY, "arrival_day", F.lit(batch_id).cast("bigint").alias("batch_id"))
                .repartition("arrival_day", F.pmod(F.xxhash64(*LINE_KEY), F.lit(KEY_FILES_PER_DAY)))
                .write.mode("append").partitionBy("arrival_day", "batch_id").parquet(_seen_dir(out_dir)))
            if publish:
                publish(batch.sparkSession, batch_id, folder)
        finally:
            lines.unpersist()
    return write


def _start(stream: DataFrame, write, checkpoint: str, name: str, available_now: bool = True):
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
               .queryName(name)
               .foreachBatch(write))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _read_batches(spark: SparkSession, out_dir: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Rows of the latest attempt of every batch written under ``out_dir``, or of one
    batch.  A batch without rows may have left no file, so the schema is given."""
    schema += ", batch_id int, attempt string"
    df = _read_if_there(spark.read.schema(schema).option("basePath", out_dir),
                        out_dir if batch_id is None else f"{out_dir}/batch_id={batch_id}")
    if df is None:
        return spark.createDataFrame([], schema)
    latest = (df.select("batch_id", "attempt").distinct()
                .groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    # One row per batch.  A shuffled join would bring all rows of a batch to one task.
    return df.join(F.broadcast(latest), ["batch_id", "attempt"], "left_semi")


# Ingest: valid rows appended, invalid lines quarantined.

def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 name: str = "feed_ingest", publish: Callable[[SparkSession, int, str], None] | None = None):
    """Parse arriving lines; write valid rows, quarantined and blank lines
    under ``out_dir/batch_id=N/attempt=T/outcome=...``."""
    def parsed(new: DataFrame, batch_id: int) -> DataFrame:
        return parsed_for_storage(parse_lines(new, dedupe=False))
    return _start(lines, _new_line_writer(out_dir, parsed, ("outcome",), publish), checkpoint, name, available_now)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid rows written so far: file_name, line_no and the 13 fields."""
    df = _read_batches(spark, out_dir, STORED_SCHEMA)
    return (df.filter(F.col("outcome") == OUTCOME_VALID)
              .select(*LINE_KEY, *ENROLMENT_COLUMNS))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    df = _read_batches(spark, out_dir, STORED_SCHEMA)
    return (df.filter(F.col("outcome") == "invalid")
              .select(*LINE_KEY, "line", "reason"))


# Incremental load: the ingest above, with a record of what was loaded.

def start_incremental_load(lines: DataFrame, out_dir: str, checkpoint: str, table: str | None = None,
                           available_now: bool = True):
    """Append the rows of newly delivered files, also to the catalog ``table`` of
    loads if one is named.  A file that is delivered again adds nothing; one that
    arrives in parts is loaded part by part."""
    def publish(spark: SparkSession, batch_id: int, folder: str) -> None:
        valid = f"{folder}/outcome={OUTCOME_VALID}"
        if table and _read_if_there(spark.read.schema(STORED_SCHEMA), valid) is not None:
            add_load(spark, table, batch_id, valid)
    return start_ingest(lines, out_dir, checkpoint, available_now, "incremental_feed_load", publish)


def loaded_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid rows appended by the incremental load: the 13 columns."""
    return ingested_rows(spark, out_dir).select(*ENROLMENT_COLUMNS)


def loaded_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The files loaded so far and how many lines each had, of any kind."""
    seen = _read_if_there(spark.read.schema(_SEEN_SCHEMA), _seen_dir(out_dir))
    if seen is None:
        seen = spark.createDataFrame([], _SEEN_SCHEMA)
    # A batch that ran twice has left its keys twice.
    return seen.groupBy("file_name").agg(F.count_distinct("line_no").alias("lines"))


# Running totals per state.

_TOTALS = ("lines", "generated", "rejected")
_TOTALS_SCHEMA = "state string, lines bigint, generated bigint, rejected bigint"


def _valid(new: DataFrame) -> DataFrame:
    return parse_lines(new, dedupe=False).filter(~F.col("blank") & F.col("reason").isNull())


def start_state_totals(lines: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Running lines, generated and rejected per state over valid lines; each
    batch adds its own to the totals of the batch before and writes them all."""
    def totals(new: DataFrame, batch_id: int) -> DataFrame:
        before = _read_batches(new.sparkSession, out_dir, _TOTALS_SCHEMA, batch_id - 1).select("state", *_TOTALS)
        own = _valid(new).select("state", F.lit(1).cast("bigint").alias("lines"), "generated", "rejected")
        return own.unionByName(before).groupBy("state").agg(*[F.sum(c).alias(c) for c in _TOTALS])
    return _start(lines, _new_line_writer(out_dir, totals), checkpoint, "state_running_totals", available_now)


def state_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running totals of every state after the last batch."""
    last = _read_batches(spark, out_dir, _TOTALS_SCHEMA).agg(F.max("batch_id")).first()[0]
    return _read_batches(spark, out_dir, _TOTALS_SCHEMA, last).select("state", *_TOTALS)


# Daily totals with an arrival cutoff.

def _on_time(received_at: str = "received_at", day: str = "reg_date") -> F.Column:
    cutoff = (F.unix_date(day).cast("bigint") + 1) * 86400 + ON_TIME_HOURS * 3600
    return F.unix_micros(received_at) <= cutoff * 1_000_000


def start_daily_cutoff(lines: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Per batch and enrolment day: sums of lines that arrived within 48 hours
    of the day's end, and a count of the lines that did not.  No per-day
    state is kept, so a day past its cutoff holds none."""
    def partials(new: DataFrame, batch_id: int) -> DataFrame:
        on_time = _on_time()
        return _valid(new).groupBy("reg_date").agg(
            F.sum(F.when(on_time, F.col("generated"))).alias("generated"),
            F.sum(F.when(on_time, F.col("rejected"))).alias("rejected"),
            count_if(~on_time).alias("late_lines"))
    return _start(lines, _new_line_writer(out_dir, partials), checkpoint,
                  "daily_totals_late_cutoff", available_now)


def daily_totals_with_cutoff(spark: SparkSession, out_dir: str) -> DataFrame:
    """reg_date, generated, rejected (on-time lines) and late_lines so far."""
    df = _read_batches(spark, out_dir,
                       "reg_date date, generated bigint, rejected bigint, late_lines bigint")
    zero = F.lit(0).cast("bigint")
    return df.groupBy("reg_date").agg(
        F.coalesce(F.sum("generated"), zero).alias("generated"),
        F.coalesce(F.sum("rejected"), zero).alias("rejected"),
        F.sum("late_lines").alias("late_lines"))


# Arrivals per hour of arrival time.

def start_hourly_arrivals(lines: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True):
    """Per batch, distinct lines per file and one-hour arrival window."""
    def partials(new: DataFrame, batch_id: int) -> DataFrame:
        return (new.groupBy(F.window("received_at", "1 hour").start.alias("window_start"),
                            "file_name")
                   .agg(F.count(F.lit(1)).alias("lines")))
    return _start(lines.select(*LINE_KEY, "received_at"), _new_line_writer(out_dir, partials), checkpoint,
                  "hourly_arrivals", available_now)


def hourly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """window_start, files and lines of every hour with arrivals so far."""
    df = _read_batches(spark, out_dir, "window_start timestamp, file_name string, lines bigint")
    per_file = df.groupBy("window_start", "file_name").agg(F.sum("lines").alias("lines"))
    return per_file.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))


# Announced files whose lines are overdue.

def start_first_arrivals(lines: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True):
    """Per batch, the earliest arrival of each file seen in it."""
    def partials(batch: DataFrame) -> DataFrame:
        return batch.groupBy("file_name").agg(F.min("received_at").alias("arrived_at"))
    return _start(lines.select("file_name", "received_at"), _batch_writer(out_dir, partials),
                  checkpoint, "first_arrivals", available_now)


def start_manifest_copy(manifest: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True):
    """The announced files and their announcement times, as they arrive."""
    return _start(manifest.select("file_name", "delivered_at"),
                  _batch_writer(out_dir, lambda b: b), checkpoint, "manifest", available_now)


def overdue_files(spark: SparkSession, arrivals_dir: str, manifest_dir: str,
                  hours: int = OVERDUE_HOURS) -> DataFrame:
    """Announced files with no line yet, or whose first line arrived more
    than ``hours`` after the announcement."""
    arrivals = (_read_batches(spark, arrivals_dir, "file_name string, arrived_at timestamp")
                .groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")))
    manifest = (_read_batches(spark, manifest_dir, "file_name string, delivered_at timestamp")
                .groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at")))
    j = manifest.join(arrivals, "file_name", "left")
    late = (F.unix_micros("arrived_at") - F.unix_micros("delivered_at")) > hours * 3_600_000_000
    return (j.filter(F.col("arrived_at").isNull() | late)
             .select("file_name", "delivered_at", "arrived_at"))


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {err}")


# DuckDB SQL over the tables `enrolment_feed_lines` and `feed_manifest`,
# stating the final result of each stream once every line has arrived.
STREAM_FEED_INGEST_SQL = _feed_sql.INGEST_LINES_QUARANTINE_SQL

STREAM_STATE_RUNNING_TOTALS_SQL = _feed_sql._PARSED_CTE + """
SELECT state, count(*)::BIGINT AS lines, sum(generated)::BIGINT AS generated,
       sum(rejected)::BIGINT AS rejected
FROM v GROUP BY state
"""

STREAM_DAILY_TOTALS_LATE_CUTOFF_SQL = _feed_sql._PARSED_CTE + """
, o AS (SELECT *, epoch(received_at) <= epoch(reg_date::TIMESTAMP + INTERVAL 1 DAY) + 48 * 3600
                  AS on_time FROM v)
SELECT reg_date,
       coalesce(sum(generated) FILTER (WHERE on_time), 0)::BIGINT AS generated,
       coalesce(sum(rejected) FILTER (WHERE on_time), 0)::BIGINT AS rejected,
       count(*) FILTER (WHERE NOT on_time)::BIGINT AS late_lines
FROM o GROUP BY reg_date
"""

STREAM_HOURLY_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name, line_no) * FROM enrolment_feed_lines)
SELECT date_trunc('hour', received_at) AS window_start, count(DISTINCT file_name)::BIGINT AS files,
       count(*)::BIGINT AS lines
FROM d GROUP BY 1
"""

STREAM_OVERDUE_FILES_SQL = """
WITH a AS (SELECT file_name, min(received_at) AS arrived_at FROM enrolment_feed_lines GROUP BY file_name)
SELECT m.file_name, m.delivered_at, a.arrived_at
FROM feed_manifest m LEFT JOIN a ON m.file_name = a.file_name
WHERE a.arrived_at IS NULL OR epoch(a.arrived_at) - epoch(m.delivered_at) > 24 * 3600
"""
