"""Streaming jobs: restarts resume without loss or duplicates, and final
results equal the batch reports."""

from __future__ import annotations

import os
import shutil

import pytest

from enrolstat.plans import feed
from enrolstat.session import unique_name
from enrolstat.sources import catalog, tables
from enrolstat.sources import feed as P
from enrolstat.streaming import feed_stream as S


def _land(spark, lines, landing, parts):
    """Write the feed as `parts` files in arrival order, whole files kept together."""
    from pyspark.sql import functions as F
    files = (lines.groupBy("file_name").agg(F.min("received_at").alias("t"))
             .orderBy("t", "file_name").collect())
    names = [r.file_name for r in files]
    step = -(-len(names) // parts)
    paths = []
    for i in range(parts):
        chunk = names[i * step:(i + 1) * step]
        if not chunk:
            continue
        path = f"{landing}-staged/part-{i:03d}"
        lines.filter(F.col("file_name").isin(chunk)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(paths, landing):
    """Move staged files into the landing folder, as an uploader would."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))


@pytest.fixture(scope="module")
def odd_lines(spark, root):
    return tables.feed_lines(spark, os.path.join(root, "odd"))


def _key_rows(df):
    return sorted(tuple(r) for r in df.collect())


def _forget_commit(ckpt, batch_id):
    """Remove the commit of a batch, with its checksum file."""
    os.remove(f"{ckpt}/commits/{batch_id}")
    os.remove(f"{ckpt}/commits/.{batch_id}.crc")


def test_ingest_resumes_after_stop_and_replay(spark, odd_lines, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    staged = _land(spark, odd_lines, landing, 4)
    _publish(staged[:2], landing)
    S.run_until_caught_up(S.start_ingest(S.read_line_stream(spark, landing, 1), out, ckpt))
    first = S.ingested_rows(spark, out).count()
    assert 0 < first
    _publish(staged[2:], landing)
    # Forget the last commit, as if the job died after writing its output.
    commits = sorted(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    S.run_until_caught_up(S.start_ingest(S.read_line_stream(spark, landing, 1), out, ckpt))
    _forget_commit(ckpt, commits[-1] + len(staged) - 2)
    S.run_until_caught_up(S.start_ingest(S.read_line_stream(spark, landing, 1), out, ckpt))
    assert _key_rows(S.ingested_rows(spark, out)) == _key_rows(P.valid_rows(odd_lines))
    assert _key_rows(S.quarantined(spark, out)) == _key_rows(P.quarantined_lines(odd_lines))


def test_incremental_load_skips_files_already_loaded(spark, odd_lines, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    staged = _land(spark, odd_lines, landing, 3)
    _publish(staged[:1], landing)
    S.run_until_caught_up(S.start_incremental_load(S.read_line_stream(spark, landing, 1), out, ckpt))
    # The same files are delivered again, followed by the rest.
    _publish(staged, landing)
    for i, p in enumerate(staged[:1]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(landing, f"again-{i}.parquet"))
    S.run_until_caught_up(S.start_incremental_load(S.read_line_stream(spark, landing, 1), out, ckpt))
    want = P.valid_rows(odd_lines).drop("file_name", "line_no")
    assert _key_rows(S.loaded_rows(spark, out)) == _key_rows(want)


def test_aggregating_streams_match_batch(spark, odd_lines, scratch_dir):
    from pyspark.sql import functions as F
    landing = f"{scratch_dir}/landing"
    _publish(_land(spark, odd_lines, landing, 3), landing)

    def run(start, name):
        out, ckpt = f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-ckpt"
        S.run_until_caught_up(start(S.read_line_stream(spark, landing, 1), out, ckpt))
        return out

    valid = P.valid_rows(odd_lines)
    want_states = valid.groupBy("state").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("generated").alias("generated"),
        F.sum("rejected").alias("rejected"))
    got_states = S.state_totals(spark, run(S.start_state_totals, "states"))
    assert _key_rows(got_states) == _key_rows(want_states)

    hourly = S.hourly_arrivals(spark, run(S.start_hourly_arrivals, "hourly"))
    distinct = odd_lines.dropDuplicates(["file_name", "line_no"])
    want_hourly = distinct.groupBy(F.window("received_at", "1 hour").start.alias("w")).agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"))
    assert _key_rows(hourly) == _key_rows(want_hourly)

    daily = S.daily_totals_with_cutoff(spark, run(S.start_daily_cutoff, "daily"))
    parsed = P.parse_lines(odd_lines).filter("reason is null and not blank")
    cutoff = (F.unix_date("reg_date").cast("bigint") + 1) * 86400 + 48 * 3600
    on_time = F.unix_seconds("received_at") <= cutoff
    want_daily = parsed.groupBy("reg_date").agg(
        F.sum(F.when(on_time, F.col("generated")).otherwise(0)).alias("generated"),
        F.sum(F.when(on_time, F.col("rejected")).otherwise(0)).alias("rejected"),
        F.count(F.when(~on_time, 1)).alias("late_lines"))
    assert _key_rows(daily) == _key_rows(want_daily)
    assert daily.filter("late_lines > 0").count() > 0


def test_running_totals_resume_from_saved_state(spark, odd_lines, scratch_dir):
    from pyspark.sql import functions as F
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    staged = _land(spark, odd_lines, landing, 4)
    _publish(staged[:2], landing)
    S.run_until_caught_up(S.start_state_totals(S.read_line_stream(spark, landing, 1), out, ckpt))
    partial = S.state_totals(spark, out).agg(F.sum("lines")).first()[0]
    _publish(staged[2:], landing)
    S.run_until_caught_up(S.start_state_totals(S.read_line_stream(spark, landing, 1), out, ckpt))
    valid = P.valid_rows(odd_lines)
    want = valid.groupBy("state").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("generated").alias("generated"),
        F.sum("rejected").alias("rejected"))
    assert 0 < partial < valid.count()
    assert _key_rows(S.state_totals(spark, out)) == _key_rows(want)


# Made-up lines of one delivered file.
_FIELDS = "20160601,A Registrar,An Agency,Goa,North Goa,Bardez,403001,F,30,{},1,0,0"


def _deliver(spark, landing, name, numbers):
    """One landing file with the given lines of the delivered file."""
    import datetime
    at = datetime.datetime(2016, 6, 2, 10)
    (spark.createDataFrame([("one.csv", n, _FIELDS.format(n), at) for n in numbers],
                           "file_name string, line_no bigint, line string, received_at timestamp")
     .coalesce(1).write.parquet(f"{landing}-{name}"))
    os.makedirs(landing, exist_ok=True)
    part, = (f for f in os.listdir(f"{landing}-{name}") if f.endswith(".parquet"))
    shutil.copy(f"{landing}-{name}/{part}", f"{landing}/{name}.parquet")


def test_parts_and_copies_of_a_file_count_each_line_once(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    starts = {"ingest": S.start_ingest, "load": S.start_incremental_load, "states": S.start_state_totals,
              "daily": S.start_daily_cutoff, "hourly": S.start_hourly_arrivals}

    def run():
        for name, start in starts.items():
            lines = S.read_line_stream(spark, landing, 1)
            S.run_until_caught_up(start(lines, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-ckpt"))

    _deliver(spark, landing, "first", [1, 2, 3])
    run()
    _deliver(spark, landing, "second", [3, 4, 5, 5, 6])    # a second part, with copies
    run()
    for name in starts:      # as if the job died after writing its last batch
        _forget_commit(f"{scratch_dir}/{name}-ckpt", 1)
    _deliver(spark, landing, "third", [1, 2, 6])           # nothing but copies
    run()

    rows = S.ingested_rows(spark, f"{scratch_dir}/ingest")
    assert sorted(r.line_no for r in rows.collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r.generated for r in S.loaded_rows(spark, f"{scratch_dir}/load").collect()) == [1, 2, 3, 4, 5, 6]
    assert _key_rows(S.loaded_files(spark, f"{scratch_dir}/load")) == [("one.csv", 6)]
    assert _key_rows(S.state_totals(spark, f"{scratch_dir}/states")) == [("Goa", 6, 21, 6)]
    assert [r[1:] for r in _key_rows(S.daily_totals_with_cutoff(spark, f"{scratch_dir}/daily"))] == [(21, 6, 0)]
    assert [r[1:] for r in _key_rows(S.hourly_arrivals(spark, f"{scratch_dir}/hourly"))] == [(1, 6)]


def test_loads_are_appended_to_the_table_once(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"

    def run():
        S.run_until_caught_up(S.start_incremental_load(S.read_line_stream(spark, landing, 1), out, ckpt, table))
        return sorted(r.generated for r in spark.table(table).collect())

    _deliver(spark, landing, "first", [1, 2])
    there = P.valid_rows(spark.read.parquet(landing))
    table = catalog.create_table_of_loads(spark, there, unique_name("loads"), "enrolment", f"{scratch_dir}/table")
    assert run() == [1, 1, 2, 2]
    _forget_commit(ckpt, 0)      # as if the job died after its first batch
    assert run() == [1, 1, 2, 2]
    _deliver(spark, landing, "second", [2, 3])
    assert run() == [1, 1, 2, 2, 3]


def test_second_call_with_the_same_folder_loads_nothing_twice(spark, root, scratch_dir):
    from enrolstat.plans import jobs
    data_dir = os.path.join(root, "sf0.001")
    there = tables.enrolment_counts(spark, data_dir)
    table = catalog.create_table_of_loads(spark, there, unique_name("loads"), "enrolment", f"{scratch_dir}/table")
    first = jobs.continue_feed_load(spark, data_dir, table, f"{scratch_dir}/load").count()
    assert first > there.count()
    assert jobs.continue_feed_load(spark, data_dir, table, f"{scratch_dir}/load").count() == first


def test_reading_back_does_not_gather_a_batch_in_one_task(spark, odd_lines, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _publish(_land(spark, odd_lines, landing, 1), landing)
    S.run_until_caught_up(S.start_ingest(S.read_line_stream(spark, landing), out, f"{scratch_dir}/ckpt"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as if the batch was large
    try:
        plan = S.ingested_rows(spark, out)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
