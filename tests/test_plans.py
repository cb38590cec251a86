"""Physical plans: reports stay in the JVM, filters reach the scan, the
drill-downs broadcast their few chosen states, and building a report runs
no job."""

from __future__ import annotations

import os

import pytest

from enrolstat.plans import activity, coverage, gender, jobs, quality, statistics, totals
from enrolstat.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def e(spark, root):
    return tables.enrolment_counts(spark, os.path.join(root, "sf0.01"))


REPORTS = [coverage.coverage_report, totals.totals_report, statistics.statistics_report,
           gender.gender_report, activity.geo_rollup_totals, activity.agency_day_anomalies,
           quality.dedupe_enrolment_rows, quality.place_spelling_variants]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_no_python_evaluation(e, report):
    plan = plan_of(report(e))
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"]:
        assert python_node not in plan


def test_state_filter_reaches_the_scan(e):
    plan = plan_of(totals.rejected_in_states(e, ["NATION_0"]))
    assert "PushedFilters: [In(state" in plan or "PushedFilters: [IsNotNull(state), EqualTo(state" in plan


def test_scan_reads_only_needed_columns(e):
    plan = plan_of(totals.generated_by_state(e))
    assert "ReadSchema: struct<state:string,generated:bigint>" in plan


def test_drilldown_broadcasts_the_chosen_states(e):
    df = gender.top_districts_by_female_rejection(e)
    planned = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in planned and "LeftSemi" in planned
    assert "SortMergeJoin" not in planned


def test_top_k_is_a_bounded_sort(e):
    plan = plan_of(totals.top_enrolment_rows(e))
    assert "TakeOrderedAndProject" in plan


def test_directory_join_does_not_shuffle_enrolments(spark, root):
    df = jobs.enrolments_with_directory_places(spark, os.path.join(root, "sf0.01"))
    assert "BroadcastHashJoin" in df._jdf.queryExecution().sparkPlan().toString()


def test_building_a_single_report_runs_no_job(spark, e):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    for report in [gender.top_districts_by_female_rejection, totals.top_agencies_per_state,
                   statistics.statistics_report, activity.geo_rollup_totals,
                   statistics.acceptance_by_age_bucket]:
        report(e)
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_per_group_top_k_is_limited_before_the_shuffle(e):
    plan = plan_of(totals.top_agencies_per_state(e))
    assert "WindowGroupLimit" in plan


def test_each_line_is_split_once(spark, root):
    from enrolstat.sources import feed as P
    lines = tables.feed_lines(spark, os.path.join(root, "sf0.01"))
    key = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        df = P.valid_rows(lines)
        logical = df._jdf.queryExecution().optimizedPlan().toString()
        physical = plan_of(df)
    finally:
        spark.conf.set(key, before)
    assert logical.count("split(") == 1
    assert "Generate" in physical
