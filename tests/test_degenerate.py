"""Degenerate inputs: constant columns, one age, and an empty table."""

from __future__ import annotations

from enrolstat.plans import activity, coverage, gender, statistics, totals
from enrolstat.schema import ENROLMENT_SCHEMA
from tests.edge import with_changes


def test_one_age_gives_one_bucket(spark):
    e = with_changes(spark, age=30)
    assert [tuple(r) for r in statistics.age_bounds(e).collect()] == [(30, 30, 0)]
    got = statistics.acceptance_by_age_bucket(e).collect()
    assert [r.age_group for r in got] == ["30_30"]


def test_constant_phone_counter_gives_null_correlation(spark):
    e = with_changes(spark, mobile_number=3)
    assert statistics.age_mobile_correlation(e).first().correlation is None


def test_fewer_than_two_rows_give_null_correlation(spark):
    e = with_changes(spark, mobile_number=0)
    assert statistics.age_mobile_correlation(e).first().correlation is None


def test_null_ages_are_dropped_from_buckets(spark):
    e = with_changes(spark, age=None)
    assert statistics.acceptance_by_age_bucket(e).count() == 0
    assert [tuple(r) for r in statistics.age_bounds(e).collect()] == [(None, None, None)]


def test_empty_table(spark):
    e = spark.createDataFrame([], ENROLMENT_SCHEMA)
    assert coverage.registrar_count(e).first()[0] == 0
    assert coverage.state_count(e).first()[0] == 0
    assert coverage.pincode_count(e).first()[0] == 0
    assert tuple(totals.contact_totals(e).first()) == (None, None)
    for report in [coverage.districts_per_state, totals.generated_by_state,
                   gender.gender_share_by_state, activity.geo_rollup_totals,
                   statistics.acceptance_by_age_bucket, totals.top_states_by_generated]:
        got = report(e).collect()
        if report is activity.geo_rollup_totals:
            assert len(got) == 1 and got[0].level == "all"
        else:
            assert got == []
    summary = {r.summary: r for r in statistics.numeric_summary(e).collect()}
    assert summary["count"].age == 0 and summary["mean"].age is None


def test_results_do_not_depend_on_partitioning(spark):
    from tests.edge import edge_table
    e = edge_table(spark)
    shuffled = e.repartition(5).orderBy("email_id", "age")
    for report in [totals.top_states_by_generated, gender.top_districts_by_female_rejection,
                   statistics.acceptance_by_age_bucket, totals.top_enrolment_rows]:
        assert report(e).collect() == report(shuffled).collect()
