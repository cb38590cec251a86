"""Hand-checked answers on the small edge table."""

from __future__ import annotations

import pytest

from enrolstat.plans import coverage, gender, statistics, totals
from tests.edge import edge_table


@pytest.fixture(scope="module")
def e(spark):
    return edge_table(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx_rows(df, places=6):
    return [tuple(round(v, places) if isinstance(v, float) else v for v in r)
            for r in df.collect()]


def test_distinct_counts(e):
    assert rows(coverage.registrar_count(e)) == [(3,)]
    assert rows(coverage.state_count(e)) == [(5,)]
    assert rows(coverage.pincode_count(e)) == [(10,)]
    assert coverage.agencies_by_state(e).count() == 7
    assert sorted(rows(coverage.registrar_names(e))) == [("Reg A",), ("Reg B",), ("Reg C",)]


def test_per_state_counts_are_ordered(e):
    assert rows(coverage.districts_per_state(e)) == [
        ("East", 2), ("North", 2), ("South", 2), ("Void", 1), ("West", 1)]
    assert rows(coverage.agency_count_by_state(e)) == [
        ("East", 1), ("North", 2), ("South", 2), ("Void", 1), ("West", 1)]
    assert rows(coverage.gender_rows_by_state(e)) == [
        ("East", 1, 1), ("North", 2, 2), ("South", 1, 2), ("Void", 1, 0), ("West", 0, 1)]
    subs = rows(coverage.sub_districts_per_district(e))
    assert len(subs) == 8
    assert ("North", "Alpha", 2) in subs and ("South", "Beta", 2) in subs
    assert all(n == 1 for s, d, n in subs if (s, d) not in {("North", "Alpha"), ("South", "Beta")})


def test_sums(e):
    assert rows(totals.contact_totals(e)) == [(12, 8)]
    assert sorted(rows(totals.generated_by_state(e))) == [
        ("East", 8), ("North", 10), ("South", 8), ("Void", 0), ("West", 3)]
    assert sorted(rows(totals.rejected_in_states(e, ["North", "South", "North", "Nowhere"]))) == [
        ("North", 6), ("South", 6)]


def test_top_lists_break_ties_by_name(e):
    assert rows(totals.top_states_by_generated(e)) == [("North", 10), ("East", 8), ("South", 8)]
    assert rows(totals.top_agencies_by_generated(e)) == [
        ("Agency 4", 11), ("Agency 1", 8), ("Agency 2", 5)]
    assert rows(totals.top_enrolment_rows(e)) == [("Twin", 9), ("Gamma", 7), ("Alpha", 5)]
    assert rows(totals.top_districts_by_enrolment(e)) == [
        ("North", "Alpha", 9), ("South", "Twin", 9), ("East", "Gamma", 7)]


def test_gender_shares(e):
    assert approx_rows(gender.top_states_by_male_share(e)) == [
        ("North", 90.0), ("South", 37.5), ("East", 25.0)]
    assert approx_rows(gender.top_states_by_female_share(e)) == [
        ("West", 100.0), ("East", 75.0), ("South", 50.0)]
    shares = {r[0]: r[1:] for r in rows(gender.gender_share_by_state(e))}
    assert shares["Void"] == (None, None)


def test_crossed_drilldowns(e):
    assert approx_rows(gender.top_districts_by_female_rejection(e)) == [
        ("Gamma", 100.0), ("Alpha", 75.0), ("Twin", 25.0)]
    assert approx_rows(gender.top_districts_by_female_rejection(e, by_state=True)) == [
        ("East", "Gamma", 100.0), ("North", "Twin", 100.0), ("North", "Alpha", 75.0)]
    assert approx_rows(gender.top_districts_by_male_rejection(e)) == [
        ("Delta", 100.0), ("Twin", 100.0), ("Beta", 0.0)]
    assert approx_rows(gender.top_districts_by_male_rejection(e, by_state=True)) == [
        ("East", "Delta", 100.0), ("South", "Twin", 100.0), ("East", "Gamma", 0.0)]


def test_rows_in_top_states_is_a_filter(e):
    got = gender.rows_in_top_states(e)
    assert got.count() == 10
    assert {r.state for r in got.collect()} == {"North", "South", "East"}


def test_statistics(e):
    summary = {r.summary: r for r in statistics.numeric_summary(e).collect()}
    assert summary["count"].age == 12
    assert round(summary["mean"].age, 6) == 42.583333
    assert round(summary["stddev"].age, 6) == 33.129109
    assert round(summary["mean"].generated, 6) == 2.416667
    assert round(summary["stddev"].generated, 6) == 1.880925
    assert round(statistics.age_mobile_correlation(e).first().correlation, 6) == 0.014776


def test_age_buckets_closed_on_the_right(e):
    assert rows(statistics.age_bounds(e)) == [(0, 100, 10)]
    assert approx_rows(statistics.acceptance_by_age_bucket(e)) == [
        ("0_10", 55.555556), ("10_20", 71.428571), ("20_30", 33.333333), ("30_40", 100.0),
        ("40_50", 100.0), ("60_70", 85.714286), ("70_80", None), ("80_90", 66.666667),
        ("90_100", 100.0)]


def test_gender_report_equals_its_parts(e):
    got = {(r.report, r.rank): (r.name, r.value) for r in gender.gender_report(e).collect()}

    def ranked(df, name, value):
        return {i + 1: (r[name], r[value]) for i, r in enumerate(df.collect())}

    parts = {
        "male_states": ranked(gender.top_states_by_male_share(e), "state", "male_pct"),
        "female_states": ranked(gender.top_states_by_female_share(e), "state", "female_pct"),
        "female_rejection": ranked(gender.top_districts_by_female_rejection(e),
                                   "district", "female_rejected_pct"),
        "male_rejection": ranked(gender.top_districts_by_male_rejection(e),
                                 "district", "male_rejected_pct"),
    }
    from enrolstat.operators.buckets import acceptance_by_bucket
    parts["age"] = {r.bucket: (r.age_group, r.percentage_summary)
                    for r in acceptance_by_bucket(e).collect()}
    want = {(report, rank): v for report, rows_ in parts.items() for rank, v in rows_.items()}
    assert got.keys() == want.keys()
    for key, (name, value) in want.items():
        assert got[key][0] == name
        assert (got[key][1] is None and value is None) or abs(got[key][1] - value) < 1e-9
    # Bucket 6 (50_60) is empty, so the age ranks skip it.
    assert ("age", 6) not in got and got[("age", 7)][0] == "60_70"


def test_monthly_trend_needs_the_previous_calendar_month(spark):
    import datetime as dt
    from enrolstat.plans import activity
    from tests.edge import EDGE_LINES
    lines = [EDGE_LINES[0], EDGE_LINES[0].replace("20200101", "20200215"),
             EDGE_LINES[0].replace("20200101", "20200410")]
    got = [(r.month, r.generated, r.generated_change)
           for r in activity.registrar_monthly_trend(edge_table(spark, lines)).orderBy("month").collect()]
    assert got == [(dt.date(2020, 1, 1), 4, None), (dt.date(2020, 2, 1), 4, 0),
                   (dt.date(2020, 4, 1), 4, None)]


def test_state_gaps_are_whole_empty_months(spark):
    import datetime as dt
    from enrolstat.plans import activity
    from tests.edge import EDGE_LINES
    lines = [EDGE_LINES[0], EDGE_LINES[0].replace("20200101", "20200215"),
             EDGE_LINES[0].replace("20200101", "20200410"),
             EDGE_LINES[0].replace("20200101", "20200905")]
    got = [tuple(r) for r in
           activity.registrar_state_gaps(edge_table(spark, lines)).orderBy("gap_start").collect()]
    assert got == [("Reg A", "North", dt.date(2020, 3, 1), 1, dt.date(2020, 4, 1)),
                   ("Reg A", "North", dt.date(2020, 5, 1), 4, dt.date(2020, 9, 1))]
