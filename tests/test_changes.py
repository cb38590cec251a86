"""Changes from month to month, the forecast, official district names, audits and
releases, on small tables with results worked out by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from enrolstat.plans import audits, changes, quality
from enrolstat.schema import DIRECTORY_SCHEMA, ENROLMENT_SCHEMA


def table(spark, *rows):
    """rows: dictionaries of the columns that matter; the others are alike."""
    base = dict(reg_date=dt.date(2016, 1, 5), registrar="R", private_agency="A", state="S", district="D", sub_district="U",
                pincode="010001", gender="F", age=30, generated=1, rejected=0, mobile_number=0, email_id=0)
    return spark.createDataFrame([tuple((base | r).values()) for r in rows], ENROLMENT_SCHEMA)


def month(m: int) -> dt.date:
    return dt.date(2016, m, 9)


def test_effects_add_up_to_the_change(spark):
    e = table(spark, dict(reg_date=month(1), generated=50, rejected=50), dict(reg_date=month(2), generated=80, rejected=20),
              dict(reg_date=month(1), state="Gone", generated=30, rejected=70), dict(reg_date=month(2), state="New", generated=10, rejected=0),
              dict(reg_date=month(4), generated=5, rejected=5), dict(reg_date=month(3), state="None", generated=0, rejected=0))
    found = {r["state"]: r for r in changes.acceptance_change_by_state(e).collect()}
    assert set(found) == {"S", "Gone", "New"} and found["New"]["previous_pct"] is None
    assert found["New"]["rate_effect"] == found["Gone"]["rate_effect"] == 0
    assert found["S"]["rate_effect"] == pytest.approx((100 / 110 + 0.5) / 2 * 30)
    assert sum(r["rate_effect"] + r["mix_effect"] for r in found.values()) == pytest.approx(100 * 90 / 110 - 40)


def test_drift_counts_the_years_between_ages(spark):
    e = table(spark, dict(reg_date=month(1), age=10, generated=2), dict(reg_date=month(2), age=10, generated=5),
              dict(reg_date=month(2), age=20, generated=5), dict(reg_date=month(3), age=20, rejected=1), dict(reg_date=month(3), age=10, generated=2),
              dict(reg_date=month(3), age=None, generated=99), dict(reg_date=month(5), age=50))
    found = changes.district_age_profile_drift(e).orderBy("month").collect()
    assert [(r["month"].month, r["applicants"], r["previous_applicants"], round(r["drift_years"], 9)) for r in found] == [
        (2, 10, 2, 5.0), (3, 4, 10, 0.0)]


def test_forecast_is_no_worse_than_the_last_week(spark):
    start, days = dt.date(2016, 1, 4), 26 * 7
    weekly = [40, 10, 12, 9, 11, 0, 3]
    rows = [dict(reg_date=start + dt.timedelta(d), state=state, generated=weekly[d % 7] * (d * 7919 % 5 + 1))
            for d in range(days) for state in ("S", "T") if d % 7 != 5]
    found = changes.state_card_forecast(table(spark, *rows)).collect()
    last = start + dt.timedelta(days - 1)
    made = {(r["state"], r["reg_date"]): r["generated"] for r in rows}
    assert len(found) == 2 * 56 and all(r["forecast"] >= 0 for r in found)
    assert {r["day"] > last for r in found if r["generated"] is None} == {True}
    checked = [r for r in found if r["day"] <= last]
    assert len(checked) == 56 and all(r["generated"] == made.get((r["state"], r["day"]), 0) for r in checked)
    repeated = sum((made.get((r["state"], r["day"] - dt.timedelta(7 * ((27 - (last - r["day"]).days) // 7 + 1))), 0) - r["generated"]) ** 2
                   for r in checked)
    assert sum((r["forecast"] - r["generated"]) ** 2 for r in checked) <= repeated


def test_forecast_for_known_days_uses_older_rows_only(spark):
    rows = [dict(reg_date=dt.date(2016, 1, 1) + dt.timedelta(d), generated=d % 11) for d in range(150)]
    changed = rows[:-28] + [r | dict(generated=1000) for r in rows[-28:]]
    first, second = ({r["day"]: r["forecast"] for r in changes.state_card_forecast(table(spark, *t)).where("generated IS NOT NULL").collect()}
                     for t in (rows, changed))
    assert first == second
    assert changes.state_card_forecast(table(spark, rows[0]).where("false")).count() == 0


def test_most_postal_codes_decide_a_district_name(spark):
    directory = spark.createDataFrame([("1", "S", "Alpha", "U"), ("2", "S", "Beta", "U"), ("3", "T", "Gamma", "U")], DIRECTORY_SCHEMA)
    e = table(spark, *[dict(district="Alfa", pincode=p) for p in "11233"], *[dict(district="Tied", pincode=p) for p in "12"],
              dict(district="Unknown", pincode="3"), dict(district="Beta", pincode="1"))
    names = quality.official_district_names(e, directory)
    assert {tuple(r) for r in names.collect()} == {("S", "Alfa", 5, "Alpha"), ("S", "Tied", 2, None), ("S", "Unknown", 1, None)}
    corrected = quality.with_official_districts(e, names)
    assert corrected.where("reported_district = 'Alfa' AND district = 'Alpha'").count() == 5 and corrected.count() == e.count()
    again = quality.official_district_names(corrected.drop("reported_district"), directory)
    assert again.where("official IS NOT NULL").count() == 0


def test_expected_rejections_are_those_of_alike_applicants(spark):
    e = table(spark, dict(private_agency="A", generated=8, rejected=2), dict(private_agency="B", generated=2, rejected=8),
              dict(private_agency="B", gender="M", generated=5, rejected=0), dict(private_agency="C", generated=0), dict(age=None, rejected=9))
    found = {r["private_agency"]: tuple(r[1:]) for r in audits.agency_rejections_vs_expected(e).collect()}
    assert found == {"A": (10, 2, 5.0, 0.4), "B": (15, 8, 5.0, 1.6)}


def test_audit_sample_scales_up(spark):
    rows = [dict(state="Big", generated=g, age=k, district="North" if k % 3 else "South") for k, g in enumerate([1, 2, 5, 400] * 40)]
    rows += [dict(state="Small", generated=7)] * 3 + [dict(state="None", generated=0)]
    e = table(spark, *rows)
    found = audits.card_audit_sample(e, 500).collect()
    total = sum(r["generated"] for r in rows if r["state"] == "Big")
    big = [r for r in found if r["state"] == "Big"]
    assert sum(r["sampled_cards"] for r in big) == 500 and all(r["sampled_cards"] <= r["generated"] for r in big)
    assert {r["weight"] for r in big} == {total / 500}
    north = sum(r["generated"] for r in rows if r["state"] == "Big" and r["district"] == "North") / total
    assert abs(sum(r["sampled_cards"] for r in big if r["district"] == "North") / 500 - north) < 0.08
    assert [(r["sampled_cards"], r["weight"]) for r in found if r["state"] == "Small"] == [(21, 1.0)]
    assert sorted(audits.card_audit_sample(e.repartition(5), 500).collect()) == sorted(found)
    assert sorted(audits.card_audit_sample(e, 500, seed=1).collect()) != sorted(found)


def test_no_released_group_is_small(spark):
    e = table(spark, dict(sub_district="Large", generated=12), dict(sub_district="a", generated=6), dict(sub_district=None, generated=6),
              dict(district="E", generated=4), dict(district="F", generated=7), dict(state="T", generated=5), dict(state="V", rejected=5),
              dict(gender="M", generated=9))
    found = {tuple(r[2:]) for r in audits.public_release_table(e).where("gender = 'F'").collect()}
    assert found == {("S", "D", "Large", 12, 0), ("S", "D", None, 12, 0), ("S", None, None, 11, 0), (None, None, None, 6, 5)}
    assert audits.public_release_table(e).where("gender = 'M'").count() == 0
