"""Relations between reports that must hold on any data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from enrolstat.plans import activity, coverage, totals
from enrolstat.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def e(request, spark, root):
    return tables.enrolment_counts(spark, os.path.join(root, request.param))


def test_districts_sum_to_state_district_pairs(e):
    total = coverage.districts_per_state(e).agg(F.sum("district_count")).first()[0]
    assert total == coverage.sub_districts_per_district(e).count()


def test_agencies_sum_to_state_agency_pairs(e):
    total = coverage.agency_count_by_state(e).agg(F.sum("private_agencies")).first()[0]
    assert total == coverage.agencies_by_state(e).count()


def test_registrar_count_equals_names(e):
    assert coverage.registrar_count(e).first()[0] == coverage.registrar_names(e).count()


def test_rollup_levels_sum_to_the_whole(e):
    r = activity.geo_rollup_totals(e)
    sums = {row.level: (row.rows, row.g, row.rj) for row in r.groupBy("level").agg(
        F.sum("rows").alias("rows"), F.sum("generated").alias("g"),
        F.sum("rejected").alias("rj")).collect()}
    assert len(set(sums.values())) == 1
    assert sums["all"][0] == e.count()


def test_contact_totals_by_state_add_up(e):
    by_state = totals.contact_totals_by_state(e).agg(F.sum("email_id"), F.sum("mobile_number"))
    assert tuple(by_state.first()) == tuple(totals.contact_totals(e).first())
