"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from enrolstat.plans import approximate, coverage
from enrolstat.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def e(request, spark, root):
    return tables.enrolment_counts(spark, os.path.join(root, request.param))


def test_distinct_postal_codes_within_five_percent(e):
    exact = coverage.pincode_count(e).first()[0]
    est = approximate.approx_pincode_count(e).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_districts_per_state_within_five_percent_and_small_counts_exact(e):
    exact = dict(map(tuple, coverage.districts_per_state(e).collect()))
    est = dict(map(tuple, approximate.approx_districts_per_state(e).collect()))
    assert set(est) == set(exact)
    for state, n in exact.items():
        if n < 20:
            assert est[state] == n
        assert abs(est[state] - n) <= 0.05 * n


def test_quartiles_have_ranks_within_one_percent(e):
    got = {r.state: r for r in approximate.approx_age_quantiles_by_state(e).collect()}
    ages = (e.filter(F.col("age").isNotNull()).groupBy("state")
             .agg(F.sort_array(F.collect_list("age")).alias("ages")).collect())
    assert set(got) == {r.state for r in ages}
    for r in ages:
        n = len(r.ages)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            value = getattr(got[r.state], name)
            target = math.ceil(q * n)
            first = r.ages.index(value) + 1
            last = n - r.ages[::-1].index(value)
            # Some rank at which the value sits must be close to the exact rank.
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_heavy_agencies(e):
    per = dict(map(tuple, e.groupBy("private_agency").agg(F.sum("generated")).collect()))
    total = sum(v for v in per.values() if v is not None)
    got = dict(map(tuple, approximate.approx_heavy_agencies(e).collect()))
    must = {a for a, v in per.items() if v is not None and v >= 0.01 * total}
    assert must <= set(got)
    for agency, est in got.items():
        assert per[agency] >= 0.005 * total
        assert abs(est - per[agency]) <= 0.005 * total
