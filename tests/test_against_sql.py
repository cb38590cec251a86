"""Every report with a SQL statement of its result must agree with DuckDB
over the same Parquet tables, on clean data and on the dirty copy."""

from __future__ import annotations

import os

import pytest

from tests.duckdb_check import assert_same, duck
from tests.registry import CHECKED

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(root):
    return {d: duck(os.path.join(root, d)) for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_report_matches_sql(spark, root, connections, name, dataset):
    job, sql, ordered = CHECKED[name]
    data_dir = os.path.join(root, dataset)
    assert_same(job(spark, data_dir), connections[dataset], sql, ordered=ordered)
