"""All reports over delimited files: options change the rows they should.  All
lines are made up."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from enrolstat.plans import coverage, gender, statistics, totals
from enrolstat.plans.file_reports import reports_from_files
from tests.edge import EDGE_LINES, edge_table


def write(folder, lines):
    folder.mkdir()
    (folder / "part-1.csv").write_bytes("\n".join(lines[:5]).encode())
    (folder / "part-2.csv").write_bytes("\n".join(lines[5:]).encode() + b"\n\n")
    return str(folder)


def plain(df):
    return sorted(str([round(float(x), 9) if c == "value" and x is not None else x for c, x in zip(df.columns, r)])
                  for r in df.collect())


def test_rows_are_those_of_each_report(spark, tmp_path):
    # A carriage return inside a field does not end its line.
    path = write(tmp_path / "in", [*EDGE_LINES, "20200101,short", "20200105,Reg\rA,Agency 1,North,Alpha,A1,010001,M,x,4,1,0,2"])
    found = reports_from_files(spark, path, k=2, buckets=4, states=["South"])
    e = edge_table(spark)
    reports = {"coverage": coverage.coverage_report(e), "totals": totals.totals_report(e, 2),
               "statistics": statistics.statistics_report(e, ["South"]), "gender": gender.gender_report(e, 2, 4)}
    for job, report in reports.items():
        own = found.where(f"job = '{job}'").select(*report.columns)
        assert plain(own) == plain(report)


def test_strict_run_fails_on_a_malformed_line(spark, tmp_path):
    path = write(tmp_path / "in", [*EDGE_LINES, "20200101,short"])
    with pytest.raises(PySparkException, match="too_few_fields"):
        reports_from_files(spark, path, strict=True)


def test_empty_files_give_empty_reports(spark, tmp_path):
    found = reports_from_files(spark, write(tmp_path / "in", [""]))
    assert found.where("report = 'registrar'").count() == 0 and found.where("report = 'registrar_count'").first()["value"] == 0
