"""Loading headerless comma-separated files: round trip, repeated rows kept,
malformed lines fail the strict load or are set aside."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from enrolstat.sources import feed as P
from tests.edge import EDGE_LINES, edge_table


def _write(folder, name, lines, trailing_blank=True):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + ("\n\n" if trailing_blank else "\n"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_round_trip_keeps_every_row(spark, scratch_dir):
    _write(f"{scratch_dir}/in", "part-1.csv", EDGE_LINES[:6])
    _write(f"{scratch_dir}/in", "part-2.csv", EDGE_LINES[6:])
    got = P.ingest_csv(spark, f"{scratch_dir}/in")
    assert got.count() == 12, "the two copies of the Beta row both stay"
    assert _sorted(got) == _sorted(edge_table(spark))


def test_strict_load_fails_on_a_bad_line(spark, scratch_dir):
    bad = EDGE_LINES[0].replace(",0,4,1,0,2", ",0,4,x,0,2")
    _write(f"{scratch_dir}/in", "part-1.csv", EDGE_LINES[1:] + [bad])
    with pytest.raises(PySparkException, match="bad_integer"):
        P.ingest_csv(spark, f"{scratch_dir}/in").select("state").collect()


def test_lenient_load_sets_bad_lines_aside(spark, scratch_dir):
    header = ("date,registrar,private_agency,state,district,sub_district,pincode,gender,"
              "age,generated,rejected,mobile_number,email_id")
    _write(f"{scratch_dir}/in", "part-1.csv", [header] + EDGE_LINES + ["20200101,short"])
    assert P.ingest_csv(spark, f"{scratch_dir}/in", strict=False).count() == 12
    reasons = sorted(r.reason for r in P.quarantined_csv_lines(spark, f"{scratch_dir}/in").collect())
    assert reasons == ["bad_date", "too_few_fields"]


def test_tables_load_straight_from_files(spark, scratch_dir):
    import uuid
    from enrolstat.sources import catalog
    _write(f"{scratch_dir}/in", "part-1.csv", EDGE_LINES)
    db = f"files_{uuid.uuid4().hex[:8]}"
    ext = catalog.load_external_table(spark, f"{scratch_dir}/in", db, "ext", f"{scratch_dir}/ext")
    managed = catalog.load_managed_table(spark, f"{scratch_dir}/in", db, "managed")
    assert _sorted(ext) == _sorted(managed) == _sorted(edge_table(spark))
    first = catalog.preview(managed, 2, order_by=["age"]).collect()
    assert [r.age for r in first] == [0, 10]
