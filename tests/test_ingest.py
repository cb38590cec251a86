"""Parsing rules for delivered lines, one altered line per case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from enrolstat.schema import FEED_LINE_SCHEMA
from enrolstat.sources import feed as P

GOOD = "20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1,0,2"
ARRIVED = dt.datetime(2020, 1, 2, 10, 0, 0)


def lines_df(spark, lines, file_name="enrol-feed/20200101/R01_A0001_0001.csv"):
    rows = [(file_name, i + 1, text, ARRIVED) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def parse_one(spark, line):
    return P.parse_lines(lines_df(spark, [line])).first()


def test_good_line_is_typed(spark):
    r = P.valid_rows(lines_df(spark, [GOOD])).first()
    assert r.reg_date == dt.date(2020, 1, 1)
    assert (r.registrar, r.pincode, r.gender) == ("Reg A", "010001", "M")
    assert (r.age, r.generated, r.rejected, r.mobile_number, r.email_id) == (0, 4, 1, 0, 2)


def test_fields_trimmed_at_the_ends_only(spark):
    r = parse_one(spark, "20200101, Reg  A\t,\tAgency 1 ,North,Alpha,A1,010001,M,0,4,1,0,2\r")
    assert r.reason is None
    assert (r.registrar, r.private_agency, r.email_id) == ("Reg  A", "Agency 1", 2)


def test_empty_text_stays_empty(spark):
    r = parse_one(spark, "20200101,Reg A,Agency 1,North,Alpha,,010001,M,0,4,1,0,2")
    assert r.reason is None and r.sub_district == ""


def test_quotes_are_kept(spark):
    r = parse_one(spark, '20200101,Reg A,"Agency 1",North,Alpha,A1,010001,M,0,4,1,0,2')
    assert r.private_agency == '"Agency 1"'


def test_fourteenth_field_is_ignored(spark):
    r = parse_one(spark, GOOD + ",extra")
    assert r.reason is None and r.email_id == 2


def test_signed_integers(spark):
    r = parse_one(spark, "20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,+5,-4,1,0,2")
    assert r.reason is None and (r.age, r.generated) == (5, -4)


@pytest.mark.parametrize("line", ["", "   ", "\t\r"])
def test_blank_lines_are_skipped(spark, line):
    df = lines_df(spark, [GOOD, line])
    assert P.valid_rows(df).count() == 1
    assert P.quarantined_lines(df).count() == 0
    assert P.line_counts(df).first().asDict() == {"valid": 1, "invalid": 0, "blank": 1}


@pytest.mark.parametrize("line,reason", [
    ("20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1", "too_few_fields"),
    ("date,registrar,private_agency,state,district,sub_district,pincode,gender,age,"
     "generated,rejected,mobile_number,email_id", "bad_date"),
    ("20200231,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1,0,2", "bad_date"),
    ("2020-01-01,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1,0,2", "bad_date"),
    ("2020011,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1,0,2", "bad_date"),
    (",Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1,0,2", "bad_date"),
    ("20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,,4,1,0,2", "bad_integer"),
    ("20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,x,1,0,2", "bad_integer"),
    ("20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1.5,0,2", "bad_integer"),
    ("20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1,NA,2", "bad_integer"),
    ("20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1,0,99999999999999999999", "bad_integer"),
])
def test_malformed_lines_are_quarantined_with_a_reason(spark, line, reason):
    df = lines_df(spark, [GOOD, line])
    q = P.quarantined_lines(df).collect()
    assert [(r.line_no, r.line, r.reason) for r in q] == [(2, line, reason)]
    assert P.valid_rows(df).count() == 1


def test_strict_loader_fails_even_when_the_column_is_not_used(spark):
    df = lines_df(spark, [GOOD, "20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1,0,x"])
    with pytest.raises(PySparkException, match="malformed feed line"):
        P.strict_rows(df).select("state").collect()


def test_strict_loader_accepts_clean_lines_and_skips_blanks(spark):
    df = lines_df(spark, [GOOD, "", GOOD.replace("Alpha", "Beta")])
    assert P.strict_rows(df).count() == 2


def test_copies_of_a_line_count_once(spark):
    df = lines_df(spark, [GOOD]).unionByName(lines_df(spark, [GOOD]))
    assert df.count() == 2
    assert P.valid_rows(df).count() == 1


def test_every_non_blank_line_lands_in_one_output(spark, root):
    import os
    from enrolstat.sources import tables
    lines = tables.feed_lines(spark, os.path.join(root, "odd"))
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    counts = P.line_counts(lines).first()
    assert counts.valid + counts.invalid + counts.blank == distinct.count()
    keys_valid = P.valid_rows(lines).select("file_name", "line_no")
    keys_bad = P.quarantined_lines(lines).select("file_name", "line_no")
    assert keys_valid.intersect(keys_bad).count() == 0


def test_parsed_lines_written_in_one_pass(spark, scratch_dir):
    df = lines_df(spark, [GOOD, "", "20200101,x"])
    out = f"{scratch_dir}/parsed"
    P.write_parsed_lines(df, out)
    assert P.read_valid(spark, out).count() == 1
    assert [r.reason for r in P.read_quarantine(spark, out).collect()] == ["too_few_fields"]
    assert P.read_outcome_counts(spark, out).first().asDict() == {
        "valid": 1, "invalid": 1, "blank": 1}
