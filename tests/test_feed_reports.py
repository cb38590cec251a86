"""Feed reports on small hand-built deliveries.  All file names, lines and
times are made up for the tests."""

from __future__ import annotations

import datetime as dt

from enrolstat.plans import feed
from enrolstat.schema import FEED_LINE_SCHEMA, MANIFEST_SCHEMA

LINE = "20160601,Reg A,Agency 1,North,Alpha,A1,010001,M,30,{g},{r},0,1"
T0 = dt.datetime(2016, 6, 2, 9, 0, 0)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_reconciliation_statuses(spark):
    a, b, c, d, e = (f"enrol-feed/20160601/R01_A0001_{i}.csv" for i in range(5))
    lines = lines_df(spark, [
        (a, 1, LINE.format(g=1, r=0), T0), (a, 2, LINE.format(g=2, r=0), T0),
        (a, 2, LINE.format(g=2, r=0), T0),            # a copy of line 2
        (b, 1, LINE.format(g=1, r=0), T0), (b, 2, "", T0), (b, 3, "bad,line", T0),
        (c, 1, LINE.format(g=1, r=0), T0), (c, 2, LINE.format(g=1, r=1), T0),
        (e, 1, LINE.format(g=5, r=0), T0),
    ])
    manifest = spark.createDataFrame([
        (a, "Reg A", "Agency 1", dt.date(2016, 6, 1), 2, T0),
        (b, "Reg A", "Agency 1", dt.date(2016, 6, 1), 2, T0),
        (c, "Reg A", "Agency 1", dt.date(2016, 6, 1), 1, T0),
        (d, "Reg A", "Agency 1", dt.date(2016, 6, 1), 4, T0),
    ], MANIFEST_SCHEMA)
    got = {r.file_name: (r.declared_lines, r.received_lines, r.valid_lines, r.status)
           for r in feed.feed_manifest_reconciliation(lines, manifest).collect()}
    assert got == {a: (2, 2, 2, "ok"), b: (2, 2, 1, "short"), c: (1, 2, 2, "over"),
                   d: (4, 0, 0, "missing"), e: (None, 1, 1, "unannounced")}


def test_resent_file_replaces_the_original(spark):
    orig = "enrol-feed/20160601/R01_A0001_7.csv"
    resent = "enrol-feed/20160601/R01_A0001_7_resent.csv"
    other = "enrol-feed/20160601/R01_A0001_8.csv"
    lonely = "enrol-feed/20160601/R01_A0001_9_resent.csv"
    lines = lines_df(spark, [
        (orig, 1, LINE.format(g=1, r=0), T0), (orig, 2, LINE.format(g=1, r=0), T0),
        (resent, 1, LINE.format(g=3, r=0), T0 + dt.timedelta(days=3)),
        (other, 1, LINE.format(g=4, r=0), T0),
        (lonely, 1, LINE.format(g=5, r=0), T0),
    ])
    got = sorted((r.file_name, r.line_no, r.generated)
                 for r in feed.latest_resend_wins(lines).collect())
    assert got == sorted([(other, 1, 4), (resent, 1, 3), (lonely, 1, 5)])


def test_late_files_round_down_whole_hours(spark):
    day_end = dt.datetime(2016, 6, 2)
    on_edge = "enrol-feed/20160601/R01_A0001_1.csv"
    late = "enrol-feed/20160601/R01_A0001_2.csv"
    no_day = "elsewhere/R01_A0001_3.csv"
    bad_day = "enrol-feed/20160631/R01_A0001_4.csv"
    lines = lines_df(spark, [
        (on_edge, 1, "x", day_end + dt.timedelta(hours=48, minutes=59)),
        (late, 1, "x", day_end + dt.timedelta(hours=49, minutes=30)),
        (late, 2, "x", day_end + dt.timedelta(hours=70)),
        (no_day, 1, "x", day_end + dt.timedelta(days=9)),
        (bad_day, 1, "x", day_end + dt.timedelta(days=9)),
    ])
    got = [(r.file_name, r.file_day, r.hours_late) for r in feed.late_file_report(lines).collect()]
    assert got == [(late, dt.date(2016, 6, 1), 49)]


def test_feed_against_table_only_on_shared_days(spark):
    from tests.edge import edge_table
    e = edge_table(spark)
    f = "enrol-feed/20200101/R01_A0001_1.csv"
    lines = lines_df(spark, [
        (f, 1, "20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,7,2,0,2", T0),
        (f, 2, "20200101,Reg A,Agency 1,Far,Alpha,A1,010001,M,0,1,0,0,2", T0),
        (f, 3, "20300101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,1,0,0,2", T0),
    ])
    got = sorted(tuple(r) for r in feed.feed_vs_table_by_day(e, lines).collect())
    assert got == [(dt.date(2020, 1, 1), "Far", 0, 0, 1, 0),
                   (dt.date(2020, 1, 1), "North", 10, 4, 7, 2)]
