"""A small enrolment table, built by the tests, that exercises ties,
namesake districts, a third gender code, zero denominators, bucket
boundaries and an empty bucket.  All values are invented.

`Twin` is a district of two states, the two `Beta B1` rows are exact copies,
one row has gender `T`, the `Void` state has no applications, postal codes
start with a zero, ages 10, 20, 50, 90 and 100 lie on bucket edges and the
bucket 50_60 is empty.
"""

from __future__ import annotations

import datetime as dt

from enrolstat.schema import ENROLMENT_SCHEMA

EDGE_LINES = [
    "20200101,Reg A,Agency 1,North,Alpha,A1,010001,M,0,4,1,0,2",
    "20200101,Reg A,Agency 1,North,Alpha,A2,010002,F,10,1,3,1,1",
    "20200101,Reg A,Agency 2,North,Twin,T1,010003,M,11,5,0,2,0",
    "20200102,Reg B,Agency 2,North,Twin,T1,010003,F,20,0,2,0,0",
    "20200102,Reg B,Agency 1,South,Twin,T2,020001,M,21,3,6,1,3",
    "20200102,Reg B,Agency 3,South,Beta,B1,020002,F,35,2,0,0,1",
    "20200102,Reg B,Agency 3,South,Beta,B1,020002,F,35,2,0,0,1",
    "20200103,Reg A,Agency 3,South,Beta,B2,020003,T,50,1,0,3,0",
    "20200103,Reg C,Agency 4,East,Gamma,G1,030001,F,64,6,1,0,4",
    "20200103,Reg C,Agency 4,East,Delta,D1,030002,M,90,2,1,1,0",
    "20200104,Reg C,Agency 4,West,Omega,O1,040001,F,100,3,0,0,0",
    "20200104,Reg C,Agency 2,Void,Zero,Z1,050001,M,75,0,0,0,0",
]


def edge_rows(lines=EDGE_LINES):
    out = []
    for line in lines:
        f = line.split(",")
        d = dt.datetime.strptime(f[0], "%Y%m%d").date()
        out.append((d, *f[1:8], *[int(x) for x in f[8:13]]))
    return out


def edge_table(spark, lines=EDGE_LINES):
    return spark.createDataFrame(edge_rows(lines), ENROLMENT_SCHEMA)


def with_changes(spark, **changes):
    """The edge table with some columns replaced in every row."""
    rows = []
    for r in edge_rows():
        d = dict(zip(ENROLMENT_SCHEMA.fieldNames(), r))
        d.update(changes)
        rows.append(tuple(d[c] for c in ENROLMENT_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, ENROLMENT_SCHEMA)
