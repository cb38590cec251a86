"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["enrolment_counts", "enrolment_feed_lines", "feed_manifest", "pincode_directory"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return ("f", round(v, 3))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("n", v is None, "" if v is None else v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, ordered: bool = False):
    """Same rows (as a multiset, or in order), doubles equal to 1e-9."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_coarse(x) for x in r))
        want = sorted(want, key=lambda r: tuple(_coarse(x) for x in r))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs expected {bad[0][1]}"
