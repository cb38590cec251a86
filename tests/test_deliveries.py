"""Files that repeat others, complete deliveries, totals as known and settlements,
on small feeds with results worked out by hand.  All lines are made up."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from itertools import combinations

import pytest

from enrolstat.operators.set_overlap import overlapping_sets
from enrolstat.plans import deliveries, jobs
from enrolstat.schema import ENROLMENT_COLUMNS, FEED_LINE_SCHEMA, MANIFEST_SCHEMA
from enrolstat.sources import catalog


def line(generated, day="20160601", registrar="Reg", place="P"):
    return f"{day},{registrar},Agency,State,{place},Sub,010001,F,30,{generated},1,0,0"


def at(day: int, month: int = 6) -> dt.datetime:
    return dt.datetime(2016, month, day, 12, tzinfo=dt.timezone.utc)


def feed(spark, files):
    """files: name -> (time received, lines)"""
    rows = [(name, k, text, when) for name, (when, lines) in files.items() for k, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def manifest(spark, *rows):
    """rows: (name, registrar, enrolment day of June, declared lines, time announced)"""
    return spark.createDataFrame([(name, registrar, "Agency", dt.date(2016, 6, day), n, when)
                                  for name, registrar, day, n, when in rows], MANIFEST_SCHEMA)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1.0])
def test_every_overlapping_pair_is_found(spark, least):
    rng = random.Random(7)
    sets = {}
    for k in range(150):   # one item is in every set, some are in many
        own = rng.sample(range(40), rng.randint(0, 3)) + rng.sample(range(100, 5000), rng.choice([0, 1, 2, 30]))
        sets[f"s{k:03d}"] = {"everywhere", *map(str, own)}
    for k in range(60):
        base = sets[f"s{k:03d}"]
        sets[f"t{k:03d}"] = set(rng.sample(sorted(base), max(1, len(base) * rng.randint(4, 10) // 10)))
    members = [(name, item) for name, items in sets.items() for item in items]
    rows = spark.createDataFrame(members + members[:50] + [("no item", None), (None, "everywhere")], "set_id string, item string")
    expected = {(a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
                if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}
    found = overlapping_sets(rows, least).collect()
    assert {tuple(r[:5]) for r in found} == expected and len(found) == len(expected)
    assert all(r["overlap"] == r["shared"] / (r["size_a"] + r["size_b"] - r["shared"]) for r in found)


def test_a_file_sent_for_another_day_is_a_near_copy(spark):
    lines = feed(spark, {"a.csv": (at(2), [line(1), line(2), line(3), line(3), "broken"]),
                         "b.csv": (at(3), [line(3, "20160602"), line(1, "20160602"), line(9)]),
                         "c.csv": (at(3), [line(1), line(8), line(7)]), "bad.csv": (at(3), ["broken", ""])})
    assert [tuple(r) for r in deliveries.near_copy_files(lines).collect()] == [("a.csv", "b.csv", 3, 3, 2, 0.5)]


def test_only_complete_deliveries_replace_a_day(spark, scratch_dir):
    lines = feed(spark, {
        "x.csv": (at(2), [line(1)]), "x_resent.csv": (at(3), [line(5), line(6), line(7, registrar="Other")]),
        "y.csv": (at(2), [line(8, "20160602")]), "unannounced.csv": (at(2), [line(9)]),
        "empty.csv": (at(2), [""])})
    announced = manifest(spark, ("x.csv", "Reg", 1, 1, at(2)), ("x_resent.csv", "Reg", 1, 3, at(3)),
                         ("y.csv", "Reg", 2, 1, at(2)), ("lost.csv", "Reg", 2, 4, at(2)), ("empty.csv", "Gone", 3, 0, at(2)))
    table = [(dt.date(2016, 6, day), registrar, "Agency", "State", "P", "Sub", "010001", "F", 30, g, 1, 0, 0)
             for day, registrar, g in [(1, "Reg", 100), (1, "Reg", 100), (1, "Other", 200), (2, "Reg", 300), (3, "Gone", 400)]]
    for name, rows in (("enrolment_feed_lines", lines), ("feed_manifest", announced)):
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    name = catalog.create_day_partitioned_table(
        spark, spark.createDataFrame(table, ", ".join(f"{c} {t}" for c, t in zip(
            ENROLMENT_COLUMNS, ["date"] + ["string"] * 7 + ["bigint"] * 5))), f"release_{uuid.uuid4().hex[:8]}", "t", f"{scratch_dir}/t")
    expected = [(1, "Other", 200), (1, "Reg", 5), (1, "Reg", 6), (2, "Reg", 300)]
    for _ in range(2):   # a second run changes nothing
        found = jobs.release_complete_deliveries(spark, scratch_dir, name).collect()
        assert sorted((r["reg_date"].day, r["registrar"], r["generated"]) for r in found) == expected
    held = deliveries.delivery_files(lines, announced).where("NOT complete").select("file_name", "status").collect()
    assert sorted(map(tuple, held)) == [("lost.csv", "missing"), ("y.csv", "ok")]


def test_totals_as_known_fall_when_a_correction_arrives(spark):
    lines = feed(spark, {"x.csv": (at(2), [line(10), line(10)]), "x_resent.csv": (at(4), [line(5)]),
                         "late.csv": (at(5), [line(5)]), "other.csv": (at(6), ["broken"])})
    found = deliveries.daily_totals_as_known(lines).orderBy("known_on").collect()
    assert [(r["known_on"].day, r["lines"], r["generated"], r["complete_pct"]) for r in found] == [
        (2, 2, 20, 200.0), (3, 2, 20, 200.0), (4, 1, 5, 50.0), (5, 2, 10, 100.0), (6, 2, 10, 100.0)]


def test_settled_months_stay_settled(spark, scratch_dir):
    files = {"x.csv": (at(20), [line(10), line(10)]), "y.csv": (at(21), [line(1)]), "unannounced.csv": (at(20), [line(50)])}
    announced = [("x.csv", "Reg", 1, 2, at(20)), ("y.csv", "Reg", 1, 1, at(3, 7)), ("x_resent.csv", "Reg", 1, 1, at(5, 7))]

    def settle(folder, through=None):
        feed(spark, files).write.parquet(f"{scratch_dir}/{folder}/enrolment_feed_lines.parquet")
        manifest(spark, *announced).write.parquet(f"{scratch_dir}/{folder}/feed_manifest.parquet")
        found = jobs.settle_agencies(spark, f"{scratch_dir}/{folder}", f"{scratch_dir}/ledger", through).collect()
        return sorted((r["posting_month"].month, r["registrar"], r["enrolment_month"].month, r["cards"]) for r in found)

    assert settle("june", dt.date(2016, 6, 1)) == [(6, "Reg", 6, 20)]
    files["x_resent.csv"] = (at(6, 7), [line(12)])
    assert settle("july") == settle("again") == [(6, "Reg", 6, 20), (7, "Reg", 6, 12 - 20 + 1)]
