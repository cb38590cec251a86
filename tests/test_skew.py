"""Reports on a skewed table built by Spark: one state holds a third of all
rows, and one row is repeated a third of the time.  All values are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from enrolstat.plans import audits, coverage, gender, quality, totals
from enrolstat.schema import ENROLMENT_SCHEMA
from enrolstat.session import materialize

ROWS = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    i = F.col("id")
    hot_copy = (i % 3) == 1
    hot_state = (i % 3) == 2
    df = spark.range(ROWS, numPartitions=8).select(
        F.date_add(F.lit("2016-01-01").cast("date"), (i % 30).cast("int")).alias("reg_date"),
        F.concat(F.lit("Reg "), (i % 7).cast("string")).alias("registrar"),
        F.concat(F.lit("Agency "), (i % 50).cast("string")).alias("private_agency"),
        F.when(hot_state, F.lit("Big State")).otherwise(
            F.concat(F.lit("State "), (i % 20).cast("string"))).alias("state"),
        F.concat(F.lit("D"), (i % 40).cast("string")).alias("district"),
        F.concat(F.lit("S"), (i % 90).cast("string")).alias("sub_district"),
        F.lpad((i % 500).cast("string"), 6, "0").alias("pincode"),
        F.when((i % 5) < 2, F.lit("F")).otherwise(F.lit("M")).alias("gender"),
        (i % 90).alias("age"), (i % 4).alias("generated"), (i % 3).alias("rejected"),
        (i % 2).alias("mobile_number"), (i % 6).alias("email_id"))
    copy = (dt.date(2016, 1, 1), "Reg 0", "Agency 0", "Copy State", "D0", "S0", "000000", "M",
            30, 1, 0, 0, 1)
    copies = spark.range(ROWS, numPartitions=8).filter(hot_copy).select(
        *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(copy, ENROLMENT_SCHEMA.fields)])
    table = df.filter(~hot_copy).unionByName(copies)
    return table, table.toPandas()


def test_sums_by_hot_state(skewed):
    e, pdf = skewed
    want = pdf.groupby("state")["generated"].sum().to_dict()
    got = {r.state: r.generated for r in totals.generated_by_state(e).collect()}
    assert got == want
    assert max(pdf.state.value_counts()) >= ROWS // 3


def test_repeated_rows_collapse(skewed):
    e, pdf = skewed
    got = quality.dedupe_enrolment_rows(e)
    assert got.count() == len(pdf.drop_duplicates())
    assert got.agg(F.sum("copies")).first()[0] == len(pdf)
    assert got.agg(F.max("copies")).first()[0] == ROWS // 3


def test_per_group_top_k_with_a_hot_group(skewed):
    e, pdf = skewed
    per = pdf.groupby(["state", "private_agency"])["generated"].sum().reset_index()
    per = per.sort_values(["state", "generated", "private_agency"], ascending=[True, False, True])
    want = {(s, rank + 1): (a, g) for s, grp in per.groupby("state")
            for rank, (a, g) in enumerate(zip(grp.private_agency[:3], grp.generated[:3]))}
    got = {(r.state, r.rank): (r.private_agency, r.generated)
           for r in totals.top_agencies_per_state(e).collect()}
    assert got == want


def test_distinct_counts_with_a_hot_state(skewed):
    e, pdf = skewed
    want = pdf.groupby("state")["district"].nunique().to_dict()
    assert dict(map(tuple, coverage.districts_per_state(e).collect())) == want


def test_drilldown_with_a_hot_state(skewed):
    e, pdf = skewed
    got = gender.top_districts_by_female_rejection(e, by_state=True).collect()
    assert len(got) == 3 and all(0 <= r.female_rejected_pct <= 100 for r in got)


def _unlike_rows(spark, rows, partitions):
    """Rows that all differ, in one state; the age tells their partition."""
    number = {"pincode": F.col("id").cast("string"), "age": F.spark_partition_id().cast("long"),
              "generated": F.lit(3).cast("long"), "reg_date": F.lit(dt.date(2016, 1, 1))}
    return spark.range(rows, numPartitions=partitions).select(
        *[number.get(f.name, F.lit("1").cast(f.dataType)).alias(f.name) for f in ENROLMENT_SCHEMA.fields])


def test_rows_without_a_copy_are_not_shuffled(spark):
    e = _unlike_rows(spark, 400, 4)
    found = quality.dedupe_enrolment_rows(e)
    assert found.count() == 400
    assert found.select(F.spark_partition_id(), "age").distinct().count() == 4


def test_many_repeated_hashes_give_the_same_rows(spark, skewed, monkeypatch):
    e = skewed[0].limit(3000).localCheckpoint()
    found = sorted(map(str, quality.dedupe_enrolment_rows(e).collect()))
    monkeypatch.setattr(quality, "MAX_REPEATED_HASHES", 0)
    assert sorted(map(str, quality.dedupe_enrolment_rows(e).collect())) == found


def test_repeat_report_compares_only_rows_with_equal_hashes(spark):
    e = _unlike_rows(spark, 400, 4)
    found = quality.repeated_row_report(e.unionByName(e.where("pincode = '7'")))
    assert [tuple(r) for r in found.collect()] == [("1", 401, 400, 1)]
    assert "LeftAnti" in found._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("longest_list", [500_000, 0])
def test_many_copies_are_compared_by_numbers_of_names(spark, monkeypatch, longest_list):
    monkeypatch.setattr(quality, "MAX_REPEATED_HASHES", 0)
    monkeypatch.setattr(quality, "DEFAULT_BROADCAST_ROWS", longest_list)
    place = F.when(F.col("age") > 0, F.col("sub_district"))   # null in a quarter of the rows
    e = _unlike_rows(spark, 400, 4).withColumn("sub_district", place)
    found = quality.repeated_row_report(e.unionByName(e))
    assert [tuple(r) for r in found.collect()] == [("1", 800, 400, 400)]
    assert ("Aggregate [_place" in found._jdf.queryExecution().optimizedPlan().toString()) == (longest_list > 0)
    distinct = quality.dedupe_enrolment_rows(e.unionByName(e)).collect()
    assert sorted(map(str, distinct)) == sorted(map(str, e.withColumn("copies", F.lit(2)).collect()))


def test_only_parts_with_a_drawn_card_are_numbered(spark, monkeypatch):
    written = {}

    def keep(df, purpose):
        written[purpose] = materialize(df, purpose)
        return written[purpose]
    monkeypatch.setattr(audits, "materialize", keep)
    sample = audits.card_audit_sample(_unlike_rows(spark, 2000, 4), cards_per_state=10)
    assert sample.agg(F.sum("sampled_cards")).first()[0] == 10
    assert written["card-numbers"].count() <= 10
