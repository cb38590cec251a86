"""Catalog tables: overwrite, drop and day replacement behave as documented."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from enrolstat.sources import catalog
from enrolstat.schema import ENROLMENT_COLUMNS
from tests.edge import edge_table


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def _files(folder):
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


def test_external_table_round_trip_and_overwrite(spark, scratch_dir):
    e = edge_table(spark)
    db, folder = _name("ext"), f"{scratch_dir}/external"
    first = catalog.load_external_table(spark, e, db, "rows", folder)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, e.collect()))
    again = catalog.load_external_table(spark, e, db, "rows", folder)
    assert again.count() == e.count()
    spark.sql(f"DROP TABLE {db}.rows")
    assert _files(folder), "dropping an external table keeps its files"


def test_external_table_keeps_empty_text_and_spaces(spark, scratch_dir):
    from pyspark.sql import functions as F
    e = (edge_table(spark).withColumn("sub_district", F.lit(""))
         .withColumn("private_agency", F.lit('  "Agency", 9')))
    got = catalog.load_external_table(spark, e, _name("ext"), "rows", f"{scratch_dir}/x")
    r = got.first()
    assert r.sub_district == "" and r.private_agency == '  "Agency", 9'


def test_managed_table_overwrite_and_drop(spark, scratch_dir):
    e = edge_table(spark)
    db = _name("managed")
    location = f"{scratch_dir}/db"
    got = catalog.load_managed_table(spark, e, db, "rows", location)
    got = catalog.load_managed_table(spark, e, db, "rows", location)
    assert got.count() == 12
    assert got.columns == ENROLMENT_COLUMNS
    table_dir = os.path.join(location, "rows")
    assert _files(table_dir)
    with pytest.raises(PySparkException):
        catalog.create_database(spark, db, location, reset=True)
    spark.sql(f"DROP TABLE {db}.rows")
    assert not os.path.exists(table_dir), "dropping a managed table removes its files"
    catalog.create_database(spark, db, location, reset=True)


def test_replace_days_touches_only_the_feed_days(spark, scratch_dir):
    e = edge_table(spark)
    name = catalog.create_day_partitioned_table(spark, e, _name("days"), "rows",
                                                f"{scratch_dir}/days")
    new_day = edge_table(spark).filter("reg_date = date'2020-01-02'").limit(1)
    once = sorted(map(tuple, catalog.replace_days(spark, name, new_day).collect()))
    twice = sorted(map(tuple, catalog.replace_days(spark, name, new_day).collect()))
    assert once == twice
    by_day = {}
    for r in once:
        by_day.setdefault(r[0], 0)
        by_day[r[0]] += 1
    assert by_day[dt.date(2020, 1, 2)] == 1
    assert by_day[dt.date(2020, 1, 1)] == 3 and by_day[dt.date(2020, 1, 4)] == 2


def test_external_table_keeps_control_characters_and_null_like_text(spark, scratch_dir):
    """A carriage return inside a field and the text \\N, both made up, survive."""
    from enrolstat.schema import ENROLMENT_COLUMNS
    from enrolstat.sources import catalog
    from enrolstat.session import unique_name
    source = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/enrolment_counts.parquet").limit(3)
    rows = source.select(*ENROLMENT_COLUMNS).withColumn("district", F.lit("New\rTown")).withColumn("state", F.lit("\\N"))
    loaded = catalog.load_external_table(spark, rows, unique_name("edge"), "rows", f"{scratch_dir}/rows")
    assert {(r["district"], r["state"]) for r in loaded.collect()} == {("New\rTown", "\\N")} and loaded.count() == 3
