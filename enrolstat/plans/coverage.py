"""The coverage job: who enrols, where, and how the table is shaped.

Counts of distinct registrars, states, postal codes, districts per state,
sub-districts per district and agencies per state, plus the rows coded M and
F per state.  Text compares exactly: nothing is trimmed or folded, so spelling
variants are separate values.

Distinct counts per group first reduce the table to distinct (group, value)
pairs with partial aggregation, so the shuffle carries pairs, not rows, and a
state holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolstat.functions import count_if
from enrolstat.schema import ENROLMENT_COLUMNS
from enrolstat.session import materialize


def schema_profile(e: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_null for every column."""
    counts = e.agg(*[F.count(F.col(c)).alias(c) for c in e.columns])
    rows = [F.struct(F.lit(i).cast("bigint").alias("position"),
                     F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f.name).alias("non_null"))
            for i, f in enumerate(e.schema.fields)]
    return counts.select(F.inline(F.array(*rows)))


def registrar_names(e: DataFrame) -> DataFrame:
    return e.select("registrar").distinct()


def _distinct_count(e: DataFrame, column: str, out: str) -> DataFrame:
    # Distinct values first (partial aggregation), then one count.
    return (e.select(column).filter(F.col(column).isNotNull()).distinct()
             .agg(F.count(F.lit(1)).alias(out)))


def registrar_count(e: DataFrame) -> DataFrame:
    return _distinct_count(e, "registrar", "registrar_count")


def state_count(e: DataFrame) -> DataFrame:
    return _distinct_count(e, "state", "state_count")


def pincode_count(e: DataFrame) -> DataFrame:
    return _distinct_count(e, "pincode", "pincode_count")


def _distinct_per_group(e: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    pairs = e.select(*group, value).distinct()
    return (pairs.groupBy(*group).agg(F.count(F.col(value)).alias(out))
                 .orderBy(*group))


def districts_per_state(e: DataFrame) -> DataFrame:
    return _distinct_per_group(e, ["state"], "district", "district_count")


def sub_districts_per_district(e: DataFrame) -> DataFrame:
    """Null sub-districts are not counted; the empty text is a value."""
    return _distinct_per_group(e, ["state", "district"], "sub_district", "sub_district_count")


def agency_count_by_state(e: DataFrame) -> DataFrame:
    """Also the data of the agencies-per-state bar chart."""
    return _distinct_per_group(e, ["state"], "private_agency", "private_agencies")


def agencies_by_state(e: DataFrame) -> DataFrame:
    return e.select("state", "private_agency").distinct()


def gender_rows_by_state(e: DataFrame) -> DataFrame:
    """Rows (not people) coded exactly M and F; also the stacked-chart data."""
    g = F.col("gender")
    return (e.groupBy("state")
             .agg(count_if(g == "M").alias("male"), count_if(g == "F").alias("female"))
             .orderBy("state"))


def coverage_report(e: DataFrame) -> DataFrame:
    """All coverage answers as one long table: report, state, district, name, value.

    Two scans of the table build two compact tables, written once to the
    shared folder when the report is built: row counts per (state, district,
    sub-district, gender) and the distinct (registrar, state, agency)
    triples.  Every answer is computed from those.
    """
    def rows(df: DataFrame, report: str, state=None, district=None, name=None, value=None):
        def pick(c):
            return F.col(c) if isinstance(c, str) else F.lit(c)
        return df.select(F.lit(report).alias("report"),
                         pick(state).cast("string").alias("state"),
                         pick(district).cast("string").alias("district"),
                         pick(name).cast("string").alias("name"),
                         pick(value).cast("bigint").alias("value"))

    places = materialize(e.groupBy("state", "district", "sub_district", "gender")
                          .agg(F.count(F.lit(1)).alias("n")), "coverage-places")
    parties = materialize(e.select("registrar", "state", "private_agency").distinct(),
                          "coverage-parties")

    spark = e.sparkSession
    columns = spark.createDataFrame(
        [(c, i) for i, c in enumerate(e.columns)], "column_name string, position bigint")
    registrars = parties.select("registrar").distinct()
    agency_pairs = parties.select("state", "private_agency").distinct()
    districts = places.select("state", "district").distinct()
    g = F.col("gender")
    gender = places.groupBy("state").agg(
        F.sum(F.when(g == "M", F.col("n")).otherwise(0)).alias("male"),
        F.sum(F.when(g == "F", F.col("n")).otherwise(0)).alias("female"))
    gender_long = gender.select("state", F.inline(F.array(
        F.struct(F.lit("M").alias("code"), F.col("male").alias("n")),
        F.struct(F.lit("F").alias("code"), F.col("female").alias("n")))))
    parts = [
        rows(columns, "column", name="column_name", value="position"),
        rows(registrars.agg(F.count(F.col("registrar")).alias("n")), "registrar_count", value="n"),
        rows(registrars, "registrar", name="registrar"),
        rows(places.select("state").distinct().agg(F.count(F.col("state")).alias("n")),
             "state_count", value="n"),
        rows(districts.groupBy("state").agg(F.count(F.col("district")).alias("n")),
             "districts", state="state", value="n"),
        rows(places.select("state", "district", "sub_district").distinct()
             .groupBy("state", "district").agg(F.count(F.col("sub_district")).alias("n")),
             "sub_districts", state="state", district="district", value="n"),
        rows(gender_long, "gender_rows", state="state", name="code", value="n"),
        rows(agency_pairs, "agency", state="state", name="private_agency"),
        rows(agency_pairs.groupBy("state").agg(F.count(F.col("private_agency")).alias("n")),
             "agencies", state="state", value="n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL over the table `enrolment_counts`, stating what each report returns.
SCHEMA_PROFILE_SQL = """
SELECT * FROM (VALUES
  (0, 'reg_date', 'date', (SELECT count(reg_date) FROM enrolment_counts)),
  (1, 'registrar', 'string', (SELECT count(registrar) FROM enrolment_counts)),
  (2, 'private_agency', 'string', (SELECT count(private_agency) FROM enrolment_counts)),
  (3, 'state', 'string', (SELECT count(state) FROM enrolment_counts)),
  (4, 'district', 'string', (SELECT count(district) FROM enrolment_counts)),
  (5, 'sub_district', 'string', (SELECT count(sub_district) FROM enrolment_counts)),
  (6, 'pincode', 'string', (SELECT count(pincode) FROM enrolment_counts)),
  (7, 'gender', 'string', (SELECT count(gender) FROM enrolment_counts)),
  (8, 'age', 'bigint', (SELECT count(age) FROM enrolment_counts)),
  (9, 'generated', 'bigint', (SELECT count(generated) FROM enrolment_counts)),
  (10, 'rejected', 'bigint', (SELECT count(rejected) FROM enrolment_counts)),
  (11, 'mobile_number', 'bigint', (SELECT count(mobile_number) FROM enrolment_counts)),
  (12, 'email_id', 'bigint', (SELECT count(email_id) FROM enrolment_counts))
) AS t(position, column_name, data_type, non_null)
"""

REGISTRAR_NAMES_SQL = "SELECT DISTINCT registrar FROM enrolment_counts"

REGISTRAR_COUNT_SQL = "SELECT count(DISTINCT registrar) AS registrar_count FROM enrolment_counts"

STATE_COUNT_SQL = "SELECT count(DISTINCT state) AS state_count FROM enrolment_counts"

PINCODE_COUNT_SQL = "SELECT count(DISTINCT pincode) AS pincode_count FROM enrolment_counts"

DISTRICTS_PER_STATE_SQL = """
SELECT state, count(DISTINCT district) AS district_count
FROM enrolment_counts GROUP BY state ORDER BY state
"""

SUB_DISTRICTS_PER_DISTRICT_SQL = """
SELECT state, district, count(DISTINCT sub_district) AS sub_district_count
FROM enrolment_counts GROUP BY state, district ORDER BY state, district
"""

AGENCY_COUNT_BY_STATE_SQL = """
SELECT state, count(DISTINCT private_agency) AS private_agencies
FROM enrolment_counts GROUP BY state ORDER BY state
"""

AGENCIES_BY_STATE_SQL = "SELECT DISTINCT state, private_agency FROM enrolment_counts"

GENDER_ROWS_BY_STATE_SQL = """
SELECT state,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender = 'F') AS female
FROM enrolment_counts GROUP BY state ORDER BY state
"""

COVERAGE_REPORT_SQL = """
SELECT 'column' AS report, NULL::VARCHAR AS state, NULL::VARCHAR AS district,
       column_name AS name, position::BIGINT AS value
FROM (VALUES ('reg_date', 0), ('registrar', 1), ('private_agency', 2), ('state', 3),
             ('district', 4), ('sub_district', 5), ('pincode', 6), ('gender', 7),
             ('age', 8), ('generated', 9), ('rejected', 10), ('mobile_number', 11),
             ('email_id', 12)) AS c(column_name, position)
UNION ALL SELECT 'registrar_count', NULL, NULL, NULL, count(DISTINCT registrar) FROM enrolment_counts
UNION ALL SELECT DISTINCT 'registrar', NULL, NULL, registrar, NULL::BIGINT FROM enrolment_counts
UNION ALL SELECT 'state_count', NULL, NULL, NULL, count(DISTINCT state) FROM enrolment_counts
UNION ALL SELECT 'districts', state, NULL, NULL, count(DISTINCT district)
          FROM enrolment_counts GROUP BY state
UNION ALL SELECT 'sub_districts', state, district, NULL, count(DISTINCT sub_district)
          FROM enrolment_counts GROUP BY state, district
UNION ALL SELECT 'gender_rows', state, NULL, 'M', count(*) FILTER (WHERE gender = 'M')
          FROM enrolment_counts GROUP BY state
UNION ALL SELECT 'gender_rows', state, NULL, 'F', count(*) FILTER (WHERE gender = 'F')
          FROM enrolment_counts GROUP BY state
UNION ALL SELECT DISTINCT 'agency', state, NULL, private_agency, NULL::BIGINT FROM enrolment_counts
UNION ALL SELECT 'agencies', state, NULL, NULL, count(DISTINCT private_agency)
          FROM enrolment_counts GROUP BY state
"""


def preview_rows(e: DataFrame, n: int = 25) -> DataFrame:
    """The first n rows sorted by all 13 columns, nulls first.

    Planned as a per-partition top-n merged on one task; no full sort.
    """
    order = [F.asc_nulls_first(c) for c in ENROLMENT_COLUMNS]
    return e.select(*ENROLMENT_COLUMNS).orderBy(*order).limit(n)


PREVIEW_ROWS_SQL = """
SELECT * FROM enrolment_counts
ORDER BY reg_date NULLS FIRST, registrar NULLS FIRST, private_agency NULLS FIRST, state NULLS FIRST,
         district NULLS FIRST, sub_district NULLS FIRST, pincode NULLS FIRST, gender NULLS FIRST,
         age NULLS FIRST, generated NULLS FIRST, rejected NULLS FIRST, mobile_number NULLS FIRST,
         email_id NULLS FIRST
LIMIT 25
"""
