"""Data-quality reports: repeated rows, spelling variants, namesake places,
postal codes that disagree with the postal directory, and groups of place
spellings linked by shared postal codes.

Nothing is normalised in the table itself; these reports expose the dirt so
that a data team can decide what to fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolstat.functions import fold_spacing_and_case
from enrolstat.operators.components import connected_components
from enrolstat.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from enrolstat.session import materialize
from enrolstat.schema import ENROLMENT_COLUMNS

# Hashes of repeated rows that are sent to every executor: some 200 MB at most.
MAX_REPEATED_HASHES = 5_000_000
# Columns that name an agency or a place.  There are far fewer of these than rows.
NAME_COLUMNS = {"_agency": ["registrar", "private_agency"],
                "_place": ["state", "district", "sub_district", "pincode"]}


def dedupe_enrolment_rows(e: DataFrame) -> DataFrame:
    """One row per distinct 13-column combination with its copy count.

    Grouping treats nulls as equal.  A row whose hash occurs once has no copy and
    stays where it is; only the others are compared in full, so that hashes, not
    whole rows, cross the network.  If too many hashes repeat to send them to every
    executor, all rows are compared.  Copies collapse before they are shuffled, so
    a row repeated a million times ships once per task.
    """
    own_hash = F.xxhash64(*ENROLMENT_COLUMNS)
    repeated = materialize(e.groupBy(own_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
                           .where("_rows > 1"), "repeated-hashes")
    hashes, rows = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    names = _numbered_names(e) if rows > MAX_REPEATED_HASHES else {}
    if hashes > MAX_REPEATED_HASHES:
        return _with_copies(e, names)
    hashed, repeated = e.select(*ENROLMENT_COLUMNS, own_hash.alias("_hash")), F.broadcast(repeated.select("_hash"))
    single = hashed.join(repeated, "_hash", "left_anti")
    return (single.select(*ENROLMENT_COLUMNS, F.lit(1).cast("bigint").alias("copies"))
            .unionByName(_with_copies(hashed.join(repeated, "_hash", "left_semi"), names)))


def _numbered_names(e: DataFrame) -> dict[str, DataFrame]:
    """The distinct agencies and places of ``e``, each with a number of its own; a
    list too long to send to every executor is left out."""
    lists = {number: materialize(e.select(*columns).distinct().withColumn(number, F.monotonically_increasing_id()),
                                 "numbered-names") for number, columns in NAME_COLUMNS.items()}
    return {number: names for number, names in lists.items() if names.count() <= DEFAULT_BROADCAST_ROWS}


def _with_copies(rows: DataFrame, names: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows with their copy counts.  Rows are shuffled and compared with the
    numbers of ``names`` in place of the names, which take most of a row's room."""
    keys = list(ENROLMENT_COLUMNS)
    for number, listed in names.items():
        columns = NAME_COLUMNS[number]
        listed = listed.select(number, *[F.col(c).alias(f"_{c}") for c in columns])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
        rows = rows.join(F.broadcast(listed), same)
        keys = [number] + [c for c in keys if c not in columns]
    distinct = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    for number, listed in names.items():
        distinct = distinct.join(F.broadcast(listed), number)
    return distinct.select(*ENROLMENT_COLUMNS, "copies")


def repeated_row_report(e: DataFrame) -> DataFrame:
    """Per registrar: rows, distinct rows and rows that repeat another."""
    d = dedupe_enrolment_rows(e)
    return (d.groupBy("registrar")
             .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
             .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def namesake_districts(e: DataFrame) -> DataFrame:
    """District names used in two or more states, with the sorted states.

    The list is gathered from distinct (district, state) pairs, so its length
    is bounded by the number of states.
    """
    pairs = e.select("district", "state").distinct()
    return (pairs.groupBy("district")
                 .agg(F.count(F.lit(1)).alias("states"),
                      F.array_sort(F.collect_list("state")).alias("state_list"))
                 .filter(F.col("states") >= 2))


def pincodes_in_several_states(e: DataFrame) -> DataFrame:
    per_pair = e.groupBy("pincode", "state").agg(F.count(F.lit(1)).alias("rows"))
    return (per_pair.groupBy("pincode")
                    .agg(F.count("state").alias("states"), F.sum("rows").alias("rows"))
                    .filter(F.col("states") >= 2))


def place_spelling_variants(e: DataFrame) -> DataFrame:
    """District spellings within a state that differ only by case or spacing."""
    spellings = (e.groupBy("state", "district").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("folded", fold_spacing_and_case("district")))
    return (spellings.groupBy("state", "folded")
                     .agg(F.array_sort(F.collect_list("district")).alias("variants"),
                          F.sum("rows").alias("rows"))
                     .filter(F.size("variants") >= 2)
                     .select("state", "folded", "variants", "rows"))


def _directory_places(directory: DataFrame) -> DataFrame:
    return directory.select("pincode",
                            F.col("state").alias("dir_state"),
                            F.col("district").alias("dir_district"),
                            F.col("sub_district").alias("dir_sub_district"))


def enrolments_with_directory_places(e: DataFrame, directory: DataFrame) -> DataFrame:
    """Every enrolment row plus the directory's place for its postal code.

    The directory has one row per code and a fixed size, so it is broadcast
    after a size check and the enrolment table is never shuffled.
    """
    # An empty code names no place, whatever the directory holds.
    places = broadcast_if_small(_directory_places(directory).filter(F.col("pincode") != ""))
    return e.join(places, "pincode", "left").select(
        *ENROLMENT_COLUMNS, "dir_state", "dir_district", "dir_sub_district")


def pincode_directory_check(e: DataFrame, directory: DataFrame) -> DataFrame:
    """Places whose postal code is unknown or names another state or district."""
    combos = e.groupBy("pincode", "state", "district").agg(F.count(F.lit(1)).alias("rows"))
    places = broadcast_if_small(_directory_places(directory).drop("dir_sub_district"))
    j = combos.join(places, "pincode", "left")
    issue = (F.when(F.col("dir_state").isNull(), "unknown_pincode")
              .when(F.col("state") != F.col("dir_state"), "state_mismatch")
              .when(F.col("district") != F.col("dir_district"), "district_mismatch"))
    return (j.withColumn("issue", issue).filter(F.col("issue").isNotNull())
             .select("pincode", "state", "district", "issue", "rows"))


def official_district_names(e: DataFrame, directory: DataFrame) -> DataFrame:
    """Every (state, district) spelling that the directory does not have, with the
    ``official`` name that most of its rows' postal codes point to.

    Only codes that the directory places in the same state count.  ``official`` is
    null, and the spelling one for review, if there are none or two names lead.
    """
    pairs = e.groupBy("state", "district", "pincode").agg(F.count("*").alias("rows"))
    known = broadcast_if_small(directory.select("state", "district").distinct())
    places = broadcast_if_small(directory.select("pincode", "state", F.col("district").alias("_name")))
    other = pairs.join(known, ["state", "district"], "left_anti").join(places, ["pincode", "state"], "left")
    votes = other.groupBy("state", "district", "_name").agg(F.sum("rows").alias("rows"))
    most = F.max("rows").over(Window.partitionBy("state", "district"))
    leading = (votes.where("_name IS NOT NULL").withColumn("_most", most).where("rows = _most")
               .groupBy("state", "district").agg(F.count("*").alias("_leaders"), F.min("_name").alias("_name")))
    return (votes.groupBy("state", "district").agg(F.sum("rows").alias("rows")).join(leading, ["state", "district"], "left")
            .select("state", "district", "rows", F.when(F.col("_leaders") == 1, F.col("_name")).alias("official")))


def with_official_districts(e: DataFrame, names: DataFrame) -> DataFrame:
    """Every enrolment row under its district's official name, with the name as
    stored in ``reported_district``; ``names`` is the result of official_district_names."""
    corrected = broadcast_if_small(names.where("official IS NOT NULL").select("state", "district", "official"))
    return e.join(corrected, ["state", "district"], "left").select(
        *[F.coalesce("official", "district").alias(c) if c == "district" else F.col(c) for c in ENROLMENT_COLUMNS],
        F.col("district").alias("reported_district"))


STANDARDISE_DISTRICT_NAMES_SQL = """
WITH votes AS (
  SELECT e.state, e.district, d.district AS name, count(*) AS n
  FROM enrolment_counts e JOIN pincode_directory d ON d.pincode = e.pincode AND d.state = e.state
  WHERE NOT EXISTS (SELECT 1 FROM pincode_directory k WHERE k.state = e.state AND k.district = e.district)
  GROUP BY 1, 2, 3),
best AS (SELECT *, max(n) OVER (PARTITION BY state, district) AS most FROM votes),
names AS (SELECT state, district, min(name) AS official FROM best WHERE n = most GROUP BY 1, 2 HAVING count(*) = 1)
SELECT e.reg_date, e.registrar, e.private_agency, e.state, coalesce(n.official, e.district) AS district, e.sub_district,
       e.pincode, e.gender, e.age, e.generated, e.rejected, e.mobile_number, e.email_id, e.district AS reported_district
FROM enrolment_counts e LEFT JOIN names n ON n.state = e.state AND n.district = e.district
"""


def place_name_components(e: DataFrame, directory: DataFrame) -> DataFrame:
    """Groups of (state, district) spellings linked by shared known postal codes.

    Nodes are distinct (state, district) pairs; a postal code of the directory
    links every node that uses it.  Each node is labelled with the smallest
    node of its group (state, then district, by code point).
    """
    places = materialize(e.select("pincode", F.struct("state", "district").alias("place")).distinct(), "places")
    known = broadcast_if_small(directory.select("pincode").filter(F.col("pincode") != ""))
    by_code = places.join(known, "pincode", "left_semi")
    # Tying each place of a code to the first one links them all.
    first = by_code.groupBy("pincode").agg(F.min("place").alias("b"))
    links = by_code.join(first, "pincode").select(F.col("place").alias("a"), "b")
    alone = places.select(F.col("place").alias("a"), F.col("place").alias("b")).distinct()
    return connected_components(links.union(alone)).select(
        "node.state", "node.district",
        F.col("component.state").alias("component_state"),
        F.col("component.district").alias("component_district"))


# DuckDB SQL over the tables `enrolment_counts` and `pincode_directory`,
# stating what each report returns.
DEDUPE_ENROLMENT_ROWS_SQL = """
SELECT reg_date, registrar, private_agency, state, district, sub_district, pincode, gender,
       age, generated, rejected, mobile_number, email_id, count(*)::BIGINT AS copies
FROM enrolment_counts
GROUP BY ALL
"""

REPEATED_ROW_REPORT_SQL = """
WITH d AS (SELECT registrar, count(*) AS copies FROM enrolment_counts
           GROUP BY reg_date, registrar, private_agency, state, district, sub_district, pincode,
                    gender, age, generated, rejected, mobile_number, email_id)
SELECT registrar, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS repeated_rows
FROM d GROUP BY registrar
"""

NAMESAKE_DISTRICTS_SQL = """
SELECT district, count(DISTINCT state)::BIGINT AS states, list_sort(list(DISTINCT state)) AS state_list
FROM enrolment_counts GROUP BY district HAVING count(DISTINCT state) >= 2
"""

PINCODES_IN_SEVERAL_STATES_SQL = """
SELECT pincode, count(DISTINCT state)::BIGINT AS states, count(*)::BIGINT AS rows
FROM enrolment_counts GROUP BY pincode HAVING count(DISTINCT state) >= 2
"""

PLACE_SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT state, district, count(*) AS n,
                  trim(regexp_replace(lower(district), '\\s+', ' ', 'g')) AS folded
           FROM enrolment_counts GROUP BY state, district)
SELECT state, folded, list_sort(list(district)) AS variants, sum(n)::BIGINT AS rows
FROM s GROUP BY state, folded HAVING count(*) >= 2
"""

ENROLMENTS_WITH_DIRECTORY_PLACES_SQL = """
SELECT e.reg_date, e.registrar, e.private_agency, e.state, e.district, e.sub_district,
       e.pincode, e.gender, e.age, e.generated, e.rejected, e.mobile_number, e.email_id,
       d.state AS dir_state, d.district AS dir_district, d.sub_district AS dir_sub_district
FROM enrolment_counts e LEFT JOIN pincode_directory d ON e.pincode = d.pincode AND e.pincode <> ''
"""

PINCODE_DIRECTORY_CHECK_SQL = """
WITH c AS (SELECT pincode, state, district, count(*)::BIGINT AS rows
           FROM enrolment_counts GROUP BY pincode, state, district)
SELECT * FROM (
  SELECT c.pincode, c.state, c.district,
         CASE WHEN d.pincode IS NULL THEN 'unknown_pincode'
              WHEN c.state <> d.state THEN 'state_mismatch'
              WHEN c.district <> d.district THEN 'district_mismatch' END AS issue,
         c.rows
  FROM c LEFT JOIN pincode_directory d ON c.pincode = d.pincode)
WHERE issue IS NOT NULL
"""
