"""The totals job: cards generated and rejected, ranked and summed.

Sums per group are planned as partial then final hash aggregation, so each
task pre-sums its own rows before the shuffle and a hot state adds no skew.
Top-k lists sort by the measure descending and break ties by the name
columns ascending (code-point order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolstat.operators.ranking import ranked_top_k, top_k, top_k_per_group
from enrolstat.session import materialize

# States the rejection report lists when the caller names none.
DEFAULT_REJECTION_STATES = ("Uttar Pradesh", "Maharashtra")


def _enrolments():
    return F.col("generated") + F.col("rejected")


def generated_by_state(e: DataFrame) -> DataFrame:
    return e.groupBy("state").agg(F.sum("generated").alias("generated"))


def rejected_by_state(e: DataFrame) -> DataFrame:
    return e.groupBy("state").agg(F.sum("rejected").alias("rejected"))


def rejected_in_states(e: DataFrame,
                       states: Sequence[str] = DEFAULT_REJECTION_STATES) -> DataFrame:
    """Rejections of the listed states that occur; the filter reaches the scan."""
    wanted = sorted(set(states))
    return rejected_by_state(e.filter(F.col("state").isin(wanted)))


def top_states_by_generated(e: DataFrame, k: int = 3) -> DataFrame:
    return top_k(generated_by_state(e), [F.desc("generated"), F.asc("state")], k)


def top_agencies_by_generated(e: DataFrame, k: int = 3) -> DataFrame:
    per_agency = e.groupBy("private_agency").agg(F.sum("generated").alias("generated"))
    return top_k(per_agency, [F.desc("generated"), F.asc("private_agency")], k)


def top_agencies_per_state(e: DataFrame, k: int = 3) -> DataFrame:
    per_pair = (e.groupBy("state", "private_agency")
                 .agg(F.sum("generated").alias("generated")))
    ranked = top_k_per_group(per_pair, ["state"],
                             [F.desc("generated"), F.asc("private_agency")], k)
    return ranked.select("state", "rank", "private_agency", "generated")


def contact_totals(e: DataFrame) -> DataFrame:
    """Sums of the two contact counters (kept in their stored positions)."""
    return e.agg(F.sum("email_id").alias("email_id"),
                 F.sum("mobile_number").alias("mobile_number"))


def contact_totals_by_state(e: DataFrame) -> DataFrame:
    return e.groupBy("state").agg(F.sum("email_id").alias("email_id"),
                                  F.sum("mobile_number").alias("mobile_number"))


def top_enrolment_rows(e: DataFrame, k: int = 3) -> DataFrame:
    """The k single rows with the largest generated + rejected (no grouping)."""
    rows = e.select("district", _enrolments().alias("enrolments"))
    return top_k(rows, [F.desc("enrolments"), F.asc("district")], k)


def top_districts_by_enrolment(e: DataFrame, k: int = 3) -> DataFrame:
    """Districts told apart by state, ranked by summed enrolments."""
    per_district = (e.groupBy("state", "district")
                     .agg(F.sum(_enrolments()).alias("enrolments")))
    return top_k(per_district,
                 [F.desc("enrolments"), F.asc("state"), F.asc("district")], k)


def top_districts_per_state(e: DataFrame, k: int = 3) -> DataFrame:
    per_district = (e.groupBy("state", "district")
                     .agg(F.sum(_enrolments()).alias("enrolments")))
    ranked = top_k_per_group(per_district, ["state"],
                             [F.desc("enrolments"), F.asc("district")], k)
    return ranked.select("state", "rank", "district", "enrolments")


def totals_report(e: DataFrame, k: int = 3) -> DataFrame:
    """All totals answers as one long table: report, rank, name, value.

    Sums per (state, agency) come from one scan and are written once to the
    shared folder when the report is built; state, agency and contact totals
    are read from them.  The top single rows take a second, top-k scan.
    """
    def ranked(df: DataFrame, report: str, name: str, value: str, order) -> DataFrame:
        return ranked_top_k(df, order, k).select(
            F.lit(report).alias("report"), F.col("rank"),
            F.col(name).cast("string").alias("name"), F.col(value).cast("bigint").alias("value"))

    pairs = materialize(
        e.groupBy("state", "private_agency")
         .agg(F.sum("generated").alias("generated"), F.sum("email_id").alias("email_id"),
              F.sum("mobile_number").alias("mobile_number")), "totals-pairs")
    states = pairs.groupBy("state").agg(F.sum("generated").alias("generated"))
    per_agency = pairs.groupBy("private_agency").agg(F.sum("generated").alias("generated"))
    contact = contact_totals(pairs).select(F.inline(F.array(
        F.struct(F.lit("email_id").alias("name"), F.col("email_id").alias("value")),
        F.struct(F.lit("mobile_number").alias("name"), F.col("mobile_number").alias("value")))))
    rows = e.select("district", _enrolments().alias("enrolments"))
    return (
        ranked(states, "top_states", "state", "generated", [F.desc("generated"), F.asc("state")])
        .unionByName(ranked(per_agency, "top_agencies", "private_agency", "generated",
                            [F.desc("generated"), F.asc("private_agency")]))
        .unionByName(contact.select(F.lit("contact").alias("report"),
                                    F.lit(None).cast("bigint").alias("rank"),
                                    "name", F.col("value").cast("bigint").alias("value")))
        .unionByName(ranked(rows, "top_rows", "district", "enrolments",
                            [F.desc("enrolments"), F.asc("district")]))
        .unionByName(states.select(F.lit("states").alias("report"),
                                   F.lit(None).cast("bigint").alias("rank"),
                                   F.col("state").alias("name"),
                                   F.col("generated").cast("bigint").alias("value")))
    )


# DuckDB SQL over the table `enrolment_counts`, stating what each report returns.
GENERATED_BY_STATE_SQL = """
SELECT state, sum(generated)::BIGINT AS generated FROM enrolment_counts GROUP BY state
"""

REJECTED_BY_STATE_SQL = """
SELECT state, sum(rejected)::BIGINT AS rejected FROM enrolment_counts GROUP BY state
"""

REJECTED_IN_STATES_SQL = """
SELECT state, sum(rejected)::BIGINT AS rejected FROM enrolment_counts
WHERE state IN ('Uttar Pradesh', 'Maharashtra') GROUP BY state
"""

TOP_STATES_BY_GENERATED_SQL = """
SELECT state, sum(generated)::BIGINT AS generated FROM enrolment_counts
GROUP BY state ORDER BY generated DESC, state ASC LIMIT 3
"""

TOP_AGENCIES_BY_GENERATED_SQL = """
SELECT private_agency, sum(generated)::BIGINT AS generated FROM enrolment_counts
GROUP BY private_agency ORDER BY generated DESC, private_agency ASC LIMIT 3
"""

TOP_AGENCIES_PER_STATE_SQL = """
SELECT state, rank, private_agency, generated FROM (
  SELECT state, private_agency, generated,
         row_number() OVER (PARTITION BY state ORDER BY generated DESC, private_agency)::BIGINT AS rank
  FROM (SELECT state, private_agency, sum(generated)::BIGINT AS generated
        FROM enrolment_counts GROUP BY state, private_agency))
WHERE rank <= 3
"""

CONTACT_TOTALS_SQL = """
SELECT sum(email_id)::BIGINT AS email_id, sum(mobile_number)::BIGINT AS mobile_number
FROM enrolment_counts
"""

CONTACT_TOTALS_BY_STATE_SQL = """
SELECT state, sum(email_id)::BIGINT AS email_id, sum(mobile_number)::BIGINT AS mobile_number
FROM enrolment_counts GROUP BY state
"""

TOP_ENROLMENT_ROWS_SQL = """
SELECT district, (generated + rejected)::BIGINT AS enrolments FROM enrolment_counts
ORDER BY enrolments DESC, district ASC LIMIT 3
"""

TOP_DISTRICTS_BY_ENROLMENT_SQL = """
SELECT state, district, sum(generated + rejected)::BIGINT AS enrolments FROM enrolment_counts
GROUP BY state, district ORDER BY enrolments DESC, state, district LIMIT 3
"""

TOP_DISTRICTS_PER_STATE_SQL = """
SELECT state, rank, district, enrolments FROM (
  SELECT state, district, enrolments,
         row_number() OVER (PARTITION BY state ORDER BY enrolments DESC, district)::BIGINT AS rank
  FROM (SELECT state, district, sum(generated + rejected)::BIGINT AS enrolments
        FROM enrolment_counts GROUP BY state, district))
WHERE rank <= 3
"""

TOTALS_REPORT_SQL = """
WITH st AS (SELECT state, sum(generated)::BIGINT AS generated FROM enrolment_counts GROUP BY state),
     ag AS (SELECT private_agency, sum(generated)::BIGINT AS generated
            FROM enrolment_counts GROUP BY private_agency)
SELECT * FROM (SELECT 'top_states' AS report,
                      row_number() OVER (ORDER BY generated DESC, state)::BIGINT AS rank,
                      state AS name, generated AS value FROM st) WHERE rank <= 3
UNION ALL
SELECT * FROM (SELECT 'top_agencies' AS report,
                      row_number() OVER (ORDER BY generated DESC, private_agency)::BIGINT AS rank,
                      private_agency AS name, generated AS value FROM ag) WHERE rank <= 3
UNION ALL SELECT 'contact', NULL, 'email_id', sum(email_id)::BIGINT FROM enrolment_counts
UNION ALL SELECT 'contact', NULL, 'mobile_number', sum(mobile_number)::BIGINT FROM enrolment_counts
UNION ALL
SELECT * FROM (SELECT 'top_rows' AS report,
                      row_number() OVER (ORDER BY generated + rejected DESC, district)::BIGINT AS rank,
                      district AS name, (generated + rejected)::BIGINT AS value FROM enrolment_counts)
WHERE rank <= 3
UNION ALL SELECT 'states', NULL, state, generated FROM st
"""
