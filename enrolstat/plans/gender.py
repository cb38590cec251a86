"""The gender job: shares of cards by gender, crossed drill-downs into
rejections, and acceptance by age bucket.

Gender codes compare exactly: only 'M' and 'F' count as male and female;
lower-case, 'T' and empty codes count in totals only, so shares may sum to
less than 100.  Shares divide with ``try_divide`` and are NULL (state shares)
or 0 (district drill-downs) when there is nothing to divide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolstat.functions import pct, share_or_zero, sum_if
from enrolstat.operators.buckets import acceptance_from_ages, ages_of
from enrolstat.operators.ranking import ranked_top_k, top_k
from enrolstat.session import materialize

MALE, FEMALE = "M", "F"


def gender_cells(e: DataFrame) -> DataFrame:
    """Cards and rejections per (state, district, gender): the compact table
    every gender report is computed from.

    One scan with partial aggregation produces it; its size is bounded by
    the number of places times gender codes, not by the rows.  Reports that
    use it several times read the same shuffle output.
    """
    return e.groupBy("state", "district", "gender").agg(
        F.sum("generated").alias("generated"), F.sum("rejected").alias("rejected"))


def _state_totals(cells: DataFrame) -> DataFrame:
    g = F.col("gender")
    return cells.groupBy("state").agg(
        sum_if(g == FEMALE, "generated").alias("generated_female"),
        sum_if(g == MALE, "generated").alias("generated_male"),
        F.sum("generated").alias("generated"))


def _state_shares(cells: DataFrame) -> DataFrame:
    t = _state_totals(cells)
    return t.select("state",
                    pct("generated_male", "generated").alias("male_pct"),
                    pct("generated_female", "generated").alias("female_pct"))


def _top_shares(cells: DataFrame, column: str, k: int) -> DataFrame:
    shares = _state_shares(cells).select("state", column)
    return top_k(shares, [F.desc_nulls_last(column), F.asc("state")], k)


def gender_totals_by_state(e: DataFrame) -> DataFrame:
    return _state_totals(gender_cells(e))


def gender_share_by_state(e: DataFrame) -> DataFrame:
    return _state_shares(gender_cells(e))


def gender_share_by_district(e: DataFrame) -> DataFrame:
    g = F.col("gender")
    t = gender_cells(e).groupBy("state", "district").agg(
        F.sum("generated").alias("generated"),
        sum_if(g == MALE, "generated").alias("_male"),
        sum_if(g == FEMALE, "generated").alias("_female"))
    return t.select("state", "district", "generated",
                    pct("_male", "generated").alias("male_pct"),
                    pct("_female", "generated").alias("female_pct"))


def top_states_by_male_share(e: DataFrame, k: int = 3) -> DataFrame:
    return _top_shares(gender_cells(e), "male_pct", k)


def top_states_by_female_share(e: DataFrame, k: int = 3) -> DataFrame:
    return _top_shares(gender_cells(e), "female_pct", k)


def rows_in_states(e: DataFrame, states: DataFrame) -> DataFrame:
    """Rows of e whose state is listed in ``states`` (at most a few rows).

    A left semi join against the broadcast list: no shuffle of e, and no row
    is duplicated even if the list repeats a state.
    """
    return e.join(F.broadcast(states.select("state")), "state", "left_semi")


def rows_in_top_states(e: DataFrame, k: int = 3) -> DataFrame:
    """Rows of the top male-share states: state, district, gender, rejected."""
    top = top_states_by_male_share(e, k)
    return rows_in_states(e, top).select("state", "district", "gender", "rejected")


def _rejection_drilldown(cells: DataFrame, top_states: DataFrame, code: str, out: str,
                         k: int, by_state: bool) -> DataFrame:
    chosen = rows_in_states(cells, top_states)
    keys = ["state", "district"] if by_state else ["district"]
    per = chosen.groupBy(*keys).agg(
        sum_if(F.col("gender") == code, "rejected").alias("_coded"),
        F.sum("rejected").alias("_all"))
    shares = per.select(*keys, share_or_zero("_coded", "_all").alias(out))
    return top_k(shares, [F.desc(out)] + [F.asc(c) for c in keys], k)


def _female_drilldown(cells: DataFrame, k_states: int, k: int, by_state: bool) -> DataFrame:
    return _rejection_drilldown(cells, _top_shares(cells, "male_pct", k_states), FEMALE,
                                "female_rejected_pct", k, by_state)


def _male_drilldown(cells: DataFrame, k_states: int, k: int, by_state: bool) -> DataFrame:
    return _rejection_drilldown(cells, _top_shares(cells, "female_pct", k_states), MALE,
                                "male_rejected_pct", k, by_state)


def top_districts_by_female_rejection(e: DataFrame, k_states: int = 3, k: int = 3,
                                      by_state: bool = False) -> DataFrame:
    """Within the top male-share states, districts where F has the largest
    share of rejections.  By default districts are grouped by name alone, so
    namesakes in two chosen states merge; ``by_state`` tells them apart."""
    return _female_drilldown(gender_cells(e), k_states, k, by_state)


def top_districts_by_male_rejection(e: DataFrame, k_states: int = 3, k: int = 3,
                                    by_state: bool = False) -> DataFrame:
    """Within the top female-share states, districts where M has the largest
    share of rejections."""
    return _male_drilldown(gender_cells(e), k_states, k, by_state)


def gender_report(e: DataFrame, k: int = 3, buckets: int = 10) -> DataFrame:
    """All gender answers as one long table: report, rank, name, value.

    Two scans of the table: one for the (state, district, gender) cells that
    every share and drill-down answer uses, one for the sums per age.  Both
    small results are written once to the shared folder when the report is
    built, and every answer reads them from there.
    """
    def ranked(df: DataFrame, report: str, name: str, value: str, order) -> DataFrame:
        return ranked_top_k(df, order, k).select(
            F.lit(report).alias("report"), "rank",
            F.col(name).alias("name"), F.col(value).cast("double").alias("value"))

    cells = materialize(gender_cells(e), "gender-cells")
    shares = _state_shares(cells)
    ages = acceptance_from_ages(materialize(ages_of(e), "gender-ages"), buckets).select(
        F.lit("age").alias("report"), F.col("bucket").alias("rank"),
        F.col("age_group").alias("name"), F.col("percentage_summary").alias("value"))
    return (
        ranked(shares, "male_states", "state", "male_pct",
               [F.desc_nulls_last("male_pct"), F.asc("state")])
        .unionByName(ranked(_female_drilldown(cells, k, k, False), "female_rejection",
                            "district", "female_rejected_pct",
                            [F.desc("female_rejected_pct"), F.asc("district")]))
        .unionByName(ranked(shares, "female_states", "state", "female_pct",
                            [F.desc_nulls_last("female_pct"), F.asc("state")]))
        .unionByName(ranked(_male_drilldown(cells, k, k, False), "male_rejection",
                            "district", "male_rejected_pct",
                            [F.desc("male_rejected_pct"), F.asc("district")]))
        .unionByName(ages)
    )


# DuckDB SQL over the table `enrolment_counts`, stating what each report returns.
GENDER_TOTALS_BY_STATE_SQL = """
SELECT state,
       sum(CASE WHEN gender = 'F' THEN generated ELSE 0 END)::BIGINT AS generated_female,
       sum(CASE WHEN gender = 'M' THEN generated ELSE 0 END)::BIGINT AS generated_male,
       sum(generated)::BIGINT AS generated
FROM enrolment_counts GROUP BY state
"""

GENDER_SHARE_BY_STATE_SQL = """
SELECT state,
       100 * sum(CASE WHEN gender = 'M' THEN generated ELSE 0 END) / nullif(sum(generated), 0) AS male_pct,
       100 * sum(CASE WHEN gender = 'F' THEN generated ELSE 0 END) / nullif(sum(generated), 0) AS female_pct
FROM enrolment_counts GROUP BY state
"""

GENDER_SHARE_BY_DISTRICT_SQL = """
SELECT state, district, sum(generated)::BIGINT AS generated,
       100 * sum(CASE WHEN gender = 'M' THEN generated ELSE 0 END) / nullif(sum(generated), 0) AS male_pct,
       100 * sum(CASE WHEN gender = 'F' THEN generated ELSE 0 END) / nullif(sum(generated), 0) AS female_pct
FROM enrolment_counts GROUP BY state, district
"""

_SHARES_CTE = """
WITH shares AS (
  SELECT state,
         100 * sum(CASE WHEN gender = 'M' THEN generated ELSE 0 END) / nullif(sum(generated), 0) AS male_pct,
         100 * sum(CASE WHEN gender = 'F' THEN generated ELSE 0 END) / nullif(sum(generated), 0) AS female_pct
  FROM enrolment_counts GROUP BY state),
male_top AS (SELECT state, male_pct FROM shares ORDER BY male_pct DESC NULLS LAST, state LIMIT 3),
female_top AS (SELECT state, female_pct FROM shares ORDER BY female_pct DESC NULLS LAST, state LIMIT 3)
"""

TOP_STATES_BY_MALE_SHARE_SQL = _SHARES_CTE + "SELECT * FROM male_top"

TOP_STATES_BY_FEMALE_SHARE_SQL = _SHARES_CTE + "SELECT * FROM female_top"

ROWS_IN_TOP_STATES_SQL = _SHARES_CTE + """
SELECT state, district, gender, rejected FROM enrolment_counts
WHERE state IN (SELECT state FROM male_top)
"""

TOP_DISTRICTS_BY_FEMALE_REJECTION_SQL = _SHARES_CTE + """
SELECT district,
       coalesce(100 * sum(CASE WHEN gender = 'F' THEN rejected ELSE 0 END) / nullif(sum(rejected), 0), 0.0)
         AS female_rejected_pct
FROM enrolment_counts WHERE state IN (SELECT state FROM male_top)
GROUP BY district ORDER BY female_rejected_pct DESC, district LIMIT 3
"""

TOP_DISTRICTS_BY_FEMALE_REJECTION_BY_STATE_SQL = _SHARES_CTE + """
SELECT state, district,
       coalesce(100 * sum(CASE WHEN gender = 'F' THEN rejected ELSE 0 END) / nullif(sum(rejected), 0), 0.0)
         AS female_rejected_pct
FROM enrolment_counts WHERE state IN (SELECT state FROM male_top)
GROUP BY state, district ORDER BY female_rejected_pct DESC, state, district LIMIT 3
"""

TOP_DISTRICTS_BY_MALE_REJECTION_SQL = _SHARES_CTE + """
SELECT district,
       coalesce(100 * sum(CASE WHEN gender = 'M' THEN rejected ELSE 0 END) / nullif(sum(rejected), 0), 0.0)
         AS male_rejected_pct
FROM enrolment_counts WHERE state IN (SELECT state FROM female_top)
GROUP BY district ORDER BY male_rejected_pct DESC, district LIMIT 3
"""

TOP_DISTRICTS_BY_MALE_REJECTION_BY_STATE_SQL = _SHARES_CTE + """
SELECT state, district,
       coalesce(100 * sum(CASE WHEN gender = 'M' THEN rejected ELSE 0 END) / nullif(sum(rejected), 0), 0.0)
         AS male_rejected_pct
FROM enrolment_counts WHERE state IN (SELECT state FROM female_top)
GROUP BY state, district ORDER BY male_rejected_pct DESC, state, district LIMIT 3
"""
