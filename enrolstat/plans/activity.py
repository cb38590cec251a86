"""Where and when enrolments happen: totals at every geographic level, by
day and month, by registrar and by gender code, and agency days that stand
out from the agency's usual rejection share.

Multi-level and multi-distinct reports first reduce the table to one row per
finest group with partial aggregation; the remaining work runs over that much
smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolstat.functions import pct

# Agency days need this many days of history before one can stand out.
MIN_AGENCY_DAYS = 30
# How many sample deviations from the agency's mean make a day unusual.
ANOMALY_DEVIATIONS = 3.0


def _totals(*extra):
    return [F.count(F.lit(1)).alias("rows"), F.sum("generated").alias("generated"),
            F.sum("rejected").alias("rejected"), *extra]


def geo_rollup_totals(e: DataFrame) -> DataFrame:
    """Rows, generated and rejected per sub-district, district, state and overall.

    A null sub-district is its own group; rolled-up columns are null and the
    grouping id tells the levels apart.  The overall row comes from a global
    aggregate, so it exists even for an empty table.
    """
    base = e.groupBy("state", "district", "sub_district").agg(*_totals())
    rolled = base.rollup("state", "district", "sub_district").agg(
        F.sum("rows").alias("rows"), F.sum("generated").alias("generated"),
        F.sum("rejected").alias("rejected"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "sub_district")
              .when(F.col("_gid") == 1, "district")
              .otherwise("state"))
    levels = (rolled.filter(F.col("_gid") != 7)
                    .select(level.alias("level"), "state", "district", "sub_district",
                            "rows", "generated", "rejected"))
    overall = base.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                       F.sum("generated").alias("generated"),
                       F.sum("rejected").alias("rejected"))
    none = F.lit(None).cast("string")
    return levels.unionByName(overall.select(
        F.lit("all").alias("level"), none.alias("state"), none.alias("district"),
        none.alias("sub_district"), "rows", "generated", "rejected"))


def acceptance_by_state(e: DataFrame) -> DataFrame:
    t = e.groupBy("state").agg(F.sum("generated").alias("generated"),
                               F.sum("rejected").alias("rejected"))
    return t.withColumn("acceptance_pct",
                        pct("generated", F.col("generated") + F.col("rejected")))


def daily_totals_by_state(e: DataFrame) -> DataFrame:
    return e.groupBy("reg_date", "state").agg(*_totals())


def monthly_acceptance(e: DataFrame) -> DataFrame:
    t = (e.groupBy(F.trunc("reg_date", "month").alias("month"))
          .agg(F.sum("generated").alias("generated"), F.sum("rejected").alias("rejected")))
    return t.withColumn("acceptance_pct",
                        pct("generated", F.col("generated") + F.col("rejected")))


def registrar_coverage(e: DataFrame) -> DataFrame:
    """States, (state, district) pairs and agencies served by each registrar."""
    base = (e.groupBy("registrar", "state", "district", "private_agency")
             .agg(F.sum("generated").alias("generated"), F.sum("rejected").alias("rejected")))
    return base.groupBy("registrar").agg(
        F.count_distinct("state").alias("states"),
        F.count_distinct("state", "district").alias("districts"),
        F.count_distinct("private_agency").alias("agencies"),
        F.sum("generated").alias("generated"),
        F.sum("rejected").alias("rejected"))


def gender_code_profile(e: DataFrame) -> DataFrame:
    """Every gender code exactly as stored, with its rows and sums."""
    return e.groupBy("gender").agg(*_totals())


def agency_day_anomalies(e: DataFrame, min_days: int = MIN_AGENCY_DAYS,
                         deviations: float = ANOMALY_DEVIATIONS) -> DataFrame:
    """Agency days whose rejection share is far from the agency's usual share.

    The window runs over one row per agency day, so a busy agency contributes
    at most one row per calendar day.
    """
    days = (e.groupBy("private_agency", "reg_date")
             .agg(F.sum("generated").alias("g"), F.sum("rejected").alias("r"))
             .filter((F.col("g") + F.col("r")) > 0)
             .withColumn("share", (F.col("r") / (F.col("g") + F.col("r"))).cast("double")))
    w = Window.partitionBy("private_agency")
    scored = (days.withColumn("mean_share", F.avg("share").over(w))
                  .withColumn("sd_share", F.stddev_samp("share").over(w))
                  .withColumn("_days", F.count(F.lit(1)).over(w)))
    return (scored.filter((F.col("_days") >= min_days) & (F.col("sd_share") > 0)
                          & (F.abs(F.col("share") - F.col("mean_share"))
                             > F.lit(deviations) * F.col("sd_share")))
                  .select("private_agency", "reg_date", "share", "mean_share", "sd_share"))


# DuckDB SQL over the table `enrolment_counts`, stating what each report returns.
GEO_ROLLUP_TOTALS_SQL = """
SELECT CASE GROUPING(state, district, sub_district)
         WHEN 0 THEN 'sub_district' WHEN 1 THEN 'district' WHEN 3 THEN 'state' ELSE 'all' END AS level,
       state, district, sub_district, count(*)::BIGINT AS rows,
       sum(generated)::BIGINT AS generated, sum(rejected)::BIGINT AS rejected
FROM enrolment_counts GROUP BY ROLLUP (state, district, sub_district)
"""

ACCEPTANCE_BY_STATE_SQL = """
SELECT state, sum(generated)::BIGINT AS generated, sum(rejected)::BIGINT AS rejected,
       100 * sum(generated) / nullif(sum(generated) + sum(rejected), 0) AS acceptance_pct
FROM enrolment_counts GROUP BY state
"""

DAILY_TOTALS_BY_STATE_SQL = """
SELECT reg_date, state, count(*)::BIGINT AS rows, sum(generated)::BIGINT AS generated,
       sum(rejected)::BIGINT AS rejected
FROM enrolment_counts GROUP BY reg_date, state
"""

MONTHLY_ACCEPTANCE_SQL = """
SELECT date_trunc('month', reg_date)::DATE AS month, sum(generated)::BIGINT AS generated,
       sum(rejected)::BIGINT AS rejected,
       100 * sum(generated) / nullif(sum(generated) + sum(rejected), 0) AS acceptance_pct
FROM enrolment_counts GROUP BY 1
"""

REGISTRAR_COVERAGE_SQL = """
SELECT registrar, count(DISTINCT state) AS states,
       count(DISTINCT (state, district)) AS districts,
       count(DISTINCT private_agency) AS agencies,
       sum(generated)::BIGINT AS generated, sum(rejected)::BIGINT AS rejected
FROM enrolment_counts GROUP BY registrar
"""

GENDER_CODE_PROFILE_SQL = """
SELECT gender, count(*)::BIGINT AS rows, sum(generated)::BIGINT AS generated,
       sum(rejected)::BIGINT AS rejected
FROM enrolment_counts GROUP BY gender
"""

AGENCY_DAY_ANOMALIES_SQL = """
WITH d AS (
  SELECT private_agency, reg_date, sum(rejected) / (sum(generated) + sum(rejected)) AS share
  FROM enrolment_counts GROUP BY private_agency, reg_date
  HAVING sum(generated) + sum(rejected) > 0),
s AS (SELECT *, avg(share) OVER (PARTITION BY private_agency) AS mean_share,
             stddev_samp(share) OVER (PARTITION BY private_agency) AS sd_share,
             count(*) OVER (PARTITION BY private_agency) AS n FROM d)
SELECT private_agency, reg_date, share, mean_share, sd_share FROM s
WHERE n >= 30 AND sd_share > 0 AND abs(share - mean_share) > 3 * sd_share
"""


def district_rejection_share(e: DataFrame) -> DataFrame:
    """Per state and district: applications, rejections, the district's
    rejection share and its state's, to spot districts out of line."""
    d = e.groupBy("state", "district").agg(F.sum("generated").alias("_g"),
                                           F.sum("rejected").alias("rejected"))
    apps = F.col("_g") + F.col("rejected")
    w = Window.partitionBy("state")
    state_apps = F.sum(apps).over(w)
    state_rej = F.sum("rejected").over(w)
    return d.select(
        "state", "district", apps.alias("applications"), "rejected",
        F.try_divide(F.col("rejected"), apps).cast("double").alias("rejection_share"),
        F.try_divide(state_rej, state_apps).cast("double").alias("state_rejection_share"))


DISTRICT_REJECTION_SHARE_SQL = """
WITH d AS (SELECT state, district, sum(generated) AS g, sum(rejected) AS r
           FROM enrolment_counts GROUP BY state, district)
SELECT state, district, (g + r)::BIGINT AS applications, r::BIGINT AS rejected,
       r / nullif(g + r, 0) AS rejection_share,
       sum(r) OVER (PARTITION BY state) / nullif(sum(g + r) OVER (PARTITION BY state), 0)
         AS state_rejection_share
FROM d
"""


def registrar_monthly_trend(e: DataFrame) -> DataFrame:
    """Per registrar and calendar month with rows: generated, rejected, and
    the change in generated from the registrar's previous calendar month
    (NULL when that month has no rows).

    The window runs over one row per registrar and month.
    """
    m = (e.groupBy("registrar", F.trunc("reg_date", "month").alias("month"))
          .agg(F.sum("generated").alias("generated"), F.sum("rejected").alias("rejected")))
    w = Window.partitionBy("registrar").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_generated = F.lag("generated").over(w)
    follows = F.add_months(prev_month, 1) == F.col("month")
    return m.select("registrar", "month", "generated", "rejected",
                    F.when(follows, F.col("generated") - prev_generated)
                     .alias("generated_change"))


REGISTRAR_MONTHLY_TREND_SQL = """
WITH m AS (SELECT registrar, date_trunc('month', reg_date)::DATE AS month,
                  sum(generated)::BIGINT AS generated, sum(rejected)::BIGINT AS rejected
           FROM enrolment_counts GROUP BY 1, 2)
SELECT a.registrar, a.month, a.generated, a.rejected,
       (a.generated - b.generated)::BIGINT AS generated_change
FROM m a LEFT JOIN m b
  ON a.registrar = b.registrar AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""


def registrar_state_gaps(e: DataFrame) -> DataFrame:
    """Whole calendar months in which a registrar enrolled nobody in a state
    it served both before and after: registrar, state, gap_start (the first
    empty month), gap_months, resumed (the month enrolment came back).

    A sign of deliveries that never arrived.  The window runs over one row
    per registrar, state and month with rows.
    """
    months = e.select("registrar", "state",
                      F.trunc("reg_date", "month").alias("month")).distinct()
    w = Window.partitionBy("registrar", "state").orderBy("month")
    prev = F.lag("month").over(w)
    gaps = months.select("registrar", "state", F.col("month").alias("resumed"),
                         F.add_months(prev, 1).alias("gap_start"),
                         (F.months_between("month", prev).cast("bigint") - 1).alias("gap_months"))
    return (gaps.filter(F.col("gap_months") >= 1)
                .select("registrar", "state", "gap_start", "gap_months", "resumed"))


REGISTRAR_STATE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT registrar, state, date_trunc('month', reg_date)::DATE AS month
           FROM enrolment_counts),
g AS (SELECT registrar, state, month AS resumed,
             lag(month) OVER (PARTITION BY registrar, state ORDER BY month) AS prev
      FROM m)
SELECT registrar, state, (prev + INTERVAL 1 MONTH)::DATE AS gap_start,
       (datediff('month', prev, resumed) - 1)::BIGINT AS gap_months, resumed
FROM g WHERE prev IS NOT NULL AND datediff('month', prev, resumed) >= 2
"""
