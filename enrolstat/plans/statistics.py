"""The statistics job: numeric summary, age and phone correlation, distinct
postal codes, rejections in listed states, and acceptance by age bucket.

Every statistic is an aggregate computed in one pass with partial
aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolstat.operators import buckets as B
from enrolstat.operators.stats import (SUMMARY_STATISTICS, correlation, pearson, summary_aggregates,
                                       summary_wide)
from enrolstat.plans.totals import DEFAULT_REJECTION_STATES

# The numeric columns of the summary, in the order it reports them.
SUMMARY_COLUMNS = ["generated", "age", "email_id", "mobile_number", "rejected"]


def numeric_summary(e: DataFrame) -> DataFrame:
    """Five rows (count, mean, stddev, min, max) over the numeric columns."""
    return summary_wide(e, SUMMARY_COLUMNS)


def age_mobile_correlation(e: DataFrame) -> DataFrame:
    """Pearson correlation of age and mobile_number where mobile_number > 0."""
    return pearson(e.filter(F.col("mobile_number") > 0), "age", "mobile_number")


def age_bounds(e: DataFrame, buckets: int = 10) -> DataFrame:
    return B.age_bounds(e, buckets)


def acceptance_by_age_bucket(e: DataFrame, buckets: int = 10) -> DataFrame:
    """age_group, percentage_summary per non-empty bucket, in bucket order."""
    return (B.acceptance_by_bucket(e, buckets)
             .orderBy("bucket").select("age_group", "percentage_summary"))


def acceptance_by_age_bucket_by_state(e: DataFrame, buckets: int = 10) -> DataFrame:
    """Per state and bucket, with bucket edges fixed over the whole table."""
    return (B.acceptance_by_bucket(e, buckets, group=["state"])
             .select("state", "bucket", "age_group", "percentage_summary"))


def statistics_report(e: DataFrame,
                      states: Sequence[str] = DEFAULT_REJECTION_STATES) -> DataFrame:
    """All statistics answers as one long table: report, name, statistic, value.

    One aggregate pass computes everything: the 25 summary values, the
    correlation (its filter moved into the aggregate arguments, since the
    sample covariance and deviations skip rows where an argument is NULL),
    the distinct postal codes, and the rejections and row counts of each
    listed state.
    """
    wanted = sorted(set(states))
    keep = (F.col("mobile_number") > 0) & F.col("age").isNotNull()
    x, y = F.when(keep, F.col("age")), F.when(keep, F.col("mobile_number"))
    corr = correlation(x, y)
    state = F.col("state")
    aggs = summary_aggregates(SUMMARY_COLUMNS)
    aggs += [corr.alias("_corr"),
             F.count_distinct("pincode").cast("double").alias("_pins")]
    for i, name in enumerate(wanted):
        aggs += [F.sum(F.when(state == name, F.col("rejected"))).alias(f"_rej{i}"),
                 F.count(F.when(state == name, F.lit(1))).alias(f"_rows{i}")]
    one = e.agg(*aggs)

    def row(report, name, statistic, value, present=F.lit(True)):
        return F.struct(F.lit(report).alias("report"), F.lit(name).alias("name"),
                        F.lit(statistic).alias("statistic"),
                        value.cast("double").alias("value"), present.alias("_present"))

    items = [row("summary", c, s, F.col(f"{c}__{s}"))
             for c in SUMMARY_COLUMNS for s in SUMMARY_STATISTICS]
    items.append(row("correlation", "age,mobile_number", "pearson", F.col("_corr")))
    items.append(row("pincodes", "pincode", "distinct", F.col("_pins")))
    items += [row("rejected", name, "sum", F.col(f"_rej{i}"), F.col(f"_rows{i}") > 0)
              for i, name in enumerate(wanted)]
    return (one.select(F.inline(F.array(*items)))
               .filter("_present").drop("_present"))


# DuckDB SQL over the table `enrolment_counts`, stating what each report returns.
def _summary_sql_row(stat: str, fn: str) -> str:
    cols = ", ".join(f"{fn}({c})::DOUBLE AS {c}" for c in SUMMARY_COLUMNS)
    return f"SELECT '{stat}' AS summary, {cols} FROM enrolment_counts"


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    _summary_sql_row(s, fn) for s, fn in
    [("count", "count"), ("mean", "avg"), ("stddev", "stddev_samp"), ("min", "min"), ("max", "max")])

AGE_MOBILE_CORRELATION_SQL = """
SELECT covar_samp(age, mobile_number) / nullif(stddev_samp(age) * stddev_samp(mobile_number), 0)
       AS correlation
FROM enrolment_counts WHERE mobile_number > 0 AND age IS NOT NULL
"""

AGE_BOUNDS_SQL = """
SELECT min(age) AS lo, max(age) AS hi, CAST(ceil((max(age) - min(age)) / 10) AS BIGINT) AS width
FROM enrolment_counts WHERE age IS NOT NULL
"""

_BUCKETS_CTE = """
WITH a AS (SELECT * FROM enrolment_counts WHERE age IS NOT NULL),
b AS (SELECT min(age) AS lo, CAST(ceil((max(age) - min(age)) / 10) AS BIGINT) AS width FROM a),
x AS (SELECT a.state, a.generated, a.rejected, b.lo, b.width,
             CASE WHEN b.width = 0 THEN 1
                  ELSE greatest(1, CAST(ceil((a.age - b.lo) / b.width) AS BIGINT)) END AS bucket
      FROM a CROSS JOIN b)
"""

ACCEPTANCE_BY_AGE_BUCKET_SQL = _BUCKETS_CTE + """
SELECT (lo + (bucket - 1) * width)::VARCHAR || '_' || (lo + bucket * width)::VARCHAR AS age_group,
       100 * sum(generated) / nullif(sum(generated) + sum(rejected), 0) AS percentage_summary
FROM x GROUP BY bucket, lo, width ORDER BY bucket
"""

ACCEPTANCE_BY_AGE_BUCKET_BY_STATE_SQL = _BUCKETS_CTE + """
SELECT state, bucket::BIGINT AS bucket,
       (lo + (bucket - 1) * width)::VARCHAR || '_' || (lo + bucket * width)::VARCHAR AS age_group,
       100 * sum(generated) / nullif(sum(generated) + sum(rejected), 0) AS percentage_summary
FROM x GROUP BY state, bucket, lo, width
"""

STATISTICS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT 'summary' AS report, '{c}' AS name, '{s}' AS statistic, {fn}({c})::DOUBLE AS value "
    f"FROM enrolment_counts"
    for c in SUMMARY_COLUMNS for s, fn in
    [("count", "count"), ("mean", "avg"), ("stddev", "stddev_samp"), ("min", "min"), ("max", "max")]
) + """
UNION ALL
SELECT 'correlation', 'age,mobile_number', 'pearson',
       covar_samp(age, mobile_number) / nullif(stddev_samp(age) * stddev_samp(mobile_number), 0)
FROM enrolment_counts WHERE mobile_number > 0 AND age IS NOT NULL
UNION ALL
SELECT 'pincodes', 'pincode', 'distinct', count(DISTINCT pincode)::DOUBLE FROM enrolment_counts
UNION ALL
SELECT 'rejected', state, 'sum', sum(rejected)::DOUBLE FROM enrolment_counts
WHERE state IN ('Uttar Pradesh', 'Maharashtra') GROUP BY state
"""
