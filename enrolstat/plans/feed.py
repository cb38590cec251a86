"""Reports over the raw agency feed: reconciliation with the manifest, daily
feed quality, late files and delivery latency per agency, resent files and
what they corrected, and the feed against the table.

Per-file and per-day reports first reduce lines to one row per file (or per
day and file) with partial aggregation, so the joins that follow carry files,
not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolstat.functions import count_if, utc_day
from enrolstat.schema import ENROLMENT_COLUMNS
from enrolstat.sources.feed import line_outcomes, valid_rows

FEED_DAY_PATTERN = r"^enrol-feed/([0-9]{8})/"
RESENT_SUFFIX = "_resent.csv"
# A file is late when it arrives more than this many hours after its day ends.
LATE_AFTER_HOURS = 48


def _valid() -> F.Column:
    return (~F.col("blank")) & F.col("reason").isNull()


def file_day(file_name: F.Column) -> F.Column:
    """The enrolment day named by the feed folder, NULL when there is none."""
    digits = F.regexp_extract(file_name, FEED_DAY_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def feed_manifest_reconciliation(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each announced or delivered file: declared, received and valid lines
    and a status of missing, unannounced, short, over or ok."""
    per_file = (line_outcomes(lines).groupBy("file_name")
                .agg(count_if(~F.col("blank")).alias("received_lines"),
                     count_if(_valid()).alias("valid_lines"),
                     F.lit(True).alias("_arrived")))
    j = manifest.select("file_name", "declared_lines").join(per_file, "file_name", "full")
    received = F.coalesce(F.col("received_lines"), F.lit(0)).cast("bigint")
    valid = F.coalesce(F.col("valid_lines"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("declared_lines").isNotNull() & F.col("_arrived").isNull(), "missing")
               .when(F.col("declared_lines").isNull(), "unannounced")
               .when(valid < F.col("declared_lines"), "short")
               .when(valid > F.col("declared_lines"), "over")
               .otherwise("ok"))
    return j.select("file_name", "declared_lines", received.alias("received_lines"),
                    valid.alias("valid_lines"), status.alias("status"))


def feed_quality_by_day(lines: DataFrame) -> DataFrame:
    """Files, lines, blank, valid and invalid lines by UTC day of arrival."""
    p = line_outcomes(lines).withColumn("day", utc_day("received_at"))
    per_file = p.groupBy("day", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("blank")).alias("blank"),
        count_if(_valid()).alias("valid"),
        count_if(F.col("reason").isNotNull()).alias("invalid"))
    return per_file.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"),
        F.sum("blank").alias("blank"), F.sum("valid").alias("valid"),
        F.sum("invalid").alias("invalid"))


def late_file_report(lines: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Files that arrived more than ``hours`` after the end of their day."""
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    dated = first.withColumn("file_day", file_day(F.col("file_name"))).filter(
        F.col("file_day").isNotNull())
    day_end = (F.unix_date("file_day").cast("bigint") + 1) * 86400
    late = F.floor((F.unix_seconds("received_at") - day_end) / 3600).cast("bigint")
    return (dated.withColumn("hours_late", late)
                 .filter(F.col("hours_late") > hours)
                 .select("file_name", "file_day", "received_at", "hours_late"))


def resent_originals(lines: DataFrame) -> DataFrame:
    """Names of original files for which a resent version has arrived."""
    resent = lines.select("file_name").filter(F.col("file_name").endswith(RESENT_SUFFIX))
    return resent.select(
        F.regexp_replace("file_name", r"_resent\.csv$", ".csv").alias("file_name")).distinct()


def latest_resend_wins(lines: DataFrame) -> DataFrame:
    """Valid rows, with every line of X.csv dropped once X_resent.csv arrived.

    The anti join is on file names only; adaptive execution broadcasts the
    list of replaced files when it is small.
    """
    return valid_rows(lines).join(resent_originals(lines), "file_name", "left_anti")


def feed_vs_table_by_day(e: DataFrame, lines: DataFrame) -> DataFrame:
    """Per shared enrolment day and state: the table's and the feed's sums."""
    def sums(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("reg_date", "state").agg(
            F.sum("generated").alias(f"{prefix}_generated"),
            F.sum("rejected").alias(f"{prefix}_rejected"))

    table = sums(e, "table")
    feed = sums(latest_resend_wins(lines), "feed")
    shared = table.select("reg_date").distinct().join(
        feed.select("reg_date").distinct(), "reg_date")
    table = table.join(shared, "reg_date", "left_semi")
    feed = feed.join(shared, "reg_date", "left_semi")
    j = table.join(feed, ["reg_date", "state"], "full")
    zero = F.lit(0).cast("bigint")
    return j.select("reg_date", "state",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in
                      ["table_generated", "table_rejected", "feed_generated", "feed_rejected"]])


def replace_feed_days(e: DataFrame, lines: DataFrame) -> DataFrame:
    """The table with every day the feed covers replaced by the feed's rows."""
    feed = latest_resend_wins(lines).select(*ENROLMENT_COLUMNS)
    days = feed.select("reg_date").distinct()
    return e.join(days, "reg_date", "left_anti").select(*ENROLMENT_COLUMNS).unionByName(feed)


# DuckDB SQL over the tables `enrolment_feed_lines` and `feed_manifest`,
# stating what each report returns.  `_PARSED_CTE` restates the parsing rules.
_PARSED_CTE = r"""
WITH d AS (SELECT DISTINCT ON (file_name, line_no) * FROM enrolment_feed_lines),
s AS (SELECT *, string_split(line, ',') AS f,
             trim(line, ' ' || chr(9) || chr(13)) = '' AS blank FROM d),
t AS (SELECT *, [trim(x, ' ' || chr(9) || chr(13)) FOR x IN f] AS tf FROM s),
p AS (SELECT file_name, line_no, line, received_at, blank,
        CASE WHEN blank THEN NULL
             WHEN len(tf) < 13 THEN 'too_few_fields'
             WHEN NOT (regexp_full_match(tf[1], '[0-9]{8}') AND substr(tf[1], 1, 4) <> '0000'
                       AND try_strptime(tf[1], '%Y%m%d') IS NOT NULL) THEN 'bad_date'
             WHEN NOT (regexp_full_match(tf[9], '[+-]?[0-9]+') AND TRY_CAST(tf[9] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(tf[10], '[+-]?[0-9]+') AND TRY_CAST(tf[10] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(tf[11], '[+-]?[0-9]+') AND TRY_CAST(tf[11] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(tf[12], '[+-]?[0-9]+') AND TRY_CAST(tf[12] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(tf[13], '[+-]?[0-9]+') AND TRY_CAST(tf[13] AS BIGINT) IS NOT NULL)
                  THEN 'bad_integer' END AS reason,
        tf FROM t),
v AS (SELECT file_name, line_no, received_at, CAST(strptime(tf[1], '%Y%m%d') AS DATE) AS reg_date,
             tf[2] AS registrar, tf[3] AS private_agency, tf[4] AS state, tf[5] AS district,
             tf[6] AS sub_district, tf[7] AS pincode, tf[8] AS gender,
             CAST(tf[9] AS BIGINT) AS age, CAST(tf[10] AS BIGINT) AS generated,
             CAST(tf[11] AS BIGINT) AS rejected, CAST(tf[12] AS BIGINT) AS mobile_number,
             CAST(tf[13] AS BIGINT) AS email_id
      FROM p WHERE NOT blank AND reason IS NULL),
latest AS (SELECT * FROM v WHERE file_name NOT IN (
  SELECT regexp_replace(file_name, '_resent\.csv$', '.csv') FROM enrolment_feed_lines
  WHERE file_name LIKE '%\_resent.csv' ESCAPE '\'))
"""

_FIELDS = ("reg_date, registrar, private_agency, state, district, sub_district, pincode, gender, "
           "age, generated, rejected, mobile_number, email_id")

INGEST_LINES_QUARANTINE_SQL = _PARSED_CTE + f"SELECT file_name, line_no, {_FIELDS} FROM v"

LATEST_RESEND_WINS_SQL = _PARSED_CTE + f"SELECT file_name, line_no, {_FIELDS} FROM latest"

FEED_VS_TABLE_BY_DAY_SQL = _PARSED_CTE + """
, tbl AS (SELECT reg_date, state, sum(generated) AS g, sum(rejected) AS r
          FROM enrolment_counts GROUP BY reg_date, state),
fd AS (SELECT reg_date, state, sum(generated) AS g, sum(rejected) AS r FROM latest GROUP BY reg_date, state),
days AS (SELECT reg_date FROM tbl INTERSECT SELECT reg_date FROM fd)
SELECT coalesce(tbl.reg_date, fd.reg_date) AS reg_date, coalesce(tbl.state, fd.state) AS state,
       coalesce(tbl.g, 0)::BIGINT AS table_generated, coalesce(tbl.r, 0)::BIGINT AS table_rejected,
       coalesce(fd.g, 0)::BIGINT AS feed_generated, coalesce(fd.r, 0)::BIGINT AS feed_rejected
FROM tbl FULL JOIN fd ON tbl.reg_date = fd.reg_date AND tbl.state = fd.state
WHERE coalesce(tbl.reg_date, fd.reg_date) IN (SELECT reg_date FROM days)
"""

OVERWRITE_DAYS_FROM_FEED_SQL = _PARSED_CTE + f"""
SELECT {_FIELDS} FROM enrolment_counts WHERE reg_date NOT IN (SELECT reg_date FROM latest)
UNION ALL SELECT {_FIELDS} FROM latest
"""

INCREMENTAL_FEED_LOAD_SQL = _PARSED_CTE + f"""
SELECT {_FIELDS} FROM enrolment_counts UNION ALL SELECT {_FIELDS} FROM v
"""

PARSED_TABLE_ROWS_SQL = _PARSED_CTE + f"SELECT {_FIELDS} FROM v"

FEED_MANIFEST_RECONCILIATION_SQL = _PARSED_CTE + """
, per_file AS (SELECT file_name, count(*) FILTER (WHERE NOT blank) AS received_lines,
                      count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS valid_lines
               FROM p GROUP BY file_name)
SELECT coalesce(m.file_name, f.file_name) AS file_name, m.declared_lines,
       coalesce(f.received_lines, 0)::BIGINT AS received_lines,
       coalesce(f.valid_lines, 0)::BIGINT AS valid_lines,
       CASE WHEN m.file_name IS NOT NULL AND f.file_name IS NULL THEN 'missing'
            WHEN m.file_name IS NULL THEN 'unannounced'
            WHEN coalesce(f.valid_lines, 0) < m.declared_lines THEN 'short'
            WHEN coalesce(f.valid_lines, 0) > m.declared_lines THEN 'over'
            ELSE 'ok' END AS status
FROM feed_manifest m FULL JOIN per_file f ON m.file_name = f.file_name
"""

FEED_QUALITY_BY_DAY_SQL = _PARSED_CTE + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(DISTINCT file_name)::BIGINT AS files,
       count(*)::BIGINT AS lines, count(*) FILTER (WHERE blank)::BIGINT AS blank,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL)::BIGINT AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS invalid
FROM p GROUP BY 1
"""

LATE_FILE_REPORT_SQL = """
WITH f AS (SELECT file_name, min(received_at) AS received_at,
                  try_strptime(regexp_extract(file_name, '^enrol-feed/([0-9]{8})/', 1), '%Y%m%d')::DATE
                    AS file_day
           FROM enrolment_feed_lines GROUP BY file_name)
SELECT file_name, file_day, received_at,
       floor((epoch(received_at) - epoch(file_day::TIMESTAMP + INTERVAL 1 DAY)) / 3600)::BIGINT AS hours_late
FROM f WHERE file_day IS NOT NULL
  AND floor((epoch(received_at) - epoch(file_day::TIMESTAMP + INTERVAL 1 DAY)) / 3600) > 48
"""


# Agency code inside a delivered file name, enrol-feed/<day>/R<reg>_A<agency>_<seq>.csv.
AGENCY_CODE_PATTERN = r"/R[0-9]+_(A[0-9]+)_"
LATENCY_QUANTILES = [0.5, 0.95]


def agency_feed_latency(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per agency code: files delivered and the median and 95th-percentile
    hours from the end of the enrolment day to the file's first arrival.

    One row per file is built first (earliest arrival), and the quantiles
    come from a sketch, so no agency's files are gathered in one place.
    """
    first = (lines.groupBy("file_name").agg(F.min("received_at").alias("arrived_at"))
                  .withColumn("file_day", file_day(F.col("file_name")))
                  .withColumn("agency_code",
                              F.regexp_extract("file_name", AGENCY_CODE_PATTERN, 1))
                  .filter(F.col("file_day").isNotNull() & (F.col("agency_code") != "")))
    day_end = (F.unix_date("file_day").cast("bigint") + 1) * 86400
    hours = ((F.unix_seconds("arrived_at") - day_end) / 3600.0).alias("hours")
    q = first.select("agency_code", hours).groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("files"),
        F.percentile_approx("hours", LATENCY_QUANTILES, accuracy).alias("q"))
    return q.select("agency_code", "files", F.col("q")[0].alias("median_hours"),
                    F.col("q")[1].alias("p95_hours"))


def feed_correction_report(lines: DataFrame) -> DataFrame:
    """What each resent file changed: per original file with a resent version
    that arrived, and per state in either version, the valid rows, generated
    and rejected of the original and of the resent file.

    Both versions are reduced to (file, state) sums before they meet, so the
    join carries one row per file and state.
    """
    rows = valid_rows(lines)
    resent = (rows.filter(F.col("file_name").endswith(RESENT_SUFFIX))
                  .withColumn("file_name",
                              F.regexp_replace("file_name", r"_resent\.csv$", ".csv"))
                  .join(lines.select("file_name").distinct(), "file_name", "left_semi"))

    def sums(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("file_name", "state").agg(
            F.count(F.lit(1)).alias(f"{prefix}_lines"),
            F.sum("generated").alias(f"{prefix}_generated"),
            F.sum("rejected").alias(f"{prefix}_rejected"))
    new = sums(resent, "resent")
    old = sums(rows.join(resent_originals(lines), "file_name", "left_semi"), "original")
    j = old.join(new, ["file_name", "state"], "full")
    zero = F.lit(0).cast("bigint")
    cols = ["original_lines", "resent_lines", "original_generated", "resent_generated",
            "original_rejected", "resent_rejected"]
    return j.select("file_name", "state", *[F.coalesce(F.col(c), zero).alias(c) for c in cols])


_CORRECTIONS_CTE = r"""
, resent AS (SELECT regexp_replace(file_name, '_resent\.csv$', '.csv') AS file_name, state,
                    generated, rejected
             FROM v WHERE file_name LIKE '%\_resent.csv' ESCAPE '\'
               AND regexp_replace(file_name, '_resent\.csv$', '.csv') IN (SELECT file_name FROM enrolment_feed_lines)),
originals AS (SELECT DISTINCT regexp_replace(file_name, '_resent\.csv$', '.csv') AS file_name
              FROM enrolment_feed_lines WHERE file_name LIKE '%\_resent.csv' ESCAPE '\'),
old AS (SELECT file_name, state, count(*) AS n, sum(generated) AS g, sum(rejected) AS r
        FROM v WHERE file_name IN (SELECT file_name FROM originals) GROUP BY 1, 2),
new AS (SELECT file_name, state, count(*) AS n, sum(generated) AS g, sum(rejected) AS r
        FROM resent GROUP BY 1, 2),
corr AS (
  SELECT coalesce(old.file_name, new.file_name) AS file_name, coalesce(old.state, new.state) AS state,
         coalesce(old.n, 0)::BIGINT AS original_lines, coalesce(new.n, 0)::BIGINT AS resent_lines,
         coalesce(old.g, 0)::BIGINT AS original_generated, coalesce(new.g, 0)::BIGINT AS resent_generated,
         coalesce(old.r, 0)::BIGINT AS original_rejected, coalesce(new.r, 0)::BIGINT AS resent_rejected
  FROM old FULL JOIN new ON old.file_name = new.file_name AND old.state = new.state)
"""

FEED_CORRECTION_REPORT_SQL = _PARSED_CTE + _CORRECTIONS_CTE + "SELECT * FROM corr"


def agency_resend_rate(lines: DataFrame) -> DataFrame:
    """Per agency code: delivered files (a resent version counts with its
    original), how many were resent, the share resent, and how much the
    resends changed generated and rejected, per feed_correction_report."""
    names = lines.select("file_name").distinct().select(
        F.regexp_replace("file_name", r"_resent\.csv$", ".csv").alias("file_name"),
        F.col("file_name").endswith(RESENT_SUFFIX).alias("_resent"))
    files = (names.groupBy("file_name").agg(F.max("_resent").alias("_resent"))
                  .withColumn("agency_code",
                              F.regexp_extract("file_name", AGENCY_CODE_PATTERN, 1)))
    per_agency = files.groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("files"), count_if(F.col("_resent")).alias("resent_files"))
    changes = (feed_correction_report(lines)
               .withColumn("agency_code", F.regexp_extract("file_name", AGENCY_CODE_PATTERN, 1))
               .groupBy("agency_code").agg(
                   F.sum(F.col("resent_generated") - F.col("original_generated"))
                    .alias("generated_change"),
                   F.sum(F.col("resent_rejected") - F.col("original_rejected"))
                    .alias("rejected_change")))
    zero = F.lit(0).cast("bigint")
    return (per_agency.join(changes, "agency_code", "left")
                      .select("agency_code", "files", "resent_files",
                              (F.col("resent_files") / F.col("files")).alias("resend_share"),
                              F.coalesce("generated_change", zero).alias("generated_change"),
                              F.coalesce("rejected_change", zero).alias("rejected_change")))


AGENCY_RESEND_RATE_SQL = _PARSED_CTE + _CORRECTIONS_CTE + r"""
, names AS (SELECT regexp_replace(file_name, '_resent\.csv$', '.csv') AS file_name,
                   max(file_name LIKE '%\_resent.csv' ESCAPE '\') AS resent
            FROM (SELECT DISTINCT file_name FROM enrolment_feed_lines) GROUP BY 1),
per_agency AS (SELECT regexp_extract(file_name, '/R[0-9]+_(A[0-9]+)_', 1) AS agency_code,
                      count(*) AS files, count(*) FILTER (WHERE resent) AS resent_files
               FROM names GROUP BY 1),
changes AS (SELECT regexp_extract(file_name, '/R[0-9]+_(A[0-9]+)_', 1) AS agency_code,
                   sum(resent_generated - original_generated) AS g,
                   sum(resent_rejected - original_rejected) AS r
            FROM corr GROUP BY 1)
SELECT p.agency_code, p.files::BIGINT AS files, p.resent_files::BIGINT AS resent_files,
       p.resent_files / p.files AS resend_share,
       coalesce(c.g, 0)::BIGINT AS generated_change, coalesce(c.r, 0)::BIGINT AS rejected_change
FROM per_agency p LEFT JOIN changes c ON p.agency_code = c.agency_code
"""
