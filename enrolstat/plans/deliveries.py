"""Deliveries of enrolment files: files that repeat others, deliveries that are
complete, totals as they were known on each day, and the cards to settle.

A file X_resent.csv replaces X.csv from the moment its first line arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolstat.functions import pct, utc_day
from enrolstat.operators.set_overlap import overlapping_sets
from enrolstat.plans.feed import _PARSED_CTE, RESENT_SUFFIX, feed_manifest_reconciliation
from enrolstat.schema import ENROLMENT_COLUMNS, LINE_KEY
from enrolstat.sources.feed import parse_lines, valid_rows

DELIVERY = ["reg_date", "registrar"]


def near_copy_files(lines: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Pairs of files that share at least ``min_overlap`` of their enrolments.

    A file's entries are its distinct valid rows without their date, so a file
    sent again for another day is found.  Fields hold no commas, which makes a
    row joined by them the same text only for equal rows.
    """
    entry = F.concat_ws(",", *[c for c in ENROLMENT_COLUMNS if c != "reg_date"])
    pairs = overlapping_sets(valid_rows(lines).select(F.col("file_name").alias("set_id"), entry.alias("item")), min_overlap)
    return pairs.select(F.col("set_a").alias("file_a"), F.col("set_b").alias("file_b"), F.col("size_a").alias("entries_a"),
                        F.col("size_b").alias("entries_b"), "shared", "overlap")


NEAR_COPY_FILES_SQL = _PARSED_CTE + """
, entry AS (SELECT DISTINCT file_name, registrar, private_agency, state, district, sub_district, pincode, gender,
                   age, generated, rejected, mobile_number, email_id FROM v),
sizes AS (SELECT file_name, count(*) AS n FROM entry GROUP BY 1),
both_have AS (
  SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared
  FROM entry a JOIN entry b USING (registrar, private_agency, state, district, sub_district, pincode, gender,
                                   age, generated, rejected, mobile_number, email_id)
  WHERE a.file_name < b.file_name GROUP BY 1, 2)
SELECT file_a, file_b, x.n AS entries_a, y.n AS entries_b, shared, shared / (x.n + y.n - shared) AS overlap
FROM both_have JOIN sizes x ON x.file_name = file_a JOIN sizes y ON y.file_name = file_b
WHERE shared / (x.n + y.n - shared) >= 0.5
"""


def _original(file_name: Column | str) -> Column:
    """The name of the file that a resent one replaces, null for any other."""
    return F.when(F.endswith(file_name, F.lit(RESENT_SUFFIX)), F.regexp_replace(file_name, r"_resent\.csv$", ".csv"))


def delivery_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every file that counts for a delivery, with its status and ``complete``,
    whether all files of the delivery are ok.

    A delivery is what a registrar announced for one day.  A resent file stands in
    for its original, and is looked at under its own name.
    """
    found = feed_manifest_reconciliation(lines, manifest).select("file_name", "status")
    resent = (found.where("status <> 'missing'").select(_original("file_name").alias("file_name"), F.col("file_name").alias("_resent"))
              .where("file_name IS NOT NULL"))
    counted = (manifest.select(*DELIVERY, "file_name").join(resent, "file_name", "left")
               .select(*DELIVERY, F.coalesce("_resent", "file_name").alias("file_name")).distinct())
    with_status = counted.join(found, "file_name")
    complete = with_status.groupBy(*DELIVERY).agg(F.bool_and(F.col("status") == "ok").alias("complete"))
    return with_status.join(complete, DELIVERY)


def released_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The enrolments of complete deliveries, without lines of another day or registrar."""
    return (valid_rows(lines).join(files.where("complete").select(*DELIVERY, "file_name"), [*DELIVERY, "file_name"], "left_semi")
            .select(*ENROLMENT_COLUMNS))


RELEASE_COMPLETE_DELIVERIES_SQL = _PARSED_CTE + r"""
, per_file AS (SELECT file_name, count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS n FROM p GROUP BY 1),
stand AS (SELECT DISTINCT m.registrar, m.reg_date, coalesce(r.file_name, m.file_name) AS file_name
          FROM feed_manifest m LEFT JOIN per_file r ON r.file_name = regexp_replace(m.file_name, '\.csv$', '_resent.csv')
                                                   AND m.file_name LIKE '%.csv'),
done AS (SELECT s.registrar, s.reg_date FROM stand s LEFT JOIN per_file f USING (file_name)
         LEFT JOIN feed_manifest m USING (file_name) GROUP BY 1, 2
         HAVING bool_and(coalesce(f.n = m.declared_lines, false)))
SELECT e.reg_date, e.registrar, e.private_agency, e.state, e.district, e.sub_district, e.pincode, e.gender, e.age,
       e.generated, e.rejected, e.mobile_number, e.email_id
FROM enrolment_counts e ANTI JOIN done USING (registrar, reg_date)
UNION ALL
SELECT v.reg_date, v.registrar, v.private_agency, v.state, v.district, v.sub_district, v.pincode, v.gender, v.age,
       v.generated, v.rejected, v.mobile_number, v.email_id
FROM v JOIN done USING (registrar, reg_date) JOIN stand USING (registrar, reg_date, file_name)
"""


def daily_totals_as_known(lines: DataFrame) -> DataFrame:
    """Each enrolment day's totals as they stood at the end of every later day.

    A line counts from the day it was received, and no more from the day on which
    a resent version of its file began to arrive.  Both are changes to a day's
    totals; these are few, and adding them up gives every day in between.
    """
    arrived = lines.groupBy("file_name").agg(F.min(utc_day("received_at")).alias("_day"))
    replaced = arrived.select(_original("file_name").alias("file_name"), F.col("_day").alias("_until")).where("file_name IS NOT NULL")
    parsed = parse_lines(lines).where("NOT blank AND reason IS NULL").select(
        *LINE_KEY, "reg_date", "generated", "rejected", utc_day("received_at").alias("_from"))
    per_file = parsed.groupBy("file_name", "reg_date", "_from").agg(
        F.count("*").alias("lines"), F.sum("generated").alias("generated"), F.sum("rejected").alias("rejected"))

    totals = ["lines", "generated", "rejected"]
    change = F.array(F.struct(F.col("_from").alias("known_on"), F.lit(1).alias("sign")),
                     F.struct(F.greatest("_from", "_until").alias("known_on"), F.when(F.col("_until").isNull(), 0).otherwise(-1).alias("sign")))
    changes = (per_file.join(replaced, "file_name", "left").select("reg_date", *totals, F.inline(change))
               .groupBy("reg_date", "known_on").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in totals]))

    last = lines.agg(F.max(utc_day("received_at"))).scalar()
    days = changes.groupBy("reg_date").agg(F.min("known_on").alias("_first")).select(
        "reg_date", F.explode(F.sequence("_first", last)).alias("known_on"))
    so_far = Window.partitionBy("reg_date").orderBy("known_on")
    known = days.join(changes, ["reg_date", "known_on"], "left").select(
        "reg_date", "known_on", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals])
    final = F.last("generated").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.select("*", pct("generated", final).alias("complete_pct"))


DAILY_TOTALS_AS_KNOWN_SQL = _PARSED_CTE + r"""
, arrived AS (SELECT file_name, min(CAST(timezone('UTC', received_at) AS DATE)) AS day FROM enrolment_feed_lines GROUP BY 1),
l AS (SELECT v.reg_date, CAST(timezone('UTC', v.received_at) AS DATE) AS since, r.day AS until, v.generated, v.rejected
      FROM v LEFT JOIN arrived r ON r.file_name = regexp_replace(v.file_name, '\.csv$', '_resent.csv')
                                 AND v.file_name LIKE '%.csv'),
days AS (SELECT reg_date, unnest(generate_series(min(since)::TIMESTAMP, (SELECT max(day) FROM arrived)::TIMESTAMP,
                                                 INTERVAL 1 DAY))::DATE AS known_on FROM l GROUP BY 1),
known AS (SELECT d.reg_date, d.known_on, count(l.reg_date) AS lines, coalesce(sum(l.generated), 0)::BIGINT AS generated,
                 coalesce(sum(l.rejected), 0)::BIGINT AS rejected
          FROM days d LEFT JOIN l ON l.reg_date = d.reg_date AND l.since <= d.known_on
                                  AND (l.until IS NULL OR l.until > d.known_on)
          GROUP BY 1, 2)
SELECT k.*, 100 * k.generated / nullif(last_value(k.generated) OVER (PARTITION BY reg_date ORDER BY known_on
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS complete_pct FROM known k
"""


ACCOUNT = ["registrar", "private_agency", "enrolment_month"]


def settlement_changes(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Cards to credit or take back at the end of each month, for every account.

    A line of an announced file counts from the month by whose end it was received
    and its file announced, and no more once that holds for a resent version of the
    file.  An account is what the announcement says, whatever the lines do.
    """
    announced = manifest.select("file_name", "registrar", "private_agency",
                                F.trunc("reg_date", "month").alias("enrolment_month"), "delivered_at")
    here = lines.groupBy("file_name").agg(F.min("received_at").alias("_first")).join(
        announced.select("file_name", "delivered_at"), "file_name")
    replaced = here.select(_original("file_name").alias("file_name"),
                           _month_of(F.greatest("_first", "delivered_at")).alias("_until")).where("file_name IS NOT NULL")
    per_file = (parse_lines(lines).where("NOT blank AND reason IS NULL")
                .groupBy("file_name", _month_of(F.col("received_at")).alias("_received")).agg(F.sum("generated").alias("cards")))
    counted = (per_file.join(announced, "file_name").join(replaced, "file_name", "left")
               .withColumn("_from", F.greatest("_received", _month_of(F.col("delivered_at")))))
    change = F.array(F.struct(F.col("_from").alias("posting_month"), F.col("cards").alias("change")),
                     F.struct(F.greatest("_from", "_until").alias("posting_month"),
                              F.when(F.col("_until").isNotNull(), -F.col("cards")).otherwise(0).alias("change")))
    return (counted.select(*ACCOUNT, F.inline(change)).groupBy("posting_month", *ACCOUNT)
            .agg(F.sum("change").alias("cards")).where("cards <> 0"))


def _month_of(time: Column) -> Column:
    return F.trunc(utc_day(time), "month")


AGENCY_SETTLEMENT_SQL = _PARSED_CTE + r"""
, m AS (SELECT file_name, registrar, private_agency, date_trunc('month', reg_date)::DATE AS enrolment_month,
               timezone('UTC', delivered_at) AS announced FROM feed_manifest),
arrived AS (SELECT file_name, greatest(min(timezone('UTC', received_at)), min(announced)) AS at
            FROM enrolment_feed_lines JOIN m USING (file_name) GROUP BY 1),
l AS (SELECT m.registrar, m.private_agency, m.enrolment_month, v.generated,
             date_trunc('month', greatest(timezone('UTC', v.received_at), m.announced))::DATE AS since,
             date_trunc('month', r.at)::DATE AS until
      FROM v JOIN m USING (file_name)
      LEFT JOIN arrived r ON r.file_name = regexp_replace(v.file_name, '\.csv$', '_resent.csv') AND v.file_name LIKE '%.csv'),
months AS (SELECT since AS posting_month FROM l UNION SELECT until FROM l WHERE until IS NOT NULL),
known AS (SELECT posting_month, registrar, private_agency, enrolment_month,
                 coalesce(sum(generated) FILTER (WHERE since <= posting_month AND (until IS NULL OR until > posting_month)), 0) AS cards
          FROM months CROSS JOIN l GROUP BY ALL),
changed AS (SELECT posting_month, registrar, private_agency, enrolment_month, (cards - coalesce(lag(cards) OVER (
              PARTITION BY registrar, private_agency, enrolment_month ORDER BY posting_month), 0))::BIGINT AS cards FROM known)
SELECT * FROM changed WHERE cards <> 0
"""
