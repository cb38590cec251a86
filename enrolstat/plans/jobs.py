"""Jobs: every report as a function of (spark, data_dir).

Each job reads the tables it needs from ``data_dir`` (``<name>.parquet``),
runs one report and returns the lazy result.  Defaults (k = 3, ten age
buckets, the listed states) are those of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolstat.plans import (activity, approximate, audits, changes, coverage, deliveries, feed, gender, models, quality,
                             statistics, totals)
from enrolstat.schema import ENROLMENT_COLUMNS
from enrolstat.session import materialize, new_work_dir, unique_name
from enrolstat.sources import catalog, tables
from enrolstat.sources import feed as feed_parse
from enrolstat.sources.tables import table_path
from enrolstat.streaming import feed_stream as S


def _e(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.enrolment_counts(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.feed_lines(spark, data_dir)


# Coverage
def schema_profile(spark, data_dir):
    return coverage.schema_profile(_e(spark, data_dir))


def registrar_names(spark, data_dir):
    return coverage.registrar_names(_e(spark, data_dir))


def registrar_count(spark, data_dir):
    return coverage.registrar_count(_e(spark, data_dir))


def state_count(spark, data_dir):
    return coverage.state_count(_e(spark, data_dir))


def pincode_count(spark, data_dir):
    return coverage.pincode_count(_e(spark, data_dir))


def districts_per_state(spark, data_dir):
    return coverage.districts_per_state(_e(spark, data_dir))


def sub_districts_per_district(spark, data_dir):
    return coverage.sub_districts_per_district(_e(spark, data_dir))


def agency_count_by_state(spark, data_dir):
    return coverage.agency_count_by_state(_e(spark, data_dir))


def agencies_by_state(spark, data_dir):
    return coverage.agencies_by_state(_e(spark, data_dir))


def gender_rows_by_state(spark, data_dir):
    return coverage.gender_rows_by_state(_e(spark, data_dir))


def preview_rows(spark, data_dir):
    return coverage.preview_rows(_e(spark, data_dir))


def coverage_report(spark, data_dir):
    e = _e(spark, data_dir)
    print(e.schema.treeString())
    return coverage.coverage_report(e)


# Totals
def generated_by_state(spark, data_dir):
    return totals.generated_by_state(_e(spark, data_dir))


def rejected_by_state(spark, data_dir):
    return totals.rejected_by_state(_e(spark, data_dir))


def rejected_in_states(spark, data_dir):
    return totals.rejected_in_states(_e(spark, data_dir))


def top_states_by_generated(spark, data_dir):
    return totals.top_states_by_generated(_e(spark, data_dir))


def top_agencies_by_generated(spark, data_dir):
    return totals.top_agencies_by_generated(_e(spark, data_dir))


def top_agencies_per_state(spark, data_dir):
    return totals.top_agencies_per_state(_e(spark, data_dir))


def contact_totals(spark, data_dir):
    return totals.contact_totals(_e(spark, data_dir))


def contact_totals_by_state(spark, data_dir):
    return totals.contact_totals_by_state(_e(spark, data_dir))


def top_enrolment_rows(spark, data_dir):
    return totals.top_enrolment_rows(_e(spark, data_dir))


def top_districts_by_enrolment(spark, data_dir):
    return totals.top_districts_by_enrolment(_e(spark, data_dir))


def top_districts_per_state(spark, data_dir):
    return totals.top_districts_per_state(_e(spark, data_dir))


def totals_report(spark, data_dir):
    return totals.totals_report(_e(spark, data_dir))


# Statistics
def numeric_summary(spark, data_dir):
    return statistics.numeric_summary(_e(spark, data_dir))


def age_mobile_correlation(spark, data_dir):
    return statistics.age_mobile_correlation(_e(spark, data_dir))


def age_bounds(spark, data_dir):
    return statistics.age_bounds(_e(spark, data_dir))


def acceptance_by_age_bucket(spark, data_dir):
    return statistics.acceptance_by_age_bucket(_e(spark, data_dir))


def acceptance_by_age_bucket_by_state(spark, data_dir):
    return statistics.acceptance_by_age_bucket_by_state(_e(spark, data_dir))


def statistics_report(spark, data_dir):
    return statistics.statistics_report(_e(spark, data_dir))


# Gender
def gender_totals_by_state(spark, data_dir):
    return gender.gender_totals_by_state(_e(spark, data_dir))


def gender_share_by_state(spark, data_dir):
    return gender.gender_share_by_state(_e(spark, data_dir))


def gender_share_by_district(spark, data_dir):
    return gender.gender_share_by_district(_e(spark, data_dir))


def top_states_by_male_share(spark, data_dir):
    return gender.top_states_by_male_share(_e(spark, data_dir))


def top_states_by_female_share(spark, data_dir):
    return gender.top_states_by_female_share(_e(spark, data_dir))


def rows_in_top_states(spark, data_dir):
    return gender.rows_in_top_states(_e(spark, data_dir))


def top_districts_by_female_rejection(spark, data_dir):
    return gender.top_districts_by_female_rejection(_e(spark, data_dir))


def top_districts_by_female_rejection_by_state(spark, data_dir):
    return gender.top_districts_by_female_rejection(_e(spark, data_dir), by_state=True)


def top_districts_by_male_rejection(spark, data_dir):
    return gender.top_districts_by_male_rejection(_e(spark, data_dir))


def top_districts_by_male_rejection_by_state(spark, data_dir):
    return gender.top_districts_by_male_rejection(_e(spark, data_dir), by_state=True)


def gender_report(spark, data_dir):
    return gender.gender_report(_e(spark, data_dir))


# Activity
def geo_rollup_totals(spark, data_dir):
    return activity.geo_rollup_totals(_e(spark, data_dir))


def acceptance_by_state(spark, data_dir):
    return activity.acceptance_by_state(_e(spark, data_dir))


def daily_totals_by_state(spark, data_dir):
    return activity.daily_totals_by_state(_e(spark, data_dir))


def monthly_acceptance(spark, data_dir):
    return activity.monthly_acceptance(_e(spark, data_dir))


def registrar_coverage(spark, data_dir):
    return activity.registrar_coverage(_e(spark, data_dir))


def gender_code_profile(spark, data_dir):
    return activity.gender_code_profile(_e(spark, data_dir))


def agency_day_anomalies(spark, data_dir):
    return activity.agency_day_anomalies(_e(spark, data_dir))


def acceptance_change_by_state(spark, data_dir):
    return changes.acceptance_change_by_state(_e(spark, data_dir))


def district_age_profile_drift(spark, data_dir):
    return changes.district_age_profile_drift(_e(spark, data_dir))


def state_card_forecast(spark, data_dir):
    return changes.state_card_forecast(_e(spark, data_dir))


def agency_rejections_vs_expected(spark, data_dir):
    return audits.agency_rejections_vs_expected(_e(spark, data_dir))


def card_audit_sample(spark, data_dir):
    return audits.card_audit_sample(_e(spark, data_dir))


def public_release_table(spark, data_dir):
    return audits.public_release_table(_e(spark, data_dir))


# Quality
def dedupe_enrolment_rows(spark, data_dir):
    return quality.dedupe_enrolment_rows(_e(spark, data_dir))


def repeated_row_report(spark, data_dir):
    return quality.repeated_row_report(_e(spark, data_dir))


def namesake_districts(spark, data_dir):
    return quality.namesake_districts(_e(spark, data_dir))


def pincodes_in_several_states(spark, data_dir):
    return quality.pincodes_in_several_states(_e(spark, data_dir))


def place_spelling_variants(spark, data_dir):
    return quality.place_spelling_variants(_e(spark, data_dir))


def enrolments_with_directory_places(spark, data_dir):
    return quality.enrolments_with_directory_places(
        _e(spark, data_dir), tables.pincode_directory(spark, data_dir))


def pincode_directory_check(spark, data_dir):
    return quality.pincode_directory_check(
        _e(spark, data_dir), tables.pincode_directory(spark, data_dir))


def standardise_district_names(spark, data_dir):
    """The enrolment table with official district names; the spellings that were
    corrected, and those left for review, are listed in a new shared folder."""
    e = _e(spark, data_dir)
    names = materialize(quality.official_district_names(e, tables.pincode_directory(spark, data_dir)), "district-names")
    out = new_work_dir(spark, "district-spellings")
    names.where("official IS NOT NULL").write.parquet(f"{out}/corrected")
    names.where("official IS NULL").drop("official").write.parquet(f"{out}/review")
    print(f"district spellings: {spark.read.parquet(f'{out}/corrected').count()} corrected, "
          f"{spark.read.parquet(f'{out}/review').count()} for review, listed at {out}")
    return quality.with_official_districts(e, names)


def place_name_components(spark, data_dir):
    return quality.place_name_components(
        _e(spark, data_dir), tables.pincode_directory(spark, data_dir))


# Feed
def ingest_lines_strict(spark, data_dir):
    return feed_parse.strict_rows(_lines(spark, data_dir))


def ingest_lines_quarantine(spark, data_dir):
    """Parse the feed once into valid rows and a quarantine of invalid lines,
    both written under a new shared folder; print the line counts and return
    the valid rows read back."""
    out = new_work_dir(spark, "ingest")
    feed_parse.write_parsed_lines(_lines(spark, data_dir), out)
    counts = feed_parse.read_outcome_counts(spark, out).first()
    print(f"feed lines: valid={counts['valid']} invalid={counts['invalid']} "
          f"blank={counts['blank']}; quarantine at {out}/outcome=invalid")
    return feed_parse.read_valid(spark, out)


def feed_manifest_reconciliation(spark, data_dir):
    return feed.feed_manifest_reconciliation(
        _lines(spark, data_dir), tables.feed_manifest(spark, data_dir))


def feed_quality_by_day(spark, data_dir):
    return feed.feed_quality_by_day(_lines(spark, data_dir))


def late_file_report(spark, data_dir):
    return feed.late_file_report(_lines(spark, data_dir))


def latest_resend_wins(spark, data_dir):
    return feed.latest_resend_wins(_lines(spark, data_dir))


def near_copy_files(spark, data_dir):
    return deliveries.near_copy_files(_lines(spark, data_dir))


def daily_totals_as_known(spark, data_dir):
    return deliveries.daily_totals_as_known(_lines(spark, data_dir))


def feed_vs_table_by_day(spark, data_dir):
    return feed.feed_vs_table_by_day(_e(spark, data_dir), _lines(spark, data_dir))


# Loads into catalog tables and day-partitioned tables
def external_table_load(spark, data_dir):
    folder = new_work_dir(spark, "external-table")
    table = catalog.load_external_table(
        spark, feed_parse.valid_rows(_lines(spark, data_dir)),
        unique_name("enrolment"), "enrolment_rows", folder)
    catalog.preview(table).show(truncate=False)
    return table


def managed_table_load(spark, data_dir):
    folder = new_work_dir(spark, "managed-db")
    table = catalog.load_managed_table(
        spark, feed_parse.valid_rows(_lines(spark, data_dir)),
        unique_name("enrolment"), "enrolment_rows", folder, reset=True)
    catalog.preview(table).show(truncate=False)
    return table


def overwrite_days_from_feed(spark, data_dir, table):
    """Replace, in the day-partitioned enrolment ``table``, every day the feed
    delivers with the feed's rows (resent files replacing originals); other
    days stay as they are.  Running it again gives the same table."""
    feed_rows = feed.latest_resend_wins(_lines(spark, data_dir))
    return catalog.replace_days(spark, table, feed_rows)


def agency_settlement(spark, data_dir):
    """The cards to credit each agency with at each month's end, posted anew."""
    return settle_agencies(spark, data_dir, new_work_dir(spark, "settlement"))


def settle_agencies(spark, data_dir, ledger, through=None):
    """Post the months that ``ledger``, a lasting folder, does not have yet, and
    return all that it has.

    ``through`` is the last month to post, by its first day; without it all months
    are posted that the tables reach.  A month is posted once its rows are stored and
    it is entered among the posted ones; what an interrupted run has left does not
    count, and posted months are never written again.
    """
    changes_due = deliveries.settlement_changes(_lines(spark, data_dir), tables.feed_manifest(spark, data_dir))
    return catalog.post_months(changes_due if through is None else changes_due.where(
        F.col("posting_month") <= F.lit(through).cast("date")), ledger)


def release_complete_deliveries(spark, data_dir, table):
    """Bring complete deliveries into the day-partitioned enrolment ``table``: all
    rows of a registrar's day are replaced once all its announced files are there
    whole.  Other deliveries change nothing; they are listed with the files at
    fault in a new shared folder.  Running it again gives the same table."""
    lines = _lines(spark, data_dir)
    files = materialize(deliveries.delivery_files(lines, tables.feed_manifest(spark, data_dir)), "delivery-files")
    held = new_work_dir(spark, "held-deliveries")
    files.where("NOT complete AND status <> 'ok'").drop("complete").write.parquet(held)
    print(f"files that hold back deliveries: {spark.read.parquet(held).count()}, listed at {held}")
    return catalog.replace_slices(spark, table, deliveries.released_rows(lines, files), files.where("complete"))


# Streaming jobs: each reads the feed table as a stream, runs until it has
# caught up, and returns the result read back from its output.
def _stream_paths(spark, purpose):
    root = new_work_dir(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def stream_feed_ingest(spark, data_dir):
    out, ckpt = _stream_paths(spark, "stream-ingest")
    lines = S.read_line_stream(
        spark, S.single_file_source(table_path(data_dir, "enrolment_feed_lines")))
    S.run_until_caught_up(S.start_ingest(lines, out, ckpt))
    return S.ingested_rows(spark, out)


def incremental_feed_load(spark, data_dir, table):
    """Append every delivered line to the enrolment ``table``, with a new record of
    what is loaded."""
    return continue_feed_load(spark, data_dir, table, new_work_dir(spark, "incremental-load"))


def continue_feed_load(spark, data_dir, table, work_dir):
    """Append every newly delivered line to the enrolment ``table``, each once.

    ``table`` is one that ``catalog.create_table_of_loads`` made.  ``work_dir`` keeps
    the loaded files and the progress: a later call with the same folder loads only
    what has been delivered since.
    """
    lines = S.read_line_stream(
        spark, S.single_file_source(table_path(data_dir, "enrolment_feed_lines")))
    S.run_until_caught_up(S.start_incremental_load(lines, f"{work_dir}/out", f"{work_dir}/checkpoint", table))
    return spark.table(table).select(*ENROLMENT_COLUMNS)


def stream_state_running_totals(spark, data_dir):
    out, ckpt = _stream_paths(spark, "state-totals")
    lines = S.read_line_stream(
        spark, S.single_file_source(table_path(data_dir, "enrolment_feed_lines")))
    S.run_until_caught_up(S.start_state_totals(lines, out, ckpt))
    return S.state_totals(spark, out)


def stream_daily_totals_late_cutoff(spark, data_dir):
    out, ckpt = _stream_paths(spark, "daily-cutoff")
    lines = S.read_line_stream(
        spark, S.single_file_source(table_path(data_dir, "enrolment_feed_lines")))
    S.run_until_caught_up(S.start_daily_cutoff(lines, out, ckpt))
    return S.daily_totals_with_cutoff(spark, out)


def stream_hourly_arrivals(spark, data_dir):
    out, ckpt = _stream_paths(spark, "hourly-arrivals")
    lines = S.read_line_stream(
        spark, S.single_file_source(table_path(data_dir, "enrolment_feed_lines")))
    S.run_until_caught_up(S.start_hourly_arrivals(lines, out, ckpt))
    return S.hourly_arrivals(spark, out)


def stream_overdue_files(spark, data_dir):
    root = new_work_dir(spark, "overdue-files")
    lines = S.read_line_stream(
        spark, S.single_file_source(table_path(data_dir, "enrolment_feed_lines")))
    manifest = S.read_manifest_stream(
        spark, S.single_file_source(table_path(data_dir, "feed_manifest")))
    a = S.start_first_arrivals(lines, f"{root}/arrivals", f"{root}/arrivals-checkpoint")
    m = S.start_manifest_copy(manifest, f"{root}/manifest", f"{root}/manifest-checkpoint")
    S.run_until_caught_up(a)
    S.run_until_caught_up(m)
    return S.overdue_files(spark, f"{root}/arrivals", f"{root}/manifest")


# Approximate reports
def approx_pincode_count(spark, data_dir):
    return approximate.approx_pincode_count(_e(spark, data_dir))


def approx_districts_per_state(spark, data_dir):
    return approximate.approx_districts_per_state(_e(spark, data_dir))


def approx_age_quantiles_by_state(spark, data_dir):
    return approximate.approx_age_quantiles_by_state(_e(spark, data_dir))


def approx_heavy_agencies(spark, data_dir):
    return approximate.approx_heavy_agencies(_e(spark, data_dir))


# Learning jobs
def acceptance_rate_model(spark, data_dir):
    return models.acceptance_rate_model(_e(spark, data_dir))


def district_profile_clusters(spark, data_dir):
    return models.district_profile_clusters(_e(spark, data_dir))


# Reports of this library's own
def agency_feed_latency(spark, data_dir):
    return feed.agency_feed_latency(_lines(spark, data_dir))


def district_rejection_share(spark, data_dir):
    return activity.district_rejection_share(_e(spark, data_dir))


def registrar_monthly_trend(spark, data_dir):
    return activity.registrar_monthly_trend(_e(spark, data_dir))


def feed_correction_report(spark, data_dir):
    return feed.feed_correction_report(_lines(spark, data_dir))


def registrar_state_gaps(spark, data_dir):
    return activity.registrar_state_gaps(_e(spark, data_dir))


def agency_resend_rate(spark, data_dir):
    return feed.agency_resend_rate(_lines(spark, data_dir))
