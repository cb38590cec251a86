"""Reports paired with the DuckDB statement of what they return."""

from enrolstat.plans import (activity, audits, changes, coverage, deliveries, feed, gender, jobs, quality,
                             statistics, totals)
from enrolstat.session import new_work_dir, unique_name
from enrolstat.sources import catalog, tables
from enrolstat.streaming import feed_stream


def loaded_into_table(spark, data_dir):
    table = catalog.create_table_of_loads(spark, tables.enrolment_counts(spark, data_dir), unique_name("enrolment"),
                                          "loads", new_work_dir(spark, "loads"))
    return jobs.incremental_feed_load(spark, data_dir, table)


# (job, SQL, ordered): ordered results are compared row by row.
CHECKED = {
    "schema_profile": (jobs.schema_profile, coverage.SCHEMA_PROFILE_SQL, False),
    "registrar_names": (jobs.registrar_names, coverage.REGISTRAR_NAMES_SQL, False),
    "registrar_count": (jobs.registrar_count, coverage.REGISTRAR_COUNT_SQL, False),
    "state_count": (jobs.state_count, coverage.STATE_COUNT_SQL, False),
    "pincode_count": (jobs.pincode_count, coverage.PINCODE_COUNT_SQL, False),
    "districts_per_state": (jobs.districts_per_state, coverage.DISTRICTS_PER_STATE_SQL, True),
    "sub_districts_per_district": (jobs.sub_districts_per_district,
                                   coverage.SUB_DISTRICTS_PER_DISTRICT_SQL, True),
    "agency_count_by_state": (jobs.agency_count_by_state, coverage.AGENCY_COUNT_BY_STATE_SQL, True),
    "agencies_by_state": (jobs.agencies_by_state, coverage.AGENCIES_BY_STATE_SQL, False),
    "gender_rows_by_state": (jobs.gender_rows_by_state, coverage.GENDER_ROWS_BY_STATE_SQL, True),
    "preview_rows": (jobs.preview_rows, coverage.PREVIEW_ROWS_SQL, True),
    "coverage_report": (jobs.coverage_report, coverage.COVERAGE_REPORT_SQL, False),
    "generated_by_state": (jobs.generated_by_state, totals.GENERATED_BY_STATE_SQL, False),
    "rejected_by_state": (jobs.rejected_by_state, totals.REJECTED_BY_STATE_SQL, False),
    "rejected_in_states": (jobs.rejected_in_states, totals.REJECTED_IN_STATES_SQL, False),
    "top_states_by_generated": (jobs.top_states_by_generated,
                                totals.TOP_STATES_BY_GENERATED_SQL, True),
    "top_agencies_by_generated": (jobs.top_agencies_by_generated,
                                  totals.TOP_AGENCIES_BY_GENERATED_SQL, True),
    "top_agencies_per_state": (jobs.top_agencies_per_state, totals.TOP_AGENCIES_PER_STATE_SQL, False),
    "contact_totals": (jobs.contact_totals, totals.CONTACT_TOTALS_SQL, False),
    "contact_totals_by_state": (jobs.contact_totals_by_state, totals.CONTACT_TOTALS_BY_STATE_SQL, False),
    "top_enrolment_rows": (jobs.top_enrolment_rows, totals.TOP_ENROLMENT_ROWS_SQL, True),
    "top_districts_by_enrolment": (jobs.top_districts_by_enrolment,
                                   totals.TOP_DISTRICTS_BY_ENROLMENT_SQL, True),
    "top_districts_per_state": (jobs.top_districts_per_state, totals.TOP_DISTRICTS_PER_STATE_SQL, False),
    "totals_report": (jobs.totals_report, totals.TOTALS_REPORT_SQL, False),
    "numeric_summary": (jobs.numeric_summary, statistics.NUMERIC_SUMMARY_SQL, False),
    "age_mobile_correlation": (jobs.age_mobile_correlation, statistics.AGE_MOBILE_CORRELATION_SQL, False),
    "age_bounds": (jobs.age_bounds, statistics.AGE_BOUNDS_SQL, False),
    "acceptance_by_age_bucket": (jobs.acceptance_by_age_bucket,
                                 statistics.ACCEPTANCE_BY_AGE_BUCKET_SQL, True),
    "acceptance_by_age_bucket_by_state": (jobs.acceptance_by_age_bucket_by_state,
                                          statistics.ACCEPTANCE_BY_AGE_BUCKET_BY_STATE_SQL, False),
    "statistics_report": (jobs.statistics_report, statistics.STATISTICS_REPORT_SQL, False),
    "gender_totals_by_state": (jobs.gender_totals_by_state, gender.GENDER_TOTALS_BY_STATE_SQL, False),
    "gender_share_by_state": (jobs.gender_share_by_state, gender.GENDER_SHARE_BY_STATE_SQL, False),
    "gender_share_by_district": (jobs.gender_share_by_district,
                                 gender.GENDER_SHARE_BY_DISTRICT_SQL, False),
    "top_states_by_male_share": (jobs.top_states_by_male_share,
                                 gender.TOP_STATES_BY_MALE_SHARE_SQL, True),
    "top_states_by_female_share": (jobs.top_states_by_female_share,
                                   gender.TOP_STATES_BY_FEMALE_SHARE_SQL, True),
    "rows_in_top_states": (jobs.rows_in_top_states, gender.ROWS_IN_TOP_STATES_SQL, False),
    "top_districts_by_female_rejection": (jobs.top_districts_by_female_rejection,
                                          gender.TOP_DISTRICTS_BY_FEMALE_REJECTION_SQL, True),
    "top_districts_by_female_rejection_by_state": (
        jobs.top_districts_by_female_rejection_by_state,
        gender.TOP_DISTRICTS_BY_FEMALE_REJECTION_BY_STATE_SQL, True),
    "top_districts_by_male_rejection": (jobs.top_districts_by_male_rejection,
                                        gender.TOP_DISTRICTS_BY_MALE_REJECTION_SQL, True),
    "top_districts_by_male_rejection_by_state": (
        jobs.top_districts_by_male_rejection_by_state,
        gender.TOP_DISTRICTS_BY_MALE_REJECTION_BY_STATE_SQL, True),
    "geo_rollup_totals": (jobs.geo_rollup_totals, activity.GEO_ROLLUP_TOTALS_SQL, False),
    "acceptance_by_state": (jobs.acceptance_by_state, activity.ACCEPTANCE_BY_STATE_SQL, False),
    "daily_totals_by_state": (jobs.daily_totals_by_state, activity.DAILY_TOTALS_BY_STATE_SQL, False),
    "monthly_acceptance": (jobs.monthly_acceptance, activity.MONTHLY_ACCEPTANCE_SQL, False),
    "registrar_coverage": (jobs.registrar_coverage, activity.REGISTRAR_COVERAGE_SQL, False),
    "gender_code_profile": (jobs.gender_code_profile, activity.GENDER_CODE_PROFILE_SQL, False),
    "agency_day_anomalies": (jobs.agency_day_anomalies, activity.AGENCY_DAY_ANOMALIES_SQL, False),
    "district_rejection_share": (jobs.district_rejection_share,
                                 activity.DISTRICT_REJECTION_SHARE_SQL, False),
    "registrar_monthly_trend": (jobs.registrar_monthly_trend,
                                activity.REGISTRAR_MONTHLY_TREND_SQL, False),
    "feed_correction_report": (jobs.feed_correction_report, feed.FEED_CORRECTION_REPORT_SQL, False),
    "registrar_state_gaps": (jobs.registrar_state_gaps, activity.REGISTRAR_STATE_GAPS_SQL, False),
    "agency_resend_rate": (jobs.agency_resend_rate, feed.AGENCY_RESEND_RATE_SQL, False),
    "dedupe_enrolment_rows": (jobs.dedupe_enrolment_rows, quality.DEDUPE_ENROLMENT_ROWS_SQL, False),
    "repeated_row_report": (jobs.repeated_row_report, quality.REPEATED_ROW_REPORT_SQL, False),
    "namesake_districts": (jobs.namesake_districts, quality.NAMESAKE_DISTRICTS_SQL, False),
    "pincodes_in_several_states": (jobs.pincodes_in_several_states,
                                   quality.PINCODES_IN_SEVERAL_STATES_SQL, False),
    "place_spelling_variants": (jobs.place_spelling_variants, quality.PLACE_SPELLING_VARIANTS_SQL, False),
    "enrolments_with_directory_places": (jobs.enrolments_with_directory_places,
                                         quality.ENROLMENTS_WITH_DIRECTORY_PLACES_SQL, False),
    "pincode_directory_check": (jobs.pincode_directory_check, quality.PINCODE_DIRECTORY_CHECK_SQL, False),
    "near_copy_files": (jobs.near_copy_files, deliveries.NEAR_COPY_FILES_SQL, False),
    "daily_totals_as_known": (jobs.daily_totals_as_known, deliveries.DAILY_TOTALS_AS_KNOWN_SQL, False),
    "agency_settlement": (jobs.agency_settlement, deliveries.AGENCY_SETTLEMENT_SQL, False),
    "acceptance_change_by_state": (jobs.acceptance_change_by_state, changes.ACCEPTANCE_CHANGE_BY_STATE_SQL, False),
    "district_age_profile_drift": (jobs.district_age_profile_drift, changes.DISTRICT_AGE_PROFILE_DRIFT_SQL, False),
    "standardise_district_names": (jobs.standardise_district_names, quality.STANDARDISE_DISTRICT_NAMES_SQL, False),
    "agency_rejections_vs_expected": (jobs.agency_rejections_vs_expected,
                                      audits.AGENCY_REJECTIONS_VS_EXPECTED_SQL, False),
    "public_release_table": (jobs.public_release_table, audits.PUBLIC_RELEASE_TABLE_SQL, False),
    "ingest_lines_quarantine": (jobs.ingest_lines_quarantine, feed.INGEST_LINES_QUARANTINE_SQL, False),
    "feed_manifest_reconciliation": (jobs.feed_manifest_reconciliation,
                                     feed.FEED_MANIFEST_RECONCILIATION_SQL, False),
    "feed_quality_by_day": (jobs.feed_quality_by_day, feed.FEED_QUALITY_BY_DAY_SQL, False),
    "late_file_report": (jobs.late_file_report, feed.LATE_FILE_REPORT_SQL, False),
    "latest_resend_wins": (jobs.latest_resend_wins, feed.LATEST_RESEND_WINS_SQL, False),
    "feed_vs_table_by_day": (jobs.feed_vs_table_by_day, feed.FEED_VS_TABLE_BY_DAY_SQL, False),
    "external_table_load": (jobs.external_table_load, feed.PARSED_TABLE_ROWS_SQL, False),
    "managed_table_load": (jobs.managed_table_load, feed.PARSED_TABLE_ROWS_SQL, False),
    "incremental_feed_load": (loaded_into_table, feed.INCREMENTAL_FEED_LOAD_SQL, False),
    "stream_feed_ingest": (jobs.stream_feed_ingest, feed_stream.STREAM_FEED_INGEST_SQL, False),
    "stream_state_running_totals": (jobs.stream_state_running_totals,
                                    feed_stream.STREAM_STATE_RUNNING_TOTALS_SQL, False),
    "stream_daily_totals_late_cutoff": (jobs.stream_daily_totals_late_cutoff,
                                        feed_stream.STREAM_DAILY_TOTALS_LATE_CUTOFF_SQL, False),
    "stream_hourly_arrivals": (jobs.stream_hourly_arrivals, feed_stream.STREAM_HOURLY_ARRIVALS_SQL, False),
    "stream_overdue_files": (jobs.stream_overdue_files, feed_stream.STREAM_OVERDUE_FILES_SQL, False),
}
