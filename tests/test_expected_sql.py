"""Every job with an expected-rows query returns the rows of that query, on the tables with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from oracle import compare

from cabflow.jobs import deliveries, layers, maintenance, questions, streams

CASES = {
    "row_count": (deliveries.row_count, deliveries.ROW_COUNT_SQL),
    "cleaning_audit": (layers.cleaning_audit, layers.CLEANING_AUDIT_SQL),
    "bronze_partition_counts": (layers.bronze_partition_counts, layers.BRONZE_PARTITION_COUNTS_SQL),
    "silver_partition_counts": (layers.silver_partition_counts, layers.SILVER_PARTITION_COUNTS_SQL),
    "monthly_mean_total": (questions.monthly_mean_total, questions.MONTHLY_MEAN_TOTAL_SQL),
    "hourly_mean_passengers": (questions.hourly_mean_passengers, questions.HOURLY_MEAN_PASSENGERS_SQL),
    "monthly_mean_total_sql": (layers.monthly_mean_total_sql, layers.MONTHLY_MEAN_TOTAL_SQL_SQL),
    "hourly_mean_passengers_sql": (layers.hourly_mean_passengers_sql, layers.HOURLY_MEAN_PASSENGERS_SQL_SQL),
    "order_by_keys": (layers.order_by_keys, layers.SILVER_ROWS_SQL),
    "scan_period_files": (deliveries.scan_period_files, deliveries.SCAN_PERIOD_FILES_SQL),
    "overwrite_external": (layers.overwrite_external, layers.SILVER_ROWS_SQL),
    "publish_aggregate": (layers.publish_aggregate, questions.MONTHLY_MEAN_TOTAL_SQL),
    "sql_over_view": (layers.sql_over_view, layers.SILVER_ROWS_SQL),
    "landing_schema_drift": (deliveries.landing_schema_drift, deliveries.LANDING_SCHEMA_DRIFT_SQL),
    "check_required_columns": (deliveries.check_required_columns, deliveries.CHECK_REQUIRED_COLUMNS_SQL),
    "build_silver": (layers.build_silver, layers.SILVER_ROWS_SQL),
    "build_gold": (layers.build_gold, layers.BUILD_GOLD_SQL),
    "replay_from_landing": (maintenance.replay_from_landing, maintenance.REPLAY_FROM_LANDING_SQL),
    "land_missing_files": (maintenance.land_missing_files, maintenance.LAND_MISSING_FILES_SQL),
    "reprocess_month": (maintenance.reprocess_month, maintenance.SILVER_ROWS_SQL),
    "upsert_trip_updates": (maintenance.upsert_trip_updates, maintenance.UPSERT_TRIP_UPDATES_SQL),
    "build_silver_own_period": (layers.build_silver_own_period, layers.BUILD_SILVER_OWN_PERIOD_SQL),
    "rename_drifted_columns": (deliveries.rename_drifted_columns, deliveries.RENAME_DRIFTED_COLUMNS_SQL),
    "normalize_types": (deliveries.normalize_types, deliveries.NORMALIZE_TYPES_SQL),
    "tag_source_file": (deliveries.tag_source_file, deliveries.TAG_SOURCE_FILE_SQL),
    "tag_period": (deliveries.tag_period, deliveries.TAG_PERIOD_SQL),
    "union_drifted": (deliveries.union_drifted, deliveries.UNION_DRIFTED_SQL),
    "select_required": (deliveries.select_required, deliveries.SELECT_REQUIRED_SQL),
    "cast_serving_types": (deliveries.cast_serving_types, deliveries.CAST_SERVING_TYPES_SQL),
    "derive_calendar": (deliveries.derive_calendar, deliveries.DERIVE_CALENDAR_SQL),
    "require_passengers": (deliveries.require_passengers, deliveries.REQUIRE_PASSENGERS_SQL),
    "require_nonnegative_amount": (deliveries.require_nonnegative_amount, deliveries.REQUIRE_NONNEGATIVE_AMOUNT_SQL),
    "require_chronology": (deliveries.require_chronology, deliveries.REQUIRE_CHRONOLOGY_SQL),
    "restrict_period_range": (deliveries.restrict_period_range, deliveries.RESTRICT_PERIOD_RANGE_SQL),
    "select_period": (layers.select_period, layers.SELECT_PERIOD_SQL),
    "dedupe_rows": (deliveries.dedupe_rows, deliveries.DEDUPE_ROWS_SQL),
    "clean_trips": (deliveries.clean_trips, deliveries.CLEAN_TRIPS_SQL),
    "reject_reasons": (layers.reject_reasons, layers.REJECT_REASONS_SQL),
    "rule_failure_counts": (deliveries.rule_failure_counts, deliveries.RULE_FAILURE_COUNTS_SQL),
    "stream_bronze_to_silver": (streams.stream_bronze_to_silver, streams.STREAMED_SILVER_ROWS_SQL),
    "stream_monthly_mean_total": (streams.stream_monthly_mean_total, streams.STREAMED_MONTHLY_MEAN_TOTAL_SQL),
    "stream_hourly_mean_passengers": (
        streams.stream_hourly_mean_passengers,
        streams.STREAMED_HOURLY_MEAN_PASSENGERS_SQL,
    ),
    "hourly_mean_passengers_by_month": (
        questions.hourly_mean_passengers_by_month,
        questions.HOURLY_MEAN_PASSENGERS_BY_MONTH_SQL,
    ),
    "monthly_mean_total_own_period": (
        questions.monthly_mean_total_own_period,
        questions.MONTHLY_MEAN_TOTAL_OWN_PERIOD_SQL,
    ),
    "borough_flows": (questions.borough_flows, questions.BOROUGH_FLOWS_SQL),
    "backfill_periods": (maintenance.backfill_periods, maintenance.BACKFILL_PERIODS_SQL),
    "restate_gold": (maintenance.restate_gold, maintenance.RESTATE_GOLD_SQL),
    "trip_history": (maintenance.trip_history, maintenance.TRIP_HISTORY_SQL),
    "silver_changes": (maintenance.silver_changes, maintenance.SILVER_CHANGES_SQL),
    "profile_deliveries": (deliveries.profile_deliveries, deliveries.PROFILE_DELIVERIES_SQL),
    "stream_zone_bursts": (streams.stream_zone_bursts, streams.STREAM_ZONE_BURSTS_SQL),
    "build_green_silver": (layers.build_green_silver, layers.BUILD_GREEN_SILVER_SQL),
    "monthly_mean_total_all_fleets": (
        questions.monthly_mean_total_all_fleets,
        questions.MONTHLY_MEAN_TOTAL_ALL_FLEETS_SQL,
    ),
    "hourly_mean_passengers_all_fleets": (
        questions.hourly_mean_passengers_all_fleets,
        questions.HOURLY_MEAN_PASSENGERS_ALL_FLEETS_SQL,
    ),
    "rows_per_source_file": (layers.rows_per_source_file, layers.ROWS_PER_SOURCE_FILE_SQL),
    "cross_period_rows": (deliveries.cross_period_rows, deliveries.CROSS_PERIOD_ROWS_SQL),
    "duplicate_report": (deliveries.duplicate_report, deliveries.DUPLICATE_REPORT_SQL),
    "layer_reconciliation": (layers.layer_reconciliation, layers.LAYER_RECONCILIATION_SQL),
    "merge_into_silver": (maintenance.merge_into_silver, maintenance.SILVER_ROWS_SQL),
    "monthly_mean_total_by_vendor": (
        questions.monthly_mean_total_by_vendor,
        questions.MONTHLY_MEAN_TOTAL_BY_VENDOR_SQL,
    ),
    "trips_by_pickup_zone": (questions.trips_by_pickup_zone, questions.TRIPS_BY_PICKUP_ZONE_SQL),
    "hourly_mean_passengers_by_weekday": (
        questions.hourly_mean_passengers_by_weekday,
        questions.HOURLY_MEAN_PASSENGERS_BY_WEEKDAY_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, odd, name):
    job, sql = CASES[name]
    ok, message = compare(job(spark, odd), odd, sql)
    assert ok, message


@pytest.mark.parametrize("name", ["monthly_mean_total", "hourly_mean_passengers", "clean_trips", "upsert_trip_updates"])
def test_job_matches_expected_sql_at_small_scale(spark, sf001, name):
    job, sql = CASES[name]
    ok, message = compare(job(spark, sf001), sf001, sql)
    assert ok, message
