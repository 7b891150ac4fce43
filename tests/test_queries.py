"""Compare each query with its SQL equivalent, if any, on sample, edge-case and empty tables."""

import pytest

from skygauge.models import imputation, imputation_sql, outlook, outlook_sql
from skygauge.plans import (
    archive,
    archive_sql,
    catalog,
    catalog_sql,
    dashboard,
    diagnosis,
    diagnosis_sql,
    fetching,
    fetching_sql,
    lag,
    lag_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    responses,
    responses_sql,
    search,
    search_sql,
    trends,
    trends_sql,
    user_searches,
    user_searches_sql,
    warehouse,
    warehouse_sql,
)
from skygauge.streaming import (
    catch_up,
    frost,
    ingest,
    ingest_sql,
    live_sql,
    load_log,
    monitors,
    relay,
    relay_sql,
    sessions,
    upsert,
    windows,
)
from tests.comparing import assert_matches_sql

EQUIVALENT_SQL = {
    search.scan_all_documents: search_sql.ALL_DOCUMENTS_SQL,
    search.preview_documents: search_sql.FIRST_DOCUMENTS_SQL,
    search.count_documents: search_sql.DOCUMENT_COUNT_SQL,
    search.temperature_range_search: search_sql.WARM_DOCUMENTS_SQL,
    search.rainy_readings_search: search_sql.RAINY_DOCUMENTS_SQL,
    search.last_30_days_search: search_sql.RECENT_DOCUMENTS_SQL,
    search.average_temperature: search_sql.AVERAGE_TEMPERATURE_SQL,
    search.humidity_extremes: search_sql.HUMIDITY_EXTREMES_SQL,
    search.temperature_histogram: search_sql.TEMPERATURE_HISTOGRAM_SQL,
    search.daily_temperature_trend: search_sql.DAILY_TREND_SQL,
    search.top_weather_codes: search_sql.TOP_CODES_SQL,
    search.temperature_by_weather_code: search_sql.TEMPERATURE_BY_CODE_SQL,
    search.top_rain_readings: search_sql.TOP_RAIN_READINGS_SQL,
    dashboard.search_dashboard_refresh: search_sql.DASHBOARD_SQL,
    responses.publish_hourly_messages: responses_sql.PUBLISHED_MESSAGES_SQL,
    responses.responses_to_daily_trend: responses_sql.PUBLISHED_TREND_SQL,
    responses.backfill_from_responses: responses_sql.BACKFILLED_READINGS_SQL,
    fetching.audit_api_responses: fetching_sql.RESPONSE_AUDIT_SQL,
    fetching.missing_request_days: fetching_sql.MISSING_DAYS_SQL,
    fetching.pending_requests: fetching_sql.PENDING_REQUESTS_SQL,
    fetching.refetch_revisions: fetching_sql.REVISIONS_SQL,
    archive.read_csv_archive: archive_sql.ARCHIVE_RECORDS_SQL,
    archive.archive_coverage: archive_sql.ARCHIVE_COVERAGE_SQL,
    archive.restore_from_csv_archive: archive_sql.RESTORED_READINGS_SQL,
    catalog.list_stores: catalog_sql.STORE_LISTING_SQL,
    diagnosis.validate_messages: diagnosis_sql.MESSAGE_VERDICTS_SQL,
    diagnosis.sender_error_report: diagnosis_sql.SENDER_ERRORS_SQL,
    diagnosis.infer_payload_fields: diagnosis_sql.PAYLOAD_FIELDS_SQL,
    diagnosis.replay_dead_letters: diagnosis_sql.RECOVERED_DOCUMENTS_SQL,
    maintenance.compact_index_duplicates: maintenance_sql.COMPACTED_INDEX_SQL,
    maintenance.reconcile_index_and_table: maintenance_sql.STORE_DIFFERENCES_SQL,
    warehouse.extract_relational_table: warehouse_sql.ALL_ROWS_SQL,
    warehouse.warehouse_star_load: warehouse_sql.STAR_READINGS_SQL,
    reports.region_month_rollup: reports_sql.REGION_ROLLUP_SQL,
    reports.top_rain_days: reports_sql.TOP_RAIN_DAYS_SQL,
    reports.daily_temperature_extremes: reports_sql.DAILY_EXTREMES_SQL,
    reports.recent_rain_by_region: reports_sql.RECENT_RAIN_SQL,
    reports.monthly_top_conditions: reports_sql.MONTHLY_CONDITIONS_SQL,
    reports.station_temperature_histograms: reports_sql.STATION_HISTOGRAMS_SQL,
    reports.wind_rose: reports_sql.WIND_ROSE_SQL,
    trends.hourly_series_fill: trends_sql.HOURLY_SERIES_SQL,
    trends.rolling_24h_trend: trends_sql.ROLLING_TREND_SQL,
    trends.rain_spells: trends_sql.RAIN_SPELLS_SQL,
    quality.measure_profile: quality_sql.MEASURE_PROFILE_SQL,
    quality.measure_correlations: quality_sql.CORRELATIONS_SQL,
    quality.temperature_anomalies: quality_sql.ANOMALIES_SQL,
    quality.sensor_fault_flags: quality_sql.SENSOR_FAULTS_SQL,
    quality.station_coverage: quality_sql.STATION_COVERAGE_SQL,
    outlook.weather_code_outlook: outlook_sql.CODE_OUTLOOK_SQL,
    imputation.soil_temperature_fit: imputation_sql.SOIL_FIT_SQL,
    ingest.archive_topic_to_csv: ingest_sql.ARCHIVED_RECORDS_SQL,
    ingest.index_topic_documents: ingest_sql.INDEXED_DOCUMENTS_SQL,
    ingest.load_topic_into_table: ingest_sql.LOADED_ROWS_SQL,
    ingest.fan_out_to_all_sinks: ingest_sql.SINK_SUMMARY_SQL,
    ingest.delivery_report: ingest_sql.DELIVERY_TOTALS_SQL,
    upsert.upsert_latest_readings: ingest_sql.UPSERTED_READINGS_SQL,
    relay.paced_topic_replay: relay_sql.REPLAYED_MESSAGES_SQL,
    relay.stream_drop_resends: relay_sql.DISTINCT_MESSAGES_SQL,
    relay.print_stream_to_console: relay_sql.PARTITION_TRAFFIC_SQL,
    monitors.stream_daily_temperature: live_sql.DAILY_TEMPERATURE_SQL,
    monitors.stream_top_weather_codes: live_sql.CODE_RANKING_SQL,
    monitors.stream_current_conditions: live_sql.CURRENT_CONDITIONS_SQL,
    monitors.stream_error_rates: live_sql.ERROR_RATES_SQL,
    monitors.stream_arrival_delays: live_sql.ARRIVAL_DELAYS_SQL,
    windows.stream_sliding_rain: live_sql.SLIDING_RAIN_SQL,
    windows.stream_region_hourly: live_sql.REGION_HOURLY_SQL,
    sessions.stream_station_sessions: live_sql.STATION_SESSIONS_SQL,
    frost.stream_frost_alerts: live_sql.FROST_ALERTS_SQL,
    user_searches.run_user_searches: user_searches_sql.SEARCH_PANELS_SQL,
    responses.publish_with_receipts: responses_sql.RECEIPTS_SQL,
    maintenance.heal_index_and_table: maintenance_sql.HEALED_READINGS_SQL,
    warehouse.topic_to_warehouse_report: warehouse_sql.DAILY_REPORT_SQL,
    lag.sink_lag: lag_sql.SINK_LAGS_SQL,
    catch_up.catch_up_sinks: ingest_sql.CAUGHT_UP_MESSAGES_SQL,
    load_log.log_every_message: ingest_sql.LOAD_LOG_SQL,
}

# Columns with implementation-defined values. Each job's own tests check their invariants.
NONDETERMINISTIC_COLUMNS = {
    archive.restore_from_csv_archive: ["id"],
    ingest.load_topic_into_table: ["id"],
    relay.paced_topic_replay: ["batch_no"],
    relay.stream_drop_resends: ["message_id"],
    responses.publish_with_receipts: [
        "topic_partition",
        "topic_offset",
        "partition_messages",
    ],
    maintenance.heal_index_and_table: ["new_id"],
    load_log.log_every_message: ["reason"],
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    if query in NONDETERMINISTIC_COLUMNS:
        result = result.drop(*NONDETERMINISTIC_COLUMNS[query])
    assert_matches_sql(result, EQUIVALENT_SQL[query], data_dir)
