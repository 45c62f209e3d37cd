"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from tests import oracle
from tests.conftest import sf_dir
from webmart import jobs
from webmart.operators import approx, attribution, checks, commerce, experiments, graph, models, people, prepare, quality, repair, reports
from webmart.plans import erasure, pipeline
from webmart.sources import storage_sql
from webmart.streaming import streams

PAIRS = {
    "stg_events": (jobs.stg_events, models.STG_EVENTS_QUERY_SQL),
    "dim_traffic_source": (jobs.dim_traffic_source, models.DIM_TRAFFIC_SOURCE_QUERY_SQL),
    "fct_events": (jobs.fct_events, models.FCT_EVENTS_QUERY_SQL),
    "fct_sessions": (jobs.fct_sessions, models.FCT_SESSIONS_QUERY_SQL),
    "channel_report": (jobs.channel_report, reports.CHANNEL_REPORT_SQL),
    "channel_report_without_bots": (jobs.channel_report_without_bots, reports.CHANNEL_REPORT_WITHOUT_BOTS_SQL),
    "daily_channel_report": (jobs.daily_channel_report, reports.DAILY_CHANNEL_REPORT_SQL),
    "campaign_report": (jobs.campaign_report, reports.CAMPAIGN_REPORT_SQL),
    "channel_conversion_rates": (jobs.channel_conversion_rates, reports.CHANNEL_CONVERSION_RATES_SQL),
    "acquisition_channel_value": (jobs.acquisition_channel_value, reports.ACQUISITION_CHANNEL_VALUE_SQL),
    "session_start_heatmap": (jobs.session_start_heatmap, reports.SESSION_START_HEATMAP_SQL),
    "landing_page_report": (jobs.landing_page_report, reports.LANDING_PAGE_REPORT_SQL),
    "purchase_funnel": (jobs.purchase_funnel, reports.PURCHASE_FUNNEL_SQL),
    "device_country_report": (jobs.device_country_report, reports.DEVICE_COUNTRY_REPORT_SQL),
    "daily_active_users": (jobs.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    "retention_cohorts": (jobs.retention_cohorts, reports.RETENTION_COHORTS_SQL),
    "session_length_distribution": (jobs.session_length_distribution, reports.SESSION_LENGTH_DISTRIBUTION_SQL),
    "revenue_by_hour": (jobs.revenue_by_hour, reports.REVENUE_BY_HOUR_SQL),
    "top_pages_by_channel": (jobs.top_pages_by_channel, reports.TOP_PAGES_BY_CHANNEL_SQL),
    "top_users_by_events": (jobs.top_users_by_events, reports.TOP_USERS_BY_EVENTS_SQL),
    "new_vs_returning_sessions": (jobs.new_vs_returning_sessions, reports.NEW_VS_RETURNING_SESSIONS_SQL),
    "attribution_disagreement": (jobs.attribution_disagreement, reports.ATTRIBUTION_DISAGREEMENT_SQL),
    "dim_users": (jobs.dim_users, models.DIM_USERS_SQL),
    "also_viewed_products": (jobs.also_viewed_products, commerce.ALSO_VIEWED_PRODUCTS_SQL),
    "ad_return_by_campaign": (jobs.ad_return_by_campaign, commerce.AD_RETURN_BY_CAMPAIGN_SQL),
    "stitch_users": (jobs.stitch_users, people.STITCH_USERS_SQL),
    "experiment_results": (jobs.experiment_results, experiments.EXPERIMENT_RESULTS_SQL),
    "repair_session_ids": (jobs.repair_session_ids, repair.REPAIR_SESSION_IDS_SQL),
    "erase_users": (jobs.erase_users, erasure.ERASE_USERS_SQL),
    "stream_abandoned_carts": (jobs.stream_abandoned_carts, streams.STREAM_ABANDONED_CARTS_SQL),
    "run_checks": (jobs.run_checks, checks.RUN_CHECKS_SQL),
    "check_not_null": (jobs.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, checks.CHECK_UNIQUE_SQL),
    "check_accepted_values": (jobs.check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (jobs.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    "table_fingerprint": (jobs.table_fingerprint, checks.TABLE_FINGERPRINT_SQL),
    "quarantine_bad_events": (jobs.quarantine_bad_events, quality.QUARANTINE_BAD_EVENTS_SQL),
    "payload_quality_report": (jobs.payload_quality_report, quality.PAYLOAD_QUALITY_REPORT_SQL),
    "repeated_rows": (jobs.repeated_rows, quality.REPEATED_ROWS_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "cross_date_sessions": (jobs.cross_date_sessions, quality.CROSS_DATE_SESSIONS_SQL),
    "session_gap_audit": (jobs.session_gap_audit, quality.SESSION_GAP_AUDIT_SQL),
    "redelivery_diff": (jobs.redelivery_diff, quality.REDELIVERY_DIFF_SQL),
    "apply_redeliveries": (jobs.apply_redeliveries, quality.APPLY_REDELIVERIES_SQL),
    "extract_event_params": (jobs.extract_event_params, prepare.EXTRACT_EVENT_PARAMS_SQL),
    "normalize_traffic_source": (jobs.normalize_traffic_source, prepare.NORMALIZE_TRAFFIC_SOURCE_SQL),
    "to_event_timestamp": (jobs.to_event_timestamp, prepare.TO_EVENT_TIMESTAMP_SQL),
    "page_fields": (jobs.page_fields, prepare.PAGE_FIELDS_SQL),
    "assign_traffic_source": (jobs.assign_traffic_source, prepare.ASSIGN_TRAFFIC_SOURCE_SQL),
    "flag_engaged_sessions": (jobs.flag_engaged_sessions, prepare.FLAG_ENGAGED_SESSIONS_SQL),
    "partition_row_counts": (jobs.partition_row_counts, prepare.PARTITION_ROW_COUNTS_SQL),
    "land_event_days": (jobs.land_event_days, storage_sql.LANDED_EVENTS_SQL),
    "scan_landing": (jobs.scan_landing, storage_sql.LANDED_EVENTS_SQL),
    "scan_landing_day": (jobs.scan_landing_day, storage_sql.LANDED_DAY_SQL),
    "create_raw_table": (jobs.create_raw_table, storage_sql.EMPTY_RAW_TABLE_SQL),
    "load_raw_day": (jobs.load_raw_day, pipeline.LOAD_RAW_DAY_SQL),
    "backfill_raw_days": (jobs.backfill_raw_days, pipeline.BACKFILL_RAW_DAYS_SQL),
    "export_events_csv": (jobs.export_events_csv, storage_sql.LANDED_EVENTS_SQL),
    "build_marts": (jobs.build_marts, pipeline.BUILD_MARTS_SQL),
    "run_daily": (jobs.run_daily, pipeline.RUN_DAILY_SQL),
    "incremental_session_rebuild": (jobs.incremental_session_rebuild, pipeline.INCREMENTAL_SESSION_REBUILD_SQL),
    "last_touch_attribution": (jobs.last_touch_attribution, attribution.LAST_TOUCH_ATTRIBUTION_SQL),
    "linear_attribution": (jobs.linear_attribution, attribution.LINEAR_ATTRIBUTION_SQL),
    "user_journeys": (jobs.user_journeys, attribution.USER_JOURNEYS_SQL),
    "page_transitions": (jobs.page_transitions, graph.PAGE_TRANSITIONS_SQL),
    "volume_anomalies": (jobs.volume_anomalies, approx.VOLUME_ANOMALIES_SQL),
    "stream_land_events": (jobs.stream_land_events, streams.STREAM_LAND_EVENTS_SQL),
    "stream_dedup_events": (jobs.stream_dedup_events, streams.STREAM_DEDUP_EVENTS_SQL),
    "stream_channel_counts": (jobs.stream_channel_counts, streams.STREAM_CHANNEL_COUNTS_SQL),
    "stream_session_rollup": (jobs.stream_session_rollup, streams.STREAM_SESSION_ROLLUP_SQL),
    "stream_hourly_revenue": (jobs.stream_hourly_revenue, streams.STREAM_HOURLY_REVENUE_SQL),
    "stream_check_alerts": (jobs.stream_check_alerts, streams.STREAM_CHECK_ALERTS_SQL),
    "stream_burst_users": (jobs.stream_burst_users, streams.STREAM_BURST_USERS_SQL),
}

# The smallest scale, and a copy with nulls, repeated rows and repeated keys.
DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    path = sf_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not available")
    return path, oracle.duck(path)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    job, sql = PAIRS[name]
    oracle.assert_same(job(spark, path), con, sql, places=2)


def test_channel_report_is_ordered_by_revenue(spark, tiny_dir):
    rows = jobs.channel_report(spark, tiny_dir).collect()
    keys = [(-r["revenue"], r["channel_group"]) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) > 0
