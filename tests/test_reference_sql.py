"""Each query over the source tables equals its DuckDB reference SQL, as a multiset of rows."""

from __future__ import annotations

import pytest

from clicklake.queries import analytics, cleaning, layers, quality, runs, sessions, streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "raw_to_funnel": (layers.raw_to_funnel, layers.RAW_FUNNEL_SQL),
    "gold_publish": (layers.gold_publish, layers.GOLD_TABLE_ROWS_SQL),
    "parse_event_time": (cleaning.parse_event_time, cleaning.PARSED_EVENT_TIME_SQL),
    "cast_columns": (cleaning.cast_columns, cleaning.CAST_COLUMNS_SQL),
    "drop_null_keys": (cleaning.drop_null_keys, cleaning.REQUIRED_EVENTS_SQL),
    "drop_null_values": (cleaning.drop_null_values, cleaning.PRICED_ROWS_SQL),
    "fill_unknown": (cleaning.fill_unknown, cleaning.FILLED_EVENTS_SQL),
    "add_technical_columns": (cleaning.add_technical_columns, cleaning.STAMPED_EVENTS_SQL),
    "filter_event_type": (cleaning.filter_event_type, cleaning.PURCHASE_EVENTS_SQL),
    "dedup_rows": (cleaning.dedup_rows, cleaning.DISTINCT_RAW_EVENTS_SQL),
    "distinct_values": (cleaning.distinct_values, cleaning.DISTINCT_EVENT_TYPES_SQL),
    "null_rate": (cleaning.null_rate, cleaning.PRICE_NULL_RATE_SQL),
    "column_null_profile": (cleaning.column_null_profile, cleaning.RAW_COLUMN_NULLS_SQL),
    "exact_median": (cleaning.exact_median, cleaning.LOWER_MEDIAN_PRICE_SQL),
    "row_count": (cleaning.row_count, cleaning.LAYER_ROWS_SQL),
    "csv_header_audit": (cleaning.csv_header_audit, cleaning.HEADER_AUDIT_SQL),
    "event_gaps": (sessions.event_gaps, sessions.USER_EVENT_GAPS_SQL),
    "sessionize": (sessions.sessionize, sessions.USER_SESSIONS_SQL),
    "session_spans": (sessions.session_spans, sessions.SESSION_SPANS_SQL),
    "funnel_counts": (analytics.funnel_counts, analytics.FUNNEL_COUNTS_SQL),
    "funnel_conversion": (analytics.funnel_conversion, analytics.CONVERSION_FUNNEL_SQL),
    "funnel_step_rates": (analytics.funnel_step_rates, analytics.STEP_RATES_SQL),
    "revenue_by_dimension": (analytics.revenue_by_dimension, analytics.BRAND_REVENUE_SQL),
    "views_by_dimension": (analytics.views_by_dimension, analytics.BRAND_VIEWS_SQL),
    "dimension_performance": (analytics.dimension_performance, analytics.PRODUCT_PERFORMANCE_SQL),
    "stack_dimensions": (analytics.stack_dimensions, analytics.STACKED_PERFORMANCE_SQL),
    "top_k_by_revenue": (analytics.top_k_by_revenue, analytics.TOP_BRANDS_SQL),
    "temporal_activity": (analytics.temporal_activity, analytics.ACTIVITY_BY_TIME_SQL),
    "peak_hours": (analytics.peak_hours, analytics.PEAK_HOURS_SQL),
    "session_conversion": (analytics.session_conversion, analytics.SESSION_STAGES_SQL),
    "daily_activity": (analytics.daily_activity, analytics.DAILY_ACTIVITY_SQL),
    "latest_per_key": (runs.latest_per_key, runs.LATEST_STEP_RUNS_SQL),
    "pivot_by_label": (runs.pivot_by_label, runs.STEP_DURATIONS_BY_LABEL_SQL),
    "relative_gain": (runs.relative_gain, runs.STEP_GAINS_SQL),
    "order_total_last": (runs.order_total_last, runs.STEP_POSITIONS_SQL),
    "check_not_null": (quality.check_not_null, quality.NOT_NULL_CHECKS_SQL),
    "check_positive": (quality.check_positive, quality.POSITIVE_PRICE_CHECK_SQL),
    "check_accepted_values": (quality.check_accepted_values, quality.ACCEPTED_TYPES_CHECK_SQL),
    "check_funnel_monotonic": (quality.check_funnel_monotonic, quality.MONOTONIC_FUNNEL_CHECK_SQL),
    "quality_report": (quality.quality_report, quality.QUALITY_REPORT_SQL),
    "event_stream": (streams.event_stream, streams.TYPED_MESSAGES_SQL),
    "sliding_sales": (streams.sliding_sales, streams.SLIDING_SALES_SQL),
    "tumbling_sales_stream": (streams.tumbling_sales_stream, streams.HOURLY_SALES_SQL),
}

SCALES = ("sf0.001", "odd")
_CONNECTIONS: dict[str, object] = {}


def _duck(scale: str):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck_for(scale)
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, scale, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, data_dir(scale)), _duck(scale), sql)


@pytest.mark.parametrize("scale", SCALES)
def test_silver_equals_reference_sql_apart_from_run_time(spark, scale):
    silver = layers.silver_refine(spark, data_dir(scale)).drop("ingestion_ts")
    assert_same_rows(silver, _duck(scale), layers.SILVER_EVENTS_SQL)
