"""Typing, cleaning and profiling queries over the raw and refined event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import cleaning as ops
from clicklake.operators.stats import median_of
from clicklake.queries import source
from clicklake.queries.sql import (
    EVENT_COLUMNS,
    PRICED_SHOP_EVENTS,
    REQUIRED_SHOP_EVENTS,
    double_only,
    is_nan,
    long_only,
    time_only,
)
from clicklake.schemas import RAW_COLUMNS

INGESTED_AT = "2024-11-02 00:00:00"


def required_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw shop events typed by the silver rules, without rows missing a required field."""
    return ops.require(ops.type_events(source(spark, root, "shop_events")))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Raw shop events with event_time parsed as a UTC timestamp; other text unchanged."""
    return ops.parse_time(source(spark, root, "shop_events"))


PARSED_EVENT_TIME_SQL = f"""
SELECT {time_only('event_time')} AS event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session
FROM shop_events
"""


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw shop events with ids as bigint and price as double; unclean numbers are NULL."""
    return ops.cast_columns(source(spark, root, "shop_events"))


CAST_COLUMNS_SQL = f"""
SELECT event_time, event_type, {long_only('product_id')} AS product_id,
       {long_only('category_id')} AS category_id, category_code, brand,
       {double_only('price')} AS price, {long_only('user_id')} AS user_id, user_session
FROM shop_events
"""


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Typed shop events that carry event time, type, user and source session."""
    return required_events(spark, root)


REQUIRED_EVENTS_SQL = REQUIRED_SHOP_EVENTS


def drop_null_values(spark: SparkSession, root: str) -> DataFrame:
    """Required shop events that have a price."""
    return ops.drop_missing(required_events(spark, root))


PRICED_ROWS_SQL = f"SELECT * FROM ({REQUIRED_SHOP_EVENTS}) AS r WHERE price IS NOT NULL"


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Required shop events with missing prices filled by the approximate median price."""
    return ops.impute_median(required_events(spark, root))


def adaptive_null_policy(spark: SparkSession, root: str) -> DataFrame:
    """Required shop events after the missing-price policy chosen from their NULL share."""
    return ops.resolve_nulls(required_events(spark, root))


# Exact where the policy keeps or drops; with filling, only the chosen median may differ.
PRICE_POLICY_ROWS_SQL = PRICED_SHOP_EVENTS


def fill_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Required shop events with missing brand and category code set to ``unknown``."""
    return ops.fill_text(required_events(spark, root))


FILLED_EVENTS_SQL = f"""
SELECT event_time, event_type, product_id, category_id,
       coalesce(category_code, 'unknown') AS category_code, coalesce(brand, 'unknown') AS brand,
       price, user_id, user_session
FROM ({REQUIRED_SHOP_EVENTS}) AS r
"""


def add_technical_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required shop events with their UTC day and a fixed ingestion time."""
    return ops.stamp(required_events(spark, root), ingested_at=INGESTED_AT)


STAMPED_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS}, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       TIMESTAMPTZ '{INGESTED_AT}+00' AS ingestion_ts
FROM ({REQUIRED_SHOP_EVENTS}) AS r
"""


def filter_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Refined events of type ``purchase`` (exact match)."""
    return ops.of_type(source(spark, root, "refined_events"), "purchase")


PURCHASE_EVENTS_SQL = "SELECT * FROM refined_events WHERE event_type = 'purchase'"


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw shop events with rows repeating another row in every column removed."""
    return ops.deduplicate(source(spark, root, "shop_events").select(*RAW_COLUMNS))


DISTINCT_RAW_EVENTS_SQL = f"SELECT DISTINCT {EVENT_COLUMNS} FROM shop_events"


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """The distinct event types of the refined events."""
    return ops.distinct_values(source(spark, root, "refined_events"), "event_type")


DISTINCT_EVENT_TYPES_SQL = "SELECT DISTINCT event_type FROM refined_events"


def null_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing prices among the required shop events."""
    return ops.null_profile(required_events(spark, root), "price")


PRICE_NULL_RATE_SQL = f"""
SELECT 'price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS nulls,
       coalesce(count(*) FILTER (WHERE price IS NULL) * 1.0 / nullif(count(*), 0), 0.0)::DOUBLE
         AS null_share
FROM ({REQUIRED_SHOP_EVENTS}) AS r
"""


def null_policy_decision(spark: SparkSession, root: str) -> DataFrame:
    """The missing-price policy the silver job applies, with its share and fill value."""
    return ops.price_policy(required_events(spark, root))


# Exact unless the policy is to fill, where the fill value may be any price in the rank band.
PRICE_POLICY_DECISION_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS nulls,
       coalesce(count(*) FILTER (WHERE price IS NULL) * 1.0 / nullif(count(*), 0), 0.0)::DOUBLE
         AS null_share,
       CASE WHEN count(*) FILTER (WHERE price IS NULL) = 0 THEN 'keep'
            WHEN count(*) FILTER (WHERE price IS NULL) * 1.0 / count(*) < 0.05 THEN 'drop'
            ELSE 'impute' END AS policy,
       CASE WHEN count(*) FILTER (WHERE price IS NULL) * 1.0 / nullif(count(*), 0) >= 0.05
            THEN quantile_disc(price, 0.5) END AS fill_value
FROM ({REQUIRED_SHOP_EVENTS}) AS r
"""


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing or blank values of every raw shop-event column."""
    return ops.column_null_profile(source(spark, root, "shop_events").select(*RAW_COLUMNS))


RAW_COLUMN_NULLS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS nulls,
       coalesce(count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') * 1.0
                / nullif(count(*), 0), 0.0)::DOUBLE AS null_share
FROM shop_events"""
    for c in RAW_COLUMNS
)


def approx_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median refined price (within 1% rank error) and the number of prices."""
    return median_of(source(spark, root, "refined_events"), "price", rel_error=0.01)


def exact_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median refined price and the number of prices."""
    return median_of(source(spark, root, "refined_events"), "price", rel_error=0.0)


LOWER_MEDIAN_PRICE_SQL = f"""
SELECT quantile_disc(price, 0.5) FILTER (WHERE NOT {is_nan('price')}) AS median,
       count(price) FILTER (WHERE NOT {is_nan('price')}) AS values
FROM refined_events
"""


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the bronze-layer (raw) and silver-layer (refined) event tables."""
    return ops.row_counts({
        "shop_events": source(spark, root, "shop_events"),
        "refined_events": source(spark, root, "refined_events"),
    })


LAYER_ROWS_SQL = """
SELECT 'shop_events' AS table_name, count(*) AS rows FROM shop_events
UNION ALL
SELECT 'refined_events', count(*) FROM refined_events
"""


def csv_header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each landing file's header checked against the nine standard names, in order."""
    from clicklake.sources.audit import audit_headers

    return audit_headers(source(spark, root, "landing_lines"))


HEADER_AUDIT_SQL = """
SELECT file_name,
       max(line) FILTER (WHERE line_no = 1) AS header,
       coalesce(max(regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '')
                    = 'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session')
                FILTER (WHERE line_no = 1), false) AS matches,
       count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_lines
FROM landing_lines
GROUP BY file_name
"""
