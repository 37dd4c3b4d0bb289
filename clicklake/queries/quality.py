"""Data-quality checks over refined (silver) events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import quality as ops
from clicklake.queries import source
from clicklake.queries.sql import is_nan


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in event_time, event_type, user_id and session_id."""
    return ops.not_null(source(spark, root, "refined_events"))


NOT_NULL_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'not_null:{c}' AS check, count(*) FILTER (WHERE {c} IS NULL) AS violations, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM refined_events"
    for c in ("event_time", "event_type", "user_id", "session_id")
)


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    """Prices of zero or below (NULL and NaN are not violations)."""
    return ops.positive(source(spark, root, "refined_events"))


POSITIVE_PRICE_CHECK_SQL = f"""
SELECT 'positive:price' AS check,
       count(*) FILTER (WHERE price <= 0 AND NOT {is_nan('price')}) AS violations,
       count(*) FILTER (WHERE price <= 0 AND NOT {is_nan('price')}) = 0 AS passed
FROM refined_events
"""


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Event types that are NULL or not exactly view, cart or purchase."""
    return ops.accepted(source(spark, root, "refined_events"))


ACCEPTED_TYPES_CHECK_SQL = """
SELECT 'accepted:event_type' AS check,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase'))
         AS violations,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase'))
         = 0 AS passed
FROM refined_events
"""


def check_funnel_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Whether purchases <= carts <= views in event counts."""
    return ops.monotonic_funnel(source(spark, root, "refined_events"))


MONOTONIC_FUNNEL_CHECK_SQL = """
SELECT 'funnel_monotonic' AS check, v AS violations, v = 0 AS passed
FROM (SELECT ((count(*) FILTER (WHERE event_type = 'cart') > count(*) FILTER (WHERE event_type = 'view'))::INT
            + (count(*) FILTER (WHERE event_type = 'purchase') > count(*) FILTER (WHERE event_type = 'cart'))::INT)::BIGINT AS v
      FROM refined_events) AS c
"""


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All seven checks from one pass over the refined events."""
    return ops.quality_report(source(spark, root, "refined_events"))


QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    NOT_NULL_CHECKS_SQL, POSITIVE_PRICE_CHECK_SQL, ACCEPTED_TYPES_CHECK_SQL,
    MONOTONIC_FUNNEL_CHECK_SQL,
])
