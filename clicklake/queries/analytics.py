"""Funnel, performance and time-of-day queries over refined (silver) events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import analytics as ops
from clicklake.queries import source
from clicklake.queries.sql import half_up, money


def _refined(spark: SparkSession, root: str) -> DataFrame:
    return source(spark, root, "refined_events")


def funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per event type: rows, distinct users and distinct sessions."""
    return ops.funnel_counts(_refined(spark, root))


FUNNEL_COUNTS_SQL = """
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions
FROM refined_events GROUP BY event_type
"""


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts plus each stage's events as a percentage of views."""
    return ops.funnel(_refined(spark, root))


def conversion_sql(counts: str) -> str:
    """The conversion funnel over a query of funnel counts."""
    return f"""
SELECT c.event_type, c.events, c.users, c.sessions,
       CASE WHEN c.event_type = 'view' THEN 100.0
            WHEN c.event_type IN ('cart', 'purchase') THEN {half_up('c.events', 'v.views')}
       END::DOUBLE AS conversion_rate_pct
FROM ({counts}) AS c,
     (SELECT max(events) FILTER (WHERE event_type = 'view') AS views FROM ({counts}) AS x) AS v
"""


CONVERSION_FUNNEL_SQL = conversion_sql(FUNNEL_COUNTS_SQL)


def funnel_step_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percentages view to cart, view to purchase and cart to purchase."""
    return ops.step_rates(_refined(spark, root))


STEP_RATES_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE event_type = 'view') AS v,
         count(*) FILTER (WHERE event_type = 'cart') AS c,
         count(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM refined_events
), pairs AS (
  SELECT 'view' AS from_stage, 'cart' AS to_stage, v AS den, c AS num FROM c
  UNION ALL SELECT 'view', 'purchase', v, p FROM c
  UNION ALL SELECT 'cart', 'purchase', c, p FROM c
)
SELECT from_stage, to_stage, {half_up('num', 'den')} AS rate_pct FROM pairs WHERE den > 0
"""


def revenue_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue and count per brand."""
    return ops.revenue_by(_refined(spark, root), "brand")


BRAND_REVENUE_SQL = f"""
SELECT brand::VARCHAR AS value, {money('price')} AS revenue, count(*) AS purchases
FROM refined_events WHERE event_type = 'purchase' GROUP BY brand
"""


def views_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """View count per brand."""
    return ops.views_by(_refined(spark, root), "brand")


BRAND_VIEWS_SQL = """
SELECT brand::VARCHAR AS value, count(*) AS views
FROM refined_events WHERE event_type = 'view' GROUP BY brand
"""


def dimension_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, purchases and views for every purchased product."""
    return ops.dimension_performance(_refined(spark, root), "product_id", "product")


def performance_sql(label: str, col: str) -> str:
    """Purchased values of one dimension joined to their view counts (NULL key never matches)."""
    return f"""
SELECT '{label}' AS dimension, r.value, r.revenue, r.purchases, v.views
FROM (SELECT {col}::VARCHAR AS value, {money('price')} AS revenue, count(*) AS purchases
      FROM refined_events WHERE event_type = 'purchase' GROUP BY {col}) AS r
LEFT JOIN (SELECT {col}::VARCHAR AS value, count(*) AS views
           FROM refined_events WHERE event_type = 'view' GROUP BY {col}) AS v
  ON r.value = v.value
"""


PRODUCT_PERFORMANCE_SQL = performance_sql("product", "product_id")


def stack_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Product, brand and category performance stacked into one table."""
    return ops.performance(_refined(spark, root))


STACKED_PERFORMANCE_SQL = "\nUNION ALL\n".join([
    performance_sql("product", "product_id"),
    performance_sql("brand", "brand"),
    performance_sql("category", "category_code"),
])


def top_k_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The five brands with the highest purchase revenue."""
    return ops.top_by_revenue(ops.performance(_refined(spark, root), {"brand": "brand"}), "brand", 5)


TOP_BRANDS_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, value ASC)::INTEGER AS rank, value, revenue,
       purchases, views
FROM ({performance_sql('brand', 'brand')}) AS b
ORDER BY revenue DESC, value ASC
LIMIT 5
"""


def temporal_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC weekday, hour and event type."""
    return ops.temporal_activity(_refined(spark, root))


ACTIVITY_BY_TIME_SQL = """
SELECT strftime(event_time AT TIME ZONE 'UTC', '%a') AS dow,
       hour(event_time AT TIME ZONE 'UTC')::INTEGER AS hour, event_type, count(*) AS events
FROM refined_events GROUP BY ALL ORDER BY dow, hour, event_type
"""


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """The five busiest UTC hours of the day."""
    return ops.peak_hours(_refined(spark, root), 5)


PEAK_HOURS_SQL = """
SELECT row_number() OVER (ORDER BY events DESC, hour)::INTEGER AS rank, hour, events
FROM (SELECT hour(event_time AT TIME ZONE 'UTC')::INTEGER AS hour, count(*) AS events
      FROM refined_events GROUP BY 1) AS h
ORDER BY events DESC, hour
LIMIT 5
"""


def session_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How many refined sessions reach a view, a cart and a purchase, and their shares."""
    return ops.session_stages(_refined(spark, root))


SESSION_STAGES_SQL = f"""
WITH flags AS (
  SELECT session_id,
         max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM refined_events GROUP BY session_id
), t AS (SELECT count(*) AS total, sum(v) AS v, sum(c) AS c, sum(p) AS p FROM flags),
s AS (
  SELECT 'view' AS stage, 0 AS position, v AS sessions, total FROM t
  UNION ALL SELECT 'cart', 1, c, total FROM t
  UNION ALL SELECT 'purchase', 2, p, total FROM t
)
SELECT stage, position::INTEGER AS position, coalesce(sessions, 0)::BIGINT AS sessions,
       {half_up('coalesce(sessions, 0)', 'total')} AS share_pct
FROM s
"""


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Refined events, distinct users and distinct sessions per UTC day and event type."""
    return ops.daily_activity(_refined(spark, root))


DAILY_ACTIVITY_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM refined_events GROUP BY ALL
"""
