"""Queries on what shoppers do over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import shoppers as ops
from clicklake.queries import source
from clicklake.queries.sql import half_up


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products that users put in the cart and have not bought since, for reminders and lost-sales figures."""
    return ops.abandoned_carts(source(spark, root, "refined_events"))


OPEN_CARTS_SQL = """
WITH cart AS (
  SELECT user_id, product_id, event_time, max(price) AS price,
         row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC) AS n
  FROM refined_events WHERE event_type = 'cart' AND product_id IS NOT NULL
  GROUP BY user_id, product_id, event_time)
SELECT user_id, product_id, event_time AS carted_at, price FROM cart c
WHERE n = 1 AND NOT EXISTS (
  SELECT 1 FROM refined_events p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
    AND p.product_id = c.product_id AND p.event_time >= c.event_time)
"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users come back in the weeks after their first visit, by week of first visit."""
    return ops.cohort_retention(source(spark, root, "refined_events"))


WEEKLY_RETENTION_SQL = f"""
WITH seen AS (SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS monday FROM refined_events),
first AS (SELECT user_id, min(monday) AS cohort_week FROM seen GROUP BY user_id),
size AS (SELECT cohort_week, count(*) AS n FROM first GROUP BY cohort_week),
users AS (SELECT cohort_week, date_diff('day', cohort_week, monday) // 7 AS week, count(*) AS users
          FROM seen JOIN first USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, week, users, {half_up('users', 'n')} AS retention_pct
FROM users JOIN size USING (cohort_week)
"""


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the five others most often viewed in the same session."""
    return ops.related_products(source(spark, root, "refined_events"))


VIEWED_TOGETHER_SQL = """
WITH seen AS (SELECT DISTINCT session_id, product_id FROM refined_events
              WHERE event_type = 'view' AND product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS related_id, count(*) AS sessions
          FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, position, related_id, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, related_id) AS position FROM pairs)
WHERE position <= 5
"""
