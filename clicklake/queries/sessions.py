"""Gap and session queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from clicklake.functions import parse_utc_time, to_long
from clicklake.operators import sessions as ops
from clicklake.queries import source
from clicklake.queries.sql import long_only, sessions_of, time_only


def event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the same user's previous refined event (NULL for the first)."""
    events = source(spark, root, "refined_events").select("user_id", "event_time")
    busy = ops.busy_buckets(events)
    return ops.with_gaps(events, "user_id", "event_time", "gap_sec", busy=busy)


USER_EVENT_GAPS_SQL = """
SELECT user_id, event_time,
       (epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)))::BIGINT
         AS gap_sec
FROM refined_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""


def _timed_users(spark: SparkSession, root: str) -> DataFrame:
    raw = source(spark, root, "shop_events")
    return raw.select(
        to_long("user_id").alias("user_id"), parse_utc_time("event_time").alias("event_time")
    )


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Each raw event with a valid user and time, labelled with its 30-minute-gap session."""
    events = _timed_users(spark, root)
    busy = ops.busy_buckets(events)
    return ops.sessionize(events, "user_id", "event_time", 1800, busy=busy)


_TIMED_USERS = f"""
SELECT {long_only('user_id')} AS user_id, {time_only('event_time')} AS event_time FROM shop_events
"""

USER_SESSIONS_SQL = f"""
SELECT user_id, event_time, session_id FROM ({sessions_of(f'''
SELECT * FROM ({_TIMED_USERS}) AS t WHERE user_id IS NOT NULL AND event_time IS NOT NULL''')}) AS s
"""


def session_spans(spark: SparkSession, root: str) -> DataFrame:
    """One row per 30-minute-gap session of the raw events: start, end, rows, length."""
    events = _timed_users(spark, root)
    busy = ops.busy_buckets(events)
    return ops.session_spans(ops.sessionize(events, "user_id", "event_time", 1800, busy=busy))


SESSION_SPANS_SQL = f"""
SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, (epoch(max(event_time)) - epoch(min(event_time)))::BIGINT AS duration_sec
FROM ({USER_SESSIONS_SQL}) AS s
GROUP BY user_id, session_id
"""
