"""Streaming queries over the event message stream.

The message records are read with a file stream source; each query runs until
the available messages are consumed (``availableNow``) with its progress in a
checkpoint, then returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.queries.sql import double_only, long_only, time_only
from clicklake.sources.parquet import read_table
from clicklake.streaming.events import read_event_stream, type_messages
from clicklake.streaming.sales import window_sales
from clicklake.streaming.sinks import complete_to_table, read_live, to_parquet
from clicklake.workspace import run_dir, use_utc


def message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ``event_messages`` records under ``root`` as a stream."""
    use_utc(spark)
    return read_event_stream(spark, "parquet", path=f"{root.rstrip('/')}/event_messages*.parquet")


def event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of the message stream, one row per kept message, as the sink holds them."""
    out = run_dir(spark, "event_stream")
    query = to_parquet(type_messages(message_stream(spark, root)), f"{out}/events",
                       f"{out}/checkpoint")
    query.awaitTermination()
    return read_table(spark, f"{out}/events")


def _field(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


def _clean_field(name: str) -> str:
    return f"nullif(trim({_field(name)}), '')"


# Messages whose value is valid JSON, typed by the silver rules.  Numbers keep their
# JSON spelling as text before the integer and decimal checks.
TYPED_MESSAGES_SQL = f"""
SELECT * FROM (
  SELECT {time_only(_clean_field('event_time'))} AS event_time,
         {_clean_field('event_type')} AS event_type,
         {long_only(_clean_field('product_id'))} AS product_id,
         {long_only(_clean_field('category_id'))} AS category_id,
         {_clean_field('category_code')} AS category_code,
         {_clean_field('brand')} AS brand,
         {double_only(_clean_field('price'))} AS price,
         {long_only(_clean_field('user_id'))} AS user_id,
         {_clean_field('user_session')} AS user_session,
         partition, "offset"
  FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS doc,
               partition, "offset"
        FROM event_messages WHERE value IS NOT NULL) AS d
  WHERE doc IS NOT NULL
) AS m
WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL
  AND user_session IS NOT NULL
"""


def _windowed(spark: SparkSession, root: str, name: str, size: str, slide: str | None) -> DataFrame:
    out = run_dir(spark, name)
    sales = window_sales(type_messages(message_stream(spark, root)), size, slide)
    query = complete_to_table(sales, f"{out}/sales", f"{out}/checkpoint")
    query.awaitTermination()
    return read_live(spark, f"{out}/sales")


def sliding_sales(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue and sales per one-hour window sliding by 30 minutes."""
    return _windowed(spark, root, "sliding_sales", "1 hour", "30 minutes")


def tumbling_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue and sales per hourly window."""
    return _windowed(spark, root, "tumbling_sales", "1 hour", None)


def window_sales_sql(size_minutes: int, slide_minutes: int) -> str:
    """Purchase windows over the typed messages, as a batch: each purchase joins every
    window whose start is one of the slide steps at or before it, within the size."""
    shifted = "\nUNION ALL\n".join(
        f"SELECT time_bucket(INTERVAL '{slide_minutes} minutes', event_time AT TIME ZONE 'UTC')"
        f" - INTERVAL '{i * slide_minutes} minutes' AS ws, price FROM p"
        for i in range(size_minutes // slide_minutes)
    )
    return f"""
WITH p AS (SELECT event_time, price FROM ({TYPED_MESSAGES_SQL}) AS t WHERE event_type = 'purchase'),
w AS ({shifted})
SELECT timezone('UTC', ws) AS window_start,
       timezone('UTC', ws + INTERVAL '{size_minutes} minutes') AS window_end,
       round(sum(price::DECIMAL(30,8)), 2)::DOUBLE AS revenue, count(*) AS sales
FROM w GROUP BY ws
"""


SLIDING_SALES_SQL = window_sales_sql(60, 30)
HOURLY_SALES_SQL = window_sales_sql(60, 60)
