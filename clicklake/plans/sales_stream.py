"""The live sales job: event messages -> typed purchases -> windowed revenue table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicklake.streaming.events import read_event_stream, type_messages
from clicklake.streaming.sales import window_sales
from clicklake.streaming.sinks import complete_to_table
from clicklake.workspace import use_utc


def start_sales_stream(spark: SparkSession, sales_path: str, checkpoint: str,
                       fmt: str = "kafka", options: Mapping[str, str] | None = None,
                       source_path: str | None = None, size: str = "1 hour",
                       slide: str | None = "30 minutes", available_now: bool = False,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Start the sales stream and return its query handle.

    Messages (a Kafka topic, or message records landed as files under
    ``source_path``) are typed like silver events; purchases are summed per
    event-time window of ``size`` sliding by ``slide``.  ``read_live`` always
    finds the complete current result at ``sales_path``, and progress lives in
    ``checkpoint``, so a stopped job restarted on the same checkpoint counts
    no message twice.  ``available_now`` processes what is there and stops.
    """
    use_utc(spark)
    messages = read_event_stream(spark, fmt, options, source_path)
    sales = window_sales(type_messages(messages), size, slide)
    return complete_to_table(sales, sales_path, checkpoint, available_now=available_now,
                             processing_time=processing_time)
