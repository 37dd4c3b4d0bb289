"""Purchase revenue and sales per event-time window, for streams and batches alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions import money_total


def window_sales(events: DataFrame, size: str = "1 hour", slide: str | None = "30 minutes",
                 watermark: str | None = None, time_col: str = "event_time",
                 type_col: str = "event_type", price_col: str = "price",
                 purchase: str = "purchase") -> DataFrame:
    """``(window_start, window_end, revenue, sales)`` per window holding a purchase.

    Windows of ``size`` start every ``slide`` (``None`` gives tumbling windows)
    and cover their start but not their end.  revenue is the sum of non-NULL
    prices, exact and rounded half up to 2 decimals (NULL if none); sales
    counts purchases.  ``watermark`` bounds the state of a stream run in append
    or update mode and drops rows later than it; without one every row counts.
    The state holds one row per open window, however many events arrive.
    """
    rows = events.filter(F.col(type_col) == purchase)
    if watermark:
        rows = rows.withWatermark(time_col, watermark)
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        rows.groupBy(win.alias("w"))
        .agg(money_total(price_col).alias("revenue"), F.count(F.lit(1)).alias("sales"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "revenue",
            "sales",
        )
    )
