"""Comparison of labelled runs in the job run log.

The run log holds one row per job step and run.  A comparison keeps each
step's latest measurement per label, pivots labels into columns and adds the
relative gain of a candidate label over a baseline label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions import half_up_ratio, to_double


def typed_run_log(df: DataFrame, duration_col: str = "duration_sec") -> DataFrame:
    """The run log with its duration text as a double; empty or unparsable is NULL."""
    return df.withColumn(duration_col, to_double(duration_col))


def latest(df: DataFrame, keys: Sequence[str] = ("job", "label", "step"),
           order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep the newest row per ``keys``.

    By default newest is the greatest ``timestamp`` text (``yyyy-MM-dd HH:mm:ss``
    sorts as time), then the larger ``duration_sec`` with NULL last.  Exact
    repeats collapse to one row.  Spark plans this as a per-key top-1 limit.
    """
    order = list(order_by or [F.col("timestamp").desc(), F.col("duration_sec").desc_nulls_last()])
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def pivot_metric(df: DataFrame, index: Sequence[str] = ("job", "step"), label: str = "label",
                 value: str = "duration_sec",
                 labels: Sequence[str] = ("baseline", "optimized")) -> DataFrame:
    """One row per ``index`` and one column per listed label; missing cells are NULL.

    Labels are passed in, so Spark needs no extra job to discover them, and
    unlisted labels add no column (their rows still give an index row).
    """
    return df.groupBy(*index).pivot(label, list(labels)).agg(F.first(value))


def with_gain(df: DataFrame, base: str = "baseline", candidate: str = "optimized",
              col: str = "gain_pct") -> DataFrame:
    """Add 100 x (base - candidate) / base, half up to 1 decimal, if both columns exist.

    NULL when either is NULL or the base is 0; negative when the candidate is
    slower.
    """
    if base not in df.columns or candidate not in df.columns:
        return df
    diff = F.col(base) - F.col(candidate)
    return df.withColumn(col, half_up_ratio(diff, F.col(base), 100, 1).cast("double"))


def pin_last(df: DataFrame, col: str = "step", value: str = "TOTAL",
             within: Sequence[str] = ("job",), position: str = "position") -> DataFrame:
    """Number rows from 1 by ``within`` then ``col``, with ``col == value`` last in its group.

    The rows are already aggregated (jobs x steps), so a global ordering window
    is cheap.
    """
    order = [F.col(c).asc() for c in within] + [(F.col(col) == value).asc(), F.col(col).asc()]
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
