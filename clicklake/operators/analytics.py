"""Gold analytics: conversion funnel, dimension performance and activity by time.

Aggregations run with Spark's partial (map-side) aggregation, so a hot value
such as the ``unknown`` brand or a crawler's views costs one row per task on the
wire.  Only already-aggregated rows (a handful of event types, 24 hours) are
ever brought together in one partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions import half_up_ratio, money_of, money_parts, money_total

# Event types that carry revenue and interest, and the funnel order.
PURCHASE, VIEW = "purchase", "view"
DEFAULT_STAGES = ("view", "cart", "purchase")
# Performance labels and the event columns they group by.
DEFAULT_DIMENSIONS = {"product": "product_id", "brand": "brand", "category": "category_code"}


# --- funnel ---------------------------------------------------------------------------


def funnel_counts(df: DataFrame, type_col: str = "event_type", user_col: str = "user_id",
                  session_col: str = "session_id") -> DataFrame:
    """Per event type: rows, exact distinct users and exact distinct sessions."""
    return df.groupBy(type_col).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(user_col).alias("users"),
        F.count_distinct(session_col).alias("sessions"),
    )


def funnel(df: DataFrame, stages: Sequence[str] = DEFAULT_STAGES, type_col: str = "event_type",
           user_col: str = "user_id", session_col: str = "session_id") -> DataFrame:
    """Funnel counts plus ``conversion_rate_pct``.

    100.0 for the first stage; for later stages 100 x events / first-stage
    events, rounded half up to 2 decimals (NULL without a first-stage row);
    NULL for any other type.  A ratio of event counts, so it can exceed 100.
    The rate is computed on the few aggregated rows, inside the plan.
    """
    return with_conversion(funnel_counts(df, type_col, user_col, session_col), stages, type_col)


def with_conversion(counts: DataFrame, stages: Sequence[str] = DEFAULT_STAGES,
                    type_col: str = "event_type") -> DataFrame:
    """``conversion_rate_pct`` for counts per event type; see ``funnel``."""
    first, later = stages[0], list(stages[1:])
    base = F.max(F.when(F.col(type_col) == first, F.col("events"))).over(Window.partitionBy())
    rate = (
        F.when(F.col(type_col) == first, F.lit(100.0))
        .when(F.col(type_col).isin(later), half_up_ratio(F.col("events"), base, 100, 2))
    )
    return counts.withColumn("conversion_rate_pct", rate.cast("double"))


def step_rates(df: DataFrame, stages: Sequence[str] = DEFAULT_STAGES,
               type_col: str = "event_type") -> DataFrame:
    """``(from_stage, to_stage, rate_pct)`` for each ordered pair of stages.

    rate_pct = 100 x count(to) / count(from), half up to 2 decimals; a pair
    whose first count is 0 has no row.  One pass counts every stage.
    """
    counts = df.agg(*[
        F.count_if(F.col(type_col) == s).alias(f"c{i}") for i, s in enumerate(stages)
    ])
    pairs = [(i, j) for i in range(len(stages)) for j in range(i + 1, len(stages))]
    rows = F.array(*[
        F.struct(
            F.lit(stages[i]).alias("from_stage"),
            F.lit(stages[j]).alias("to_stage"),
            F.col(f"c{i}").alias("den"),
            F.col(f"c{j}").alias("num"),
        )
        for i, j in pairs
    ])
    return (
        counts.select(F.inline(rows))
        .filter(F.col("den") > 0)
        .select("from_stage", "to_stage",
                half_up_ratio(F.col("num"), F.col("den"), 100, 2).alias("rate_pct"))
    )


def session_stages(df: DataFrame, stages: Sequence[str] = DEFAULT_STAGES,
                   type_col: str = "event_type", session_col: str = "session_id") -> DataFrame:
    """How many sessions reach each stage: ``(stage, position, sessions, share_pct)``.

    A session reaches a stage when it holds at least one event of that type;
    share_pct is its share of all sessions, half up to 2 decimals.  Unlike the
    event-count funnel this follows sessions, so shares never exceed 100.  Two
    aggregations: per session (partially aggregated before the shuffle, so a
    very long session costs one row per task), then one global row.
    """
    flags = df.groupBy(session_col).agg(*[
        F.max(F.when(F.col(type_col) == s, 1).otherwise(0)).alias(f"s{i}")
        for i, s in enumerate(stages)
    ])
    totals = flags.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(stages))],
    )
    rows = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(i).alias("position"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("long").alias("sessions"))
        for i, s in enumerate(stages)
    ])
    return totals.select("total", F.inline(rows)).select(
        "stage", "position", "sessions",
        half_up_ratio(F.col("sessions"), F.col("total"), 100, 2).alias("share_pct"),
    )


def daily_activity(df: DataFrame, time_col: str = "event_time", type_col: str = "event_type",
                   user_col: str = "user_id", session_col: str = "session_id") -> DataFrame:
    """Rows, distinct users and distinct sessions per day (session time zone) and event type."""
    day = F.to_date(time_col).alias("event_date")
    return df.groupBy(day, F.col(type_col).alias("event_type")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(user_col).alias("users"),
        F.count_distinct(session_col).alias("sessions"),
    )


# --- dimension performance ------------------------------------------------------------


def revenue_by(df: DataFrame, col: str, type_col: str = "event_type",
               price_col: str = "price") -> DataFrame:
    """Over purchases: ``(value, revenue, purchases)`` per value of ``col``; NULL is a group."""
    return (
        df.filter(F.col(type_col) == PURCHASE)
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(money_total(price_col).alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    )


def views_by(df: DataFrame, col: str, type_col: str = "event_type") -> DataFrame:
    """Over views: ``(value, views)`` per value of ``col``; NULL is a group."""
    return (
        df.filter(F.col(type_col) == VIEW)
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def performance(df: DataFrame, dimensions: Mapping[str, str] | None = None,
                type_col: str = "event_type", price_col: str = "price") -> DataFrame:
    """Revenue, purchases and views for every purchased value of several dimensions.

    One scan and one shuffle serve all dimensions: each purchase or view row is
    fanned out to one ``(dimension, value)`` row per dimension and a single
    aggregation computes purchases, revenue and views with conditional
    aggregates.  Values only viewed have no row; ``views`` is NULL when the
    value was never viewed, and for the NULL value (which a key-equality join
    of purchases to views could never match).  Nothing is ranked or cut.
    """
    return performance_of(performance_parts(df, dimensions, (), type_col, price_col))


def performance_parts(df: DataFrame, dimensions: Mapping[str, str] | None = None, by: Sequence[str] = (),
                      type_col: str = "event_type", price_col: str = "price") -> DataFrame:
    """Per ``dimension``, ``value`` and the columns ``by``: purchases, views and the parts of the revenue."""
    dims = dict(dimensions or DEFAULT_DIMENSIONS)
    fan = F.array(*[
        F.struct(F.lit(label).alias("dimension"), F.col(col).cast("string").alias("value"))
        for label, col in dims.items()
    ])
    is_purchase = F.col(type_col) == PURCHASE
    rows = (
        df.filter(F.col(type_col).isin(PURCHASE, VIEW))
        .select(type_col, price_col, *by, F.inline(fan))
    )
    return rows.groupBy("dimension", "value", *by).agg(
        *[part.alias(name) for name, part in money_parts(price_col, is_purchase).items()],
        F.count_if(is_purchase).alias("purchases"),
        F.count_if(F.col(type_col) == VIEW).alias("views"),
    )


def performance_of(totals: DataFrame) -> DataFrame:
    """The performance table from one row of parts per dimension and value."""
    revenue = money_of(F.col("exact"), F.col("huge"), F.col("has_nan"))
    return totals.filter(F.col("purchases") > 0).select(
        "dimension", "value", revenue.alias("revenue"), "purchases",
        F.when(F.col("value").isNotNull() & (F.col("views") > 0), F.col("views")).alias("views"),
    )


def dimension_performance(df: DataFrame, col: str, label: str, type_col: str = "event_type",
                          price_col: str = "price") -> DataFrame:
    """``performance`` for one dimension ``col`` labelled ``label``."""
    return performance(df, {label: col}, type_col, price_col)


def top_by_revenue(perf: DataFrame, dimension: str = "brand", k: int = 5) -> DataFrame:
    """The ``k`` values of one dimension with the highest revenue, ranked from 1.

    Ties go to the smaller value in text order; NaN sorts above every number.
    The ranking sees only the k rows that survive the top-k selection.
    """
    order = [F.col("revenue").desc(), F.col("value").asc()]
    top = perf.filter(F.col("dimension") == dimension).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "value", "revenue", "purchases", "views",
    )


# --- activity by time -----------------------------------------------------------------


def temporal_activity(df: DataFrame, time_col: str = "event_time",
                      type_col: str = "event_type") -> DataFrame:
    """Rows per English weekday (``Mon``..``Sun``), hour and event type, in session time.

    Sorted by weekday name as text (``Fri`` first), then hour; empty cells have
    no row.
    """
    return (
        df.groupBy(
            F.date_format(time_col, "E").alias("dow"),
            F.hour(time_col).alias("hour"),
            F.col(type_col).alias("event_type"),
        )
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("dow", "hour", "event_type")
    )


def peak_hours(df: DataFrame, k: int = 5, time_col: str = "event_time") -> DataFrame:
    """The ``k`` hours of the day with the most rows, ties to the smaller hour, ranked from 1."""
    hours = df.groupBy(F.hour(time_col).alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("hour").asc()]
    top = hours.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "hour", "events")
