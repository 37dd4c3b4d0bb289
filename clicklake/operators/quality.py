"""Data-quality checks on silver events.

Each check returns rows ``(check, violations, passed)``.  ``quality_report``
computes every check from one aggregation pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Silver columns that must always be filled.
NOT_NULL_COLUMNS = ("event_time", "event_type", "user_id", "session_id")
# The event types the shop emits, and the funnel order they follow.
ACCEPTED_TYPES = ("view", "cart", "purchase")
FUNNEL_STAGES = ("view", "cart", "purchase")


def _not_null_counts(cols: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in cols]


def _positive_counts(col: str) -> list[tuple[str, Column]]:
    # NULL and NaN compare as neither <= 0 nor > 0 here: not violations.
    bad = F.col(col).isNotNull() & ~F.isnan(F.col(col)) & (F.col(col) <= 0)
    return [(f"positive:{col}", F.count_if(bad))]


def _accepted_counts(col: str, values: Sequence[str]) -> list[tuple[str, Column]]:
    bad = F.col(col).isNull() | ~F.col(col).isin(list(values))
    return [(f"accepted:{col}", F.count_if(bad))]


def _monotonic_counts(col: str, stages: Sequence[str]) -> list[tuple[str, Column]]:
    counts = [F.count_if(F.col(col) == s) for s in stages]
    failed = sum(
        (F.when(counts[i + 1] > counts[i], 1).otherwise(0) for i in range(len(stages) - 1)),
        F.lit(0),
    )
    return [("funnel_monotonic", failed)]


def _report(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    row = df.agg(*[expr.cast("long").alias(f"v{i}") for i, (_, expr) in enumerate(checks)])
    entries = F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"v{i}").alias("violations"))
        for i, (name, _) in enumerate(checks)
    ])
    return row.select(F.inline(entries)).withColumn("passed", F.col("violations") == 0)


def not_null(df: DataFrame, cols: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per column: rows where it is NULL."""
    return _report(df, _not_null_counts(cols))


def positive(df: DataFrame, col: str = "price") -> DataFrame:
    """Rows whose ``col`` is 0 or below; NULL and NaN are not violations."""
    return _report(df, _positive_counts(col))


def accepted(df: DataFrame, col: str = "event_type",
             values: Sequence[str] = ACCEPTED_TYPES) -> DataFrame:
    """Rows whose ``col`` is NULL or not exactly one of ``values``."""
    return _report(df, _accepted_counts(col, values))


def monotonic_funnel(df: DataFrame, col: str = "event_type",
                     stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """How many adjacent stage pairs have more rows in the later stage (0 to len-1)."""
    return _report(df, _monotonic_counts(col, stages))


def quality_report(df: DataFrame, not_null_cols: Sequence[str] = NOT_NULL_COLUMNS,
                   price_col: str = "price", type_col: str = "event_type",
                   accepted_values: Sequence[str] = ACCEPTED_TYPES,
                   stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Every check above, from a single aggregation over ``df``."""
    checks = (
        _not_null_counts(not_null_cols)
        + _positive_counts(price_col)
        + _accepted_counts(type_col, accepted_values)
        + _monotonic_counts(type_col, stages)
    )
    return _report(df, checks)
