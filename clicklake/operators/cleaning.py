"""Typing, cleaning and profiling of event rows.

All functions are lazy ``DataFrame -> DataFrame`` transformations; none runs an
action.  Data-dependent choices (the missing-price policy) are made inside the
plan with a scalar subquery, so the decision is computed once by the cluster
and never requires rows on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.functions import clean_text, is_blank, parse_utc_time, to_double, to_long
from clicklake.operators.stats import approx_median_expr
from clicklake.schemas import (
    ID_COLUMNS,
    PRICE_COLUMN,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_FILL_COLUMNS,
)


# --- typing ---------------------------------------------------------------------------


def parse_time(df: DataFrame, col: str = "event_time", fmt: str = "yyyy-MM-dd HH:mm:ss",
               suffix: str = " UTC") -> DataFrame:
    """Replace the event-time text by a timestamp; text of any other shape is NULL."""
    return df.withColumn(col, parse_utc_time(col, fmt, suffix))


def cast_columns(df: DataFrame, longs: Iterable[str] = ID_COLUMNS,
                 doubles: Iterable[str] = (PRICE_COLUMN,)) -> DataFrame:
    """Cast ids to 64-bit integers and measures to doubles; unclean text is NULL."""
    casts = {c: to_long(c) for c in longs}
    casts.update({c: to_double(c) for c in doubles})
    return df.withColumns(casts)


def type_events(df: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss", suffix: str = " UTC",
                columns: Iterable[str] = RAW_COLUMNS) -> DataFrame:
    """Type raw event text: trim every field, blank is NULL, then parse and cast.

    event_time becomes a timestamp, the ids bigint, price double; the other
    fields stay text with their case kept.  The event columns come out in raw
    order, followed by any other columns of ``df`` unchanged.
    """
    columns = list(columns)
    exprs = []
    for c in columns:
        # The parsers trim themselves and reject blank text, so only text columns
        # need the blank-to-NULL rule.
        if c == "event_time":
            e = parse_utc_time(c, fmt, suffix)
        elif c in ID_COLUMNS:
            e = to_long(c)
        elif c == PRICE_COLUMN:
            e = to_double(c)
        else:
            e = clean_text(c)
        exprs.append(e.alias(c))
    return df.select(*exprs, *[c for c in df.columns if c not in columns])


def require(df: DataFrame, cols: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; NULLs elsewhere never drop a row.

    Written as plain ``IS NOT NULL`` conditions so the optimizer knows these
    columns are never NULL downstream.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_missing(df: DataFrame, col: str = PRICE_COLUMN) -> DataFrame:
    """Drop rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNotNull())


def fill_text(df: DataFrame, cols: Iterable[str] = TEXT_FILL_COLUMNS,
              value: str = "unknown") -> DataFrame:
    """Replace NULL in the text columns ``cols`` by ``value``."""
    return df.fillna(value, subset=list(cols))


def stamp(df: DataFrame, time_col: str = "event_time",
          ingested_at: datetime | str | None = None) -> DataFrame:
    """Add ``event_date`` (the date of ``time_col`` in the session zone) and ``ingestion_ts``.

    ``ingested_at`` fixes the ingestion time; by default it is the time the
    query starts, one value for every row.
    """
    ts = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumns({"event_date": F.to_date(time_col), "ingestion_ts": ts})


def of_type(df: DataFrame, event_type: str, col: str = "event_type") -> DataFrame:
    """Keep the rows of one event type; exact, case-sensitive equality."""
    return df.filter(F.col(col) == F.lit(event_type))


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col``, a NULL included once."""
    return df.select(col).distinct()


# --- profiling ------------------------------------------------------------------------


def row_counts(named: Mapping[str, DataFrame]) -> DataFrame:
    """One row ``(table_name, rows)`` per named table, repeats and NULLs counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, df in named.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _share(nulls: Column, rows: Column) -> Column:
    return F.coalesce(F.try_divide(nulls.cast("double"), rows.cast("double")), F.lit(0.0))


def null_profile(df: DataFrame, col: str = PRICE_COLUMN) -> DataFrame:
    """One row ``(column_name, rows, nulls, null_share)``; the share is 0.0 with no rows."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(col).isNull()).alias("nulls"),
    ).select(
        F.lit(col).alias("column_name"), "rows", "nulls",
        _share(F.col("nulls"), F.col("rows")).alias("null_share"),
    )


def column_null_profile(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Missing values of every raw text column in one pass over the data.

    A value counts as missing when it is NULL or blank once surrounding spaces
    are removed.  One row per column: ``(column_name, rows, nulls, null_share)``.
    """
    cols = list(cols or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_blank(c)).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(cols)
    ])
    return counts.select("rows", F.inline(pairs)).select(
        "column_name", "rows", "nulls",
        _share(F.col("nulls"), F.col("rows")).alias("null_share"),
    )


# --- missing-price policy -------------------------------------------------------------


def _price_stats(col: str, rel_error: float) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(col).isNull()).alias("nulls"),
        approx_median_expr(col, rel_error).cast("double").alias("median"),
    ]


def _policy_columns(threshold: float) -> list[Column]:
    share = _share(F.col("nulls"), F.col("rows"))
    policy = (
        F.when(F.col("nulls") == 0, F.lit("keep"))
        .when(share < F.lit(threshold), F.lit("drop"))
        .otherwise(F.lit("impute"))
    )
    return [
        F.col("rows"), F.col("nulls"), share.alias("null_share"), policy.alias("policy"),
        F.when(policy == "impute", F.col("median")).alias("fill_value"),
    ]


def price_policy(df: DataFrame, col: str = PRICE_COLUMN, threshold: float = 0.05,
                 rel_error: float = 0.01) -> DataFrame:
    """One row: ``rows, nulls, null_share, policy, fill_value``, from a single aggregation.

    policy is ``keep`` with no NULL, ``drop`` when the NULL share is below
    ``threshold`` and ``impute`` otherwise (the threshold itself imputes);
    fill_value is the approximate median of the present values, set only for
    ``impute``.
    """
    return df.agg(*_price_stats(col, rel_error)).select(*_policy_columns(threshold))


def profile_row(df: DataFrame, col: str = PRICE_COLUMN, threshold: float = 0.05,
                rel_error: float = 0.01):
    """Run the policy aggregation and return its one row; only that row reaches the driver."""
    return price_policy(df, col, threshold, rel_error).first()


def impute_median(df: DataFrame, col: str = PRICE_COLUMN, rel_error: float = 0.01) -> DataFrame:
    """Replace NULL in ``col`` by the approximate median of its present values.

    The median is a scalar subquery: computed once, by a bounded-memory sketch,
    and then applied to every row as a constant.
    """
    median = df.agg(approx_median_expr(col, rel_error).cast("double")).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), median))


def apply_price_policy(df: DataFrame, policy: str, fill_value: float | None,
                       col: str = PRICE_COLUMN) -> DataFrame:
    """Apply a decided policy: ``keep``, ``drop`` (rows with NULL ``col``) or ``impute``."""
    if policy == "drop":
        return df.filter(F.col(col).isNotNull())
    if policy == "impute" and fill_value is not None:
        return df.withColumn(col, F.coalesce(F.col(col), F.lit(float(fill_value))))
    return df


def decide_price_policy(df: DataFrame, col: str = PRICE_COLUMN, threshold: float = 0.05,
                        rel_error: float = 0.01) -> tuple[str, float | None]:
    """Run the one-row policy aggregation and return ``(policy, fill_value)``.

    Only one row of three numbers reaches the driver.  Applying the result as
    literals keeps the rest of a plan free of subqueries, which lets Spark reuse
    a shuffle that several branches of the plan share.
    """
    row = profile_row(df, col, threshold, rel_error)
    return row["policy"], row["fill_value"]


def resolve_nulls(df: DataFrame, col: str = PRICE_COLUMN, threshold: float = 0.05,
                  rel_error: float = 0.01) -> DataFrame:
    """Apply the missing-price policy chosen from the data (see ``price_policy``).

    keep: rows unchanged; drop: rows with NULL ``col`` removed; impute: NULLs
    replaced by the median.  The decision is one scalar subquery over the
    input, so the whole step stays a lazy plan with two passes over the data.
    """
    decision = price_policy(df, col, threshold, rel_error).select(
        F.struct("policy", "fill_value").alias("d")
    ).scalar()
    policy, fill = decision.getField("policy"), decision.getField("fill_value")
    return df.filter(F.col(col).isNotNull() | (policy != F.lit("drop"))).withColumn(
        col, F.coalesce(F.col(col), fill)
    )
