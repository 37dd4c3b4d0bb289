"""Order statistics of a numeric column."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.sources.parquet import stage

_VALUE = "__value"


def counted(col: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip both."""
    return F.when(~F.isnan(F.col(col)), F.col(col))


def approx_median_expr(col: str, rel_error: float = 0.01) -> Column:
    """Aggregate: an observed value whose rank is within ``rel_error`` of the middle.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per task and
    merges the sketches, so memory does not grow with the data.  The sketch is
    built ten times tighter than the allowed error, leaving a safety margin.
    NaN and NULL are skipped; no value gives NULL.
    """
    accuracy = max(1, math.ceil(10.0 / rel_error))
    return F.percentile_approx(counted(col), 0.5, accuracy)


def value_at(counts: DataFrame, rank: int, ranges: int = 200) -> float:
    """The value at place ``rank`` (from 1) when every ``value`` is repeated ``rows`` times, exactly.

    The values are split into ranges, whose sizes tell in which one the place
    lies; that range is split again until it holds a single value.  Neither a
    task nor the driver ever holds all values, and each pass leaves about one in
    ``ranges``.  ``counts`` must hold the place; it is read several times.
    """
    shares = [i / ranges for i in range(1, ranges)]
    while True:
        bounds = counts.agg(F.percentile_approx("value", shares, 50 * ranges)).first()[0]
        number = F.size(F.filter(F.lit(sorted(set(bounds))), lambda bound: bound < F.col("value")))
        parts = counts.groupBy(number.alias("number")).agg(
            F.sum("rows").alias("rows"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        for part in sorted(parts.collect()):
            if rank <= part.rows:
                break
            rank -= part.rows
        if part.low == part.high:
            return part.low
        counts = counts.filter(F.col("value").between(part.low, part.high))


def median_of(df: DataFrame, col: str = "price", rel_error: float = 0.01) -> DataFrame:
    """One row ``(median, values)``: the median of the counted values and their number.

    ``rel_error > 0`` gives an observed value within that rank error of the
    middle; ``rel_error == 0`` gives the exact lower median, the ceil(n/2)-th
    smallest value, found by ``value_at`` at once.
    """
    values = df.select(counted(col).alias(_VALUE))
    if rel_error > 0:
        median = approx_median_expr(_VALUE, rel_error)
        return values.agg(median.cast("double").alias("median"), F.count(_VALUE).alias("values"))
    counts = values.filter(F.col(_VALUE).isNotNull()).groupBy(F.col(_VALUE).cast("double").alias("value")).agg(
        F.count("*").alias("rows")
    )
    counts = stage(counts, "value_counts")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    median = value_at(counts, (total + 1) // 2) if total else None
    return df.sparkSession.createDataFrame([(median, total)], "median double, values long")
