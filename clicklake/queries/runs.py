"""Run-log queries: latest measurement per step, labels side by side, gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import compare as ops
from clicklake.queries import source
from clicklake.queries.sql import double_only


def _typed_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.typed_run_log(source(spark, root, "run_history"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest run-log row for each job, label and step."""
    return ops.latest(_typed_history(spark, root)).select(
        "job", "label", "step", "timestamp", "duration_sec"
    )


LATEST_STEP_RUNS_SQL = f"""
SELECT job, label, step, timestamp, duration_sec FROM (
  SELECT job, label, step, timestamp, {double_only('duration_sec')} AS duration_sec,
         row_number() OVER (PARTITION BY job, label, step
                            ORDER BY timestamp DESC, {double_only('duration_sec')} DESC NULLS LAST) AS rn
  FROM run_history) AS r
WHERE rn = 1
"""


def pivot_by_label(spark: SparkSession, root: str) -> DataFrame:
    """One row per job and step with the baseline and optimized durations."""
    return ops.pivot_metric(ops.latest(_typed_history(spark, root)))


STEP_DURATIONS_BY_LABEL_SQL = f"""
SELECT job, step, max(duration_sec) FILTER (WHERE label = 'baseline') AS baseline,
       max(duration_sec) FILTER (WHERE label = 'optimized') AS optimized
FROM ({LATEST_STEP_RUNS_SQL}) AS l GROUP BY job, step
"""


def relative_gain(spark: SparkSession, root: str) -> DataFrame:
    """Baseline and optimized durations per step with the optimized gain in percent."""
    return ops.with_gain(ops.pivot_metric(ops.latest(_typed_history(spark, root))))


def gain_sql(pivot: str) -> str:
    """Rows of ``pivot`` with gain_pct, exact half-up to one decimal."""
    whole_b = "(round(baseline * 1000000)::HUGEINT)"
    whole_d = "(round((baseline - optimized) * 1000000)::HUGEINT)"
    top = f"(2 * 1000 * abs({whole_d}) + abs({whole_b}))"
    units = f"({top} // (2 * abs({whole_b})))"
    return f"""
SELECT job, step, baseline, optimized,
       CASE WHEN baseline IS NULL OR optimized IS NULL OR baseline = 0 THEN NULL
            ELSE (sign({whole_d}) * sign({whole_b}) * {units})::DOUBLE / 10 END AS gain_pct
FROM ({pivot}) AS p
"""


STEP_GAINS_SQL = gain_sql(STEP_DURATIONS_BY_LABEL_SQL)


def order_total_last(spark: SparkSession, root: str) -> DataFrame:
    """Comparison rows numbered by job, then step, with TOTAL last in each job."""
    pivot = ops.pivot_metric(ops.latest(_typed_history(spark, root)))
    return ops.pin_last(pivot).select("job", "step", "position")


STEP_POSITIONS_SQL = f"""
SELECT job, step, row_number() OVER (ORDER BY job, step = 'TOTAL', step)::INTEGER AS position
FROM ({STEP_DURATIONS_BY_LABEL_SQL}) AS p
"""
