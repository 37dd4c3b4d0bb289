"""The run log: how long each step of a job took, kept as CSV history.

A job notes the moment each of its steps ends.  A step's duration is the time
since the note before it, so the durations of a run add up to its ``TOTAL``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from clicklake.schemas import RUN_LOG_COLUMNS, text_schema
from clicklake.sources.csv import append_csv

Marks = list[tuple[str, datetime]]


def mark(marks: Marks, step: str = "start") -> None:
    """Notes that ``step`` ends now; the first mark of a run is its start."""
    marks.append((step, datetime.now(timezone.utc)))


def seconds(duration: timedelta) -> str:
    return f"{duration.total_seconds():.2f}"


def log_run(spark: SparkSession, path: str, job: str, label: str, marks: Marks) -> None:
    """Adds a run to the log at ``path``: a row per step, then the total, all stamped with the run's start."""
    began = marks[0][1]
    durations = [(step, seconds(end - before)) for (_, before), (step, end) in zip(marks, marks[1:], strict=False)]
    durations.append(("TOTAL", seconds(marks[-1][1] - began)))
    rows = [(f"{began:%Y-%m-%d %H:%M:%S}", job, label, step, taken) for step, taken in durations]
    append_csv(spark.createDataFrame(rows, text_schema(RUN_LOG_COLUMNS)), path)
