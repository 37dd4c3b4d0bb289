"""Silver: typed, cleaned, deduplicated and sessionized events, partitioned by day.

The refinement runs in this order: type, require keys, missing-price policy,
fill unknown text, deduplicate, sessionize, stamp.  The price policy therefore
counts repeated rows, and rows that differ only by a missing versus ``unknown``
brand merge in deduplication.

Plan: the price policy comes from one aggregation pass and users' busy days from
a second, narrow one (the typed rows are written to the shared folder before, so
the raw text is parsed once and a lost executor costs no parsing).
Whole event rows are then shuffled once, by ``(user_id, time bucket)``:
deduplication and the session windows both run on that partitioning, and a
very active user is spread over many tasks.  The per-bucket session summary
shuffles only ``(user_id, bucket, event_time)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clicklake.config import RefineConfig
from clicklake.operators.cleaning import (
    apply_price_policy,
    fill_text,
    profile_row,
    require,
    stamp,
    type_events,
)
from clicklake.operators.sessions import (
    BUCKET,
    add_time_bucket,
    busy_buckets,
    sessionize,
)
from clicklake.plans.runlog import Marks, log_run, mark
from clicklake.schemas import (
    PRICE_COLUMN,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    SILVER_COLUMNS,
    SILVER_STORED_SCHEMA,
    TEXT_FILL_COLUMNS,
)
from clicklake.sources.parquet import clear, read_table, stage, write_table


def bind_by_position(df: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Name the first ``len(columns)`` fields of ``df`` by position, whatever they are called."""
    return df.select(*[df[df.columns[i]].alias(c) for i, c in enumerate(columns)])


def refine(raw: DataFrame, config: RefineConfig = RefineConfig(),
           ingested_at: datetime | str | None = None, made: list[str] | None = None) -> DataFrame:
    """Raw text events (nine columns, in order) to silver events.

    One profiling aggregation runs first and returns the missing-price policy
    to the driver; if there are enough rows for any user to have a busy day,
    those are measured next.  Everything after it is a lazy plan.  With ``config.stage_typed`` both passes read the typed rows from a
    table under the shared folder; its path is added to ``made``, to be cleared
    once the result is written.
    """
    typed = type_events(bind_by_position(raw), config.time_format, config.time_suffix)
    kept = require(typed, REQUIRED_COLUMNS)
    if config.stage_typed:
        kept = stage(kept, "typed_events", made)
    profile = profile_row(kept, PRICE_COLUMN, config.null_threshold, config.rel_error)
    busy = None
    if profile["rows"] > config.rows_per_bucket:
        busy = busy_buckets(kept, "user_id", "event_time", config.rows_per_bucket, config.bucket_seconds)
    priced = apply_price_policy(kept, profile["policy"], profile["fill_value"], PRICE_COLUMN)
    filled = fill_text(priced, TEXT_FILL_COLUMNS, config.fill_value)
    bucketed = add_time_bucket(filled, "event_time", config.bucket_seconds, busy, "user_id")
    shuffled = bucketed.repartition("user_id", BUCKET)
    unique = shuffled.dropDuplicates()
    sessions = sessionize(
        unique, "user_id", "event_time", config.gap_seconds, config.bucket_seconds,
        times=shuffled,
    )
    return stamp(sessions, "event_time", ingested_at).select(*SILVER_COLUMNS)


def read_silver(spark: SparkSession, silver: str) -> DataFrame:
    """Silver events as written by ``run_silver``; an empty run reads as an empty table."""
    return read_table(spark, silver, "event_date", SILVER_STORED_SCHEMA)


def run_silver(spark: SparkSession, raw: DataFrame, silver: str,
               config: RefineConfig = RefineConfig(), run_log: str | None = None,
               label: str = "baseline", ingested_at: datetime | str | None = None) -> str:
    """Refine ``raw`` and replace the silver dataset at ``silver``, one directory per day.

    With ``run_log``, each step's duration is appended to that CSV history
    with the job name ``refine_events``, ``label`` and the run's start time.
    Returns the silver path.
    """
    marks: Marks = []
    mark(marks)
    made: list[str] = []
    events = refine(raw, config, ingested_at, made)
    mark(marks, "profile_and_plan")
    if config.rebalance_by_day:
        events = events.hint("rebalance", "event_date")
    write_table(events, silver, partition_by=["event_date"])
    clear(spark, made)
    mark(marks, "write_silver")
    if run_log:
        log_run(spark, run_log, "refine_events", label, marks)
    return silver
