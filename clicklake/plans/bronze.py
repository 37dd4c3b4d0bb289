"""Bronze: an unchanged, replayable text copy of the landing CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clicklake.plans.runlog import Marks, log_run, mark
from clicklake.schemas import RAW_COLUMNS
from clicklake.sources.csv import read_csv, read_raw_csv, write_csv
from clicklake.sources.parquet import clear


def ingest(spark: SparkSession, landing: str, bronze: str, run_log: str | None = None,
           label: str = "baseline") -> int:
    """Copy the landing CSV files into ``bronze`` as headed text CSV; return the row count.

    Each landing file is read by its own header names, so files with
    reordered columns land in the standard column order.  Nothing is trimmed
    or typed.  The previous bronze copy is replaced.  The row count is observed
    while writing, without a second pass.  With ``run_log``, step durations are
    appended under the job name ``ingest_raw``.
    """
    marks: Marks = []
    mark(marks)
    made: list[str] = []
    rows = read_raw_csv(spark, landing, RAW_COLUMNS, made=made)
    mark(marks, "read_raw")
    seen = Observation("bronze_rows")
    write_csv(rows.observe(seen, F.count(F.lit(1)).alias("rows")), bronze)
    clear(spark, made)
    mark(marks, "write_bronze")
    if run_log:
        log_run(spark, run_log, "ingest_raw", label, marks)
    return int(seen.get["rows"])


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Bronze rows as nine text columns bound by position."""
    return read_csv(spark, bronze, RAW_COLUMNS)
