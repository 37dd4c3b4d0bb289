"""Parquet tables of the silver and gold layers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.workspace import run_dir


def read_table(spark: SparkSession, path: str, date_partition: str | None = "event_date",
               schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset; partition columns come back from the directory names.

    A ``date_partition`` column, if present, is returned as a date.  With a
    ``schema`` an empty dataset reads as an empty table instead of failing.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if date_partition and date_partition in df.columns:
        df = df.withColumn(date_partition, F.col(date_partition).cast("date"))
    return df


def read_days(spark: SparkSession, path: str, first: str, last: str,
              partition: str = "event_date") -> DataFrame:
    """Read only the day folders from ``first`` to ``last`` (inclusive, ``yyyy-MM-dd``).

    The condition is on the partition column, so Spark prunes the other day
    folders before listing their files: the cost follows the days read, not
    the size of the dataset.
    """
    return read_table(spark, path, partition).filter(
        F.col(partition).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path.

    With ``partition_by`` there is one directory per value.  Overwrite replaces
    the whole dataset (static overwrite, whatever the session default), so no
    file of an earlier dataset remains.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_days(df: DataFrame, path: str, emptied: Iterable[date] = (), partition: str = "event_date") -> None:
    """Replace the day folders that ``df`` has rows for, and empty those of ``emptied``; others stay untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    nothing = df.drop(partition).limit(0)
    for day in emptied:
        nothing.write.mode("overwrite").parquet(f"{path}/{partition}={day}")


def read_if_any(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like ``read_table``, but a dataset that was never written reads as an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stage(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """``df``, computed once, written to a fresh folder of the shared storage and read back.

    The folder's path is added to ``made``, for ``clear`` to free once it is no longer needed.
    """
    path = write_table(df, run_dir(df.sparkSession, name))
    if made is not None:
        made.append(path)
    return read_table(df.sparkSession, path, None, df.schema)


def clear(spark: SparkSession, made: list[str]) -> None:
    """Frees the space of staged tables by replacing their rows with none."""
    while made:
        spark.range(0).write.mode("overwrite").parquet(made.pop())


def partition_counts(spark: SparkSession, path: str, partition: str = "event_date",
                     schema: T.StructType | None = None) -> DataFrame:
    """Rows per partition directory of a dataset, read back from storage."""
    return read_table(spark, path, partition, schema).groupBy(partition).agg(
        F.count(F.lit(1)).alias("rows")
    )
