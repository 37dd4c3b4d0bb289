"""Intermediate tables that survive the loss of an executor, and joins on lists of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.workspace import run_dir

#: Keys that are broadcast at most; a longer list is joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once, written as Parquet to the shared folder and read back."""
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_keys(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``key`` is (``left_semi``) or is not (``left_anti``) in ``keys``.

    ``keys`` is counted first: a short list is broadcast, so ``df`` stays where it
    is; a long one is joined by a shuffle.
    """
    keys = keys.select(key)
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, key, how)
