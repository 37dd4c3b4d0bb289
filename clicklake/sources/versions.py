"""Tables that are replaced as a whole while others read them.

Every version is written to a folder of its own.  Only when all of its tables are
complete does a line in the list of versions name it, so a reader sees the version
before or the new one, never a part of either.  Tables published together change
together, and earlier versions stay readable.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.sources.parquet import read_if_any, write_table

VERSIONS = (
    T.StructType().add("number", "long").add("label", "string").add("published", "long")
    .add("paths", T.MapType(T.StringType(), T.StringType()))
)


def publish_version(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
                    label: str | None = None) -> dict[str, str]:
    """Write ``tables`` as the newest version under ``root``; return each one's path.

    A ``label``, such as the day that the version stands for, can be published
    again: the later version then holds.  One job publishes at a time.
    """
    folder = f"{root}/versions/{uuid.uuid4().hex}"
    paths = {name: write_table(df, f"{folder}/{name}") for name, df in tables.items()}
    return list_version(spark, root, paths, label)


def list_version(spark: SparkSession, root: str, paths: dict[str, str], label: str | None = None) -> dict[str, str]:
    """Make complete tables at ``paths`` the newest version under ``root``: one small file that appears at once."""
    last = versions(spark, root).agg(F.max("number")).first()[0] or 0
    line = spark.createDataFrame([(last + 1, label, time.time_ns(), paths)], VERSIONS)
    line.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return paths


def versions(spark: SparkSession, root: str) -> DataFrame:
    """The versions published under ``root``: ``number``, ``label``, ``published`` and the tables' ``paths``."""
    return read_if_any(spark, f"{root}/published", VERSIONS)


def read_version(spark: SparkSession, root: str, name: str, label: str | None = None) -> DataFrame:
    """The table ``name`` of the newest version under ``root``, or of the newest one with ``label``."""
    found = versions(spark, root)
    if label is not None:
        found = found.filter(F.col("label") == label)
    newest = found.orderBy(F.desc("number"), F.desc("published")).first()
    if newest is None:
        raise FileNotFoundError(f"no version of {name} is published under {root}")
    return spark.read.parquet(newest.paths[name])
