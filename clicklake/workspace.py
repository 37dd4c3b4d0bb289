"""Where jobs put intermediate and scratch output, and the session time zone.

Jobs never write to a machine-local temporary folder: scratch output goes under
the shared folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach and which survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their output"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/clicklake/{name}-{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC: days, hours and weekdays are all taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
