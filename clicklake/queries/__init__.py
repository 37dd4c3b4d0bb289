"""Ready-to-run queries over a folder of source tables.

Each function takes a ``SparkSession`` and the folder holding the source
tables (``shop_events``, ``refined_events``, ``landing_lines``,
``event_messages``, ``run_history``, one Parquet file each) and returns a
DataFrame.  Where SQL can state the result, an equivalent DuckDB query over
the same tables, registered as views under their names, sits beside the
function as a ``*_SQL`` constant; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.workspace import use_utc


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The source table ``name`` under ``root``, with the session pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
