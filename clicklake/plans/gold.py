"""Gold: funnel, dimension performance and activity tables published from silver."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clicklake.config import GoldConfig
from clicklake.operators.analytics import funnel, performance, temporal_activity
from clicklake.operators.cleaning import row_counts
from clicklake.plans.runlog import Marks, log_run, mark
from clicklake.sources.catalog import register_tables
from clicklake.sources.parquet import read_table, write_table
from clicklake.sources.versions import list_version

GOLD_TABLES = ("gold_funnel", "gold_top_products", "gold_temporal")


def gold_frames(silver: DataFrame, config: GoldConfig = GoldConfig()) -> dict[str, DataFrame]:
    """The three gold tables as lazy plans over silver events.

    Each reads only the silver columns it needs; the performance table covers
    all dimensions in one scan and one shuffle.
    """
    return {
        "gold_funnel": funnel(silver, config.stages),
        "gold_top_products": performance(silver, config.dimensions),
        "gold_temporal": temporal_activity(silver),
    }


def publish(spark: SparkSession, silver: DataFrame, gold_root: str,
            config: GoldConfig = GoldConfig(), register: bool = True,
            database_location: str | None = None, run_log: str | None = None,
            label: str = "baseline") -> DataFrame:
    """Write the gold tables under ``gold_root`` and register them; return row counts.

    The three tables replace the earlier ones together, as a new version (see
    ``read_version``); who reads meanwhile sees the complete earlier ones.  With ``register``, each becomes
    an external table of ``config.database`` (created if missing), replacing an
    existing definition.  The result has one row ``(table_name, rows)`` per
    table, counted from what was written.  A failed write or registration
    raises.  With ``run_log``, step durations are appended under the job name
    ``publish_gold``.
    """
    marks: Marks = []
    mark(marks)
    folder, paths = f"{gold_root}/versions/{uuid.uuid4().hex}", {}
    for name, frame in gold_frames(silver, config).items():
        paths[name] = write_table(frame, f"{folder}/{name}")
        mark(marks, f"write_{name}")
    list_version(spark, gold_root, paths)
    if register:
        register_tables(spark, config.database, paths, location=database_location)
        mark(marks, "register_tables")
    if run_log:
        log_run(spark, run_log, "publish_gold", label, marks)
    return row_counts({name: read_table(spark, path) for name, path in paths.items()})
