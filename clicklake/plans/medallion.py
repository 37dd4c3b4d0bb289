"""The whole lake refresh: bronze, silver and gold as one rerunnable job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.config import GoldConfig, RefineConfig
from clicklake.operators.cleaning import row_counts
from clicklake.plans.bronze import ingest, read_bronze
from clicklake.plans.gold import publish
from clicklake.plans.silver import read_silver, run_silver


def lake_paths(lake_root: str) -> dict[str, str]:
    """Where each layer lives under ``lake_root``."""
    return {
        "bronze": f"{lake_root}/bronze/events",
        "silver": f"{lake_root}/silver/events",
        "gold": f"{lake_root}/gold",
        "run_log": f"{lake_root}/logs/run_log",
        "catalog": f"{lake_root}/catalog",
    }


def run(spark: SparkSession, landing: str, lake_root: str,
        refine_config: RefineConfig = RefineConfig(), gold_config: GoldConfig = GoldConfig(),
        label: str = "baseline") -> DataFrame:
    """Landing CSV files -> bronze CSV -> silver Parquet by day -> registered gold tables.

    Each layer is written in full, replacing the last run, and read back from
    storage by the next, so a failed layer stops the job before later layers
    are written.  Every layer appends its step durations to the run log under
    ``lake_root``.  Returns ``(table_name, rows)`` for every written table.
    """
    paths = lake_paths(lake_root)
    ingest(spark, landing, paths["bronze"], run_log=paths["run_log"], label=label)
    run_silver(spark, read_bronze(spark, paths["bronze"]), paths["silver"], refine_config,
               run_log=paths["run_log"], label=label)
    silver = read_silver(spark, paths["silver"])
    gold = publish(spark, silver, paths["gold"], gold_config,
                   database_location=paths["catalog"], run_log=paths["run_log"], label=label)
    layers = row_counts({
        "bronze_events": read_bronze(spark, paths["bronze"]),
        "silver_events": read_silver(spark, paths["silver"]),
    })
    return layers.unionByName(gold)
