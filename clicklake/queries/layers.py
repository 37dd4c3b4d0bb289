"""Layer jobs run over the source tables: silver refinement, gold publication, the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators.analytics import funnel
from clicklake.plans.gold import publish
from clicklake.plans.gold_increments import refresh_gold
from clicklake.plans.increments import add_landing
from clicklake.plans.quarantine import account_for, set_aside
from clicklake.plans.silver import read_silver, refine, run_silver
from clicklake.queries import source
from clicklake.queries.analytics import conversion_sql
from clicklake.queries.sql import SILVER_SHOP_EVENTS
from clicklake.schemas import RAW_COLUMNS, SILVER_COLUMNS, text_schema
from clicklake.sources.parquet import read_table
from clicklake.sources.versions import read_version
from clicklake.workspace import run_dir


def raw_to_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The conversion funnel of the silver events built from the raw shop events."""
    return funnel(refine(source(spark, root, "shop_events")))


RAW_FUNNEL_SQL = conversion_sql(f"""
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions
FROM ({SILVER_SHOP_EVENTS}) AS s GROUP BY event_type
""")


def silver_refine(spark: SparkSession, root: str) -> DataFrame:
    """Silver events refined from the raw shop events, written by day and read back.

    The run writes under a fresh folder of the shared checkpoint location and
    appends its step timings to a run log beside the data.
    """
    out = run_dir(spark, "silver_refine")
    raw = source(spark, root, "shop_events")
    path = run_silver(spark, raw, f"{out}/silver/events", run_log=f"{out}/logs/run_log")
    return read_silver(spark, path).select(*SILVER_COLUMNS)


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw shop events that silver drops for missing or unreadable values, with the columns at fault."""
    path = f"{run_dir(spark, 'quarantine')}/rows"
    set_aside(spark, source(spark, root, "shop_events"), path)
    return read_table(spark, path, None, text_schema([*RAW_COLUMNS, "faults"]))


# Silver rows without the run time (ingestion_ts is the time of the run).
SILVER_EVENTS_SQL = f"""
SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM ({SILVER_SHOP_EVENTS}) AS s
"""


def _gold_rows_sql() -> str:
    from clicklake.queries.analytics import (
        ACTIVITY_BY_TIME_SQL,
        CONVERSION_FUNNEL_SQL,
        STACKED_PERFORMANCE_SQL,
    )

    return f"""
SELECT 'gold_funnel' AS table_name, count(*) AS rows FROM ({CONVERSION_FUNNEL_SQL}) AS f
UNION ALL
SELECT 'gold_top_products', count(*) FROM ({STACKED_PERFORMANCE_SQL}) AS p
UNION ALL
SELECT 'gold_temporal', count(*) FROM ({ACTIVITY_BY_TIME_SQL}) AS t
"""


def gold_publish(spark: SparkSession, root: str) -> DataFrame:
    """Gold tables published from the refined events and registered in database ``gold``."""
    out = run_dir(spark, "gold_publish")
    silver = source(spark, root, "refined_events")
    return publish(spark, silver, f"{out}/gold", database_location=f"{out}/catalog")


# Rows of each published gold table.
GOLD_TABLE_ROWS_SQL = _gold_rows_sql()


def silver_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Silver events built up one landing day at a time, each run refining only what its landing changes."""
    out = run_dir(spark, "silver_incremental")
    landings = source(spark, root, "daily_landings")
    for day in sorted(row.landed_on for row in landings.select("landed_on").distinct().collect()):
        landed = landings.filter(F.col("landed_on") == F.lit(day)).select(*RAW_COLUMNS)
        add_landing(spark, landed, day, f"{out}/silver", f"{out}/state")
    return read_silver(spark, f"{out}/silver").select(*SILVER_COLUMNS)


def gold_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The conversion funnel as published after each landing day, from silver kept up to date day by day."""
    out = run_dir(spark, "gold_incremental")
    landings = source(spark, root, "daily_landings")
    funnels = None
    for day in sorted(row.landed_on for row in landings.select("landed_on").distinct().collect()):
        landed = landings.filter(F.col("landed_on") == F.lit(day)).select(*RAW_COLUMNS)
        add_landing(spark, landed, day, f"{out}/silver", f"{out}/state")
        refresh_gold(spark, f"{out}/silver", f"{out}/state", f"{out}/gold", day)
        funnel_then = read_version(spark, f"{out}/gold", "gold_funnel", str(day))
        dated = funnel_then.select(F.lit(day).alias("landed_on"), "*")
        funnels = dated if funnels is None else funnels.unionByName(dated)
    if funnels is None:  # nothing has landed
        nothing = "landed_on date, event_type string, events long, users long, sessions long, conversion_rate_pct double"
        return spark.createDataFrame([], nothing)
    return funnels


def landing_report(spark: SparkSession, root: str) -> DataFrame:
    """What became of each landing day's rows: kept, unreadable, without a price, or repeats."""
    return account_for(source(spark, root, "daily_landings"))
