"""Gold kept up to date landing by landing from the silver days that changed.

Counts and revenue add up over days; distinct users and sessions don't.  So for
every event day three small tables are kept from which the gold tables follow:
who did what in which session, the parts of each product's, brand's and
category's performance, and the activity by hour.  Only the days that silver
rewrote are summarised again.  The gold tables of each landing are published
together as a version named after its day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.config import GoldConfig
from clicklake.operators.analytics import performance_of, performance_parts, with_conversion
from clicklake.plans.increments import RUNS
from clicklake.plans.silver import read_silver
from clicklake.sources.parquet import read_if_any, replace_days
from clicklake.sources.versions import publish_version, versions


def _summaries(silver: DataFrame, config: GoldConfig) -> dict[str, DataFrame]:
    """What the gold tables need to know of each event day."""
    return {
        "visitors": silver.groupBy("event_date", "event_type", "user_id", "session_id").agg(
            F.count("*").alias("events")
        ),
        "performance": performance_parts(silver, config.dimensions, ["event_date"]),
        "activity": silver.groupBy(
            "event_date", F.date_format("event_time", "E").alias("dow"), F.hour("event_time").alias("hour"), "event_type"
        ).agg(F.count("*").alias("events")),
    }


def _gold_of(days: dict[str, DataFrame], config: GoldConfig) -> dict[str, DataFrame]:
    """The three gold tables from the summaries of all days."""
    # a session belongs to one user, so one shuffle by user serves to count both
    sessions = days["visitors"].repartition("user_id").groupBy("event_type", "user_id", "session_id").agg(
        F.sum("events").alias("events")
    )
    users = sessions.groupBy("event_type", "user_id").agg(
        F.sum("events").alias("events"), F.count("session_id").alias("sessions")
    )
    funnel = users.groupBy("event_type").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users"), F.sum("sessions").alias("sessions")
    )
    added = [F.sum(c).alias(c) for c in ("exact", "huge", "purchases", "views")]
    totals = days["performance"].groupBy("dimension", "value").agg(*added, F.max("has_nan").alias("has_nan"))
    activity = days["activity"].groupBy("dow", "hour", "event_type").agg(F.sum("events").alias("events"))
    return {
        "gold_funnel": with_conversion(funnel, config.stages),
        "gold_top_products": performance_of(totals),
        "gold_temporal": activity.orderBy("dow", "hour", "event_type"),
    }


def refresh_gold(spark: SparkSession, silver: str, state: str, gold_root: str, landed_on: date,
                 config: GoldConfig = GoldConfig()) -> dict[str, str]:
    """Publish the gold tables as they are after the landing of ``landed_on``; return their paths.

    ``silver`` and ``state`` are those of ``add_landing``, which must have run for
    that day.  Reads the silver days rewritten by this landing, and by earlier ones whose
    gold was never published.  The tables equal ``gold_frames`` over all of silver.
    ``read_version`` with the day as label gives them back, also later.
    """
    published = {row.label for row in versions(spark, gold_root).select("label").distinct().collect()}
    runs = read_if_any(spark, f"{state}/runs", RUNS).collect()
    days = {day for r in runs if r.landed_on == landed_on or str(r.landed_on) not in published for day in r.days}
    changed = read_silver(spark, silver).filter(F.col("event_date").isin(days))
    emptied = days - {row.event_date for row in changed.select("event_date").distinct().collect()}
    stored = {}
    for name, summary in _summaries(changed, config).items():
        path = f"{state}/gold_{name}"
        replace_days(summary.hint("rebalance", "event_date"), path, emptied)
        kept = [f for f in summary.schema if f.name != "event_date"]
        stored[name] = read_if_any(spark, path, T.StructType([*kept, summary.schema["event_date"]]))
    return publish_version(spark, gold_root, _gold_of(stored, config), str(landed_on))
