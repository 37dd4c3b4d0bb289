"""Physical-plan shape and properties that must hold whatever the data layout."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from clicklake.config import GoldConfig
from clicklake.operators import analytics, cleaning, sessions
from clicklake.plans import gold_increments
from clicklake.plans.silver import refine
from clicklake.queries import source
from tests.conftest import data_dir


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _static_plan(spark, build):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(build())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_python_udfs_anywhere(spark):
    root = data_dir("sf0.001")
    frames = [refine(source(spark, root, "shop_events")),
              analytics.performance(source(spark, root, "refined_events"))]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_silver_reads_and_shuffles_whole_events_once(spark):
    plan = _static_plan(spark, lambda: refine(source(spark, data_dir("sf0.001"), "shop_events")))
    lines = [re.sub(r"#\d+L?", "", ln) for ln in plan.splitlines()]
    full_scan = ("FileScan parquet [event_time,event_type,product_id,category_id,category_code,"
                 "brand,price,user_id,user_session]")
    assert sum(full_scan in ln for ln in lines) == 1
    wide = [i for i, ln in enumerate(lines)
            if "Exchange hashpartitioning(user_id" in ln and "REPARTITION_BY_COL" in ln
            and "user_session" in lines[i + 1]]
    assert len(wide) == 1
    assert not any("BroadcastNestedLoopJoin" in ln or "CartesianProduct" in ln for ln in lines)


def test_funnel_of_summaries_counts_users_and_sessions_without_copying_rows(spark):
    summaries = {
        "visitors": spark.createDataFrame(
            [("view", 1, "1_1", 2), ("view", 1, "1_1", 1), ("view", 1, "1_2", 1), ("view", 2, "2_1", 1)],
            "event_type string, user_id long, session_id string, events long"),
        "performance": analytics.performance_parts(source(spark, data_dir("sf0.001"), "refined_events")),
        "activity": spark.createDataFrame([], "dow string, hour int, event_type string, events long"),
    }
    funnel = gold_increments._gold_of(summaries, GoldConfig())["gold_funnel"]
    assert [(r.event_type, r.events, r.users, r.sessions) for r in funnel.collect()] == [("view", 5, 2, 3)]
    assert "Expand" not in _static_plan(spark, lambda: gold_increments._gold_of(summaries, GoldConfig())["gold_funnel"])


def test_performance_scans_once_with_pruned_columns(spark):
    plan = _static_plan(spark, lambda: analytics.performance(
        source(spark, data_dir("sf0.001"), "refined_events")))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<event_type:string,product_id:bigint,category_code:string,brand:string,price:double>" in plan \
        or "ReadSchema: struct<event_type:string,product_id:bigint,category_code:string,brand:string,price" in plan
    assert "PushedFilters: [In(event_type" in plan


def _many_users(spark, partitions):
    base = datetime(2024, 10, 1)
    rows = [(u, base + timedelta(seconds=(i * i * 37 + u * 911) % 20000))
            for u in range(1, 6) for i in range(60)]
    rows += [(3, base + timedelta(seconds=500))] * 3  # tied repeats
    return spark.createDataFrame(rows, "user_id long, event_time timestamp").repartition(partitions)


def test_sessions_ignore_partitioning_and_agree_with_session_windows(spark):
    a = _many_users(spark, 1)
    b = _many_users(spark, 7).orderBy(F.rand(3))
    ids_a = sorted(map(tuple, sessions.sessionize(a).collect()))
    ids_b = sorted(map(tuple, sessions.sessionize(b, bucket_seconds=600).collect()))
    assert ids_a == ids_b
    ours = sessions.sessionize(a).select("session_id").distinct().count()
    windows = a.groupBy("user_id", F.session_window("event_time", "1800 seconds")).count().count()
    assert ours == windows


def test_dedup_is_idempotent(spark):
    raw = source(spark, data_dir("odd"), "shop_events")
    once = cleaning.deduplicate(raw)
    assert cleaning.deduplicate(once).count() == once.count()


def test_purchases_per_dimension_sum_to_all_purchases(spark):
    events = source(spark, data_dir("odd"), "refined_events")
    purchases = events.filter(F.col("event_type") == "purchase").count()
    perf = analytics.performance(events)
    sums = {r.dimension: r.n for r in perf.groupBy("dimension").agg(F.sum("purchases").alias("n")).collect()}
    assert sums == {"product": purchases, "brand": purchases, "category": purchases}


def test_silver_is_the_same_when_heavy_users_get_short_buckets(spark):
    from clicklake.config import RefineConfig

    raw = source(spark, data_dir("sf0.001"), "shop_events")
    plain = refine(raw, RefineConfig(rows_per_bucket=10**12), ingested_at="2024-11-02 00:00:00")
    split = refine(raw, RefineConfig(rows_per_bucket=3), ingested_at="2024-11-02 00:00:00")
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, split.collect()))


def test_many_busy_users_and_a_burst_fill_no_bucket(spark):
    """200 heavy users, one with half of its events in one hour: every bucket stays below the target."""
    target = 40
    events = spark.range(200 * 300).select(
        (F.col("id") % 200).alias("user_id"),
        F.timestamp_seconds(
            1727740800 + F.when((F.col("id") % 200 == 7) & (F.col("id") % 400 == 7), 7200 + F.col("id") % 3001)
            .otherwise(F.pmod(F.xxhash64("id"), F.lit(3 * 86400)))
        ).alias("event_time"),
    )
    busy = sessions.busy_buckets(events, rows_per_bucket=target)
    assert busy.select("user_id").distinct().count() == 200
    buckets = sessions.add_time_bucket(events, busy=busy).groupBy("user_id", sessions.BUCKET).count()
    assert buckets.agg(F.max("count")).first()[0] <= target
    assert sorted(map(tuple, sessions.sessionize(events, busy=busy).collect())) == \
        sorted(map(tuple, sessions.sessionize(events).collect()))


def test_only_busy_buckets_are_cut(spark):
    base = datetime(2024, 10, 1)
    rows = [(1, base + timedelta(seconds=i)) for i in range(400)]          # busy for minutes
    rows += [(2, base + timedelta(days=i % 30, seconds=i)) for i in range(300)]  # spread out
    rows += [(3, base + timedelta(days=1))] * 500                          # a single moment
    df = spark.createDataFrame(rows, "user_id long, event_time timestamp")
    parts = {(r[0], r[1]): r[2] for r in sessions.busy_buckets(df, rows_per_bucket=100).collect()}
    start = 1727740800
    assert parts == {(1, start): 21, (3, start + 86400): 1}
    assert sessions.busy_buckets(df, rows_per_bucket=1000) is None
    assert sessions.busy_buckets(df.limit(0)) is None


def test_rebalanced_silver_write_keeps_rows_and_writes_fewer_files(spark, tmp_path):
    import os

    from clicklake.config import RefineConfig
    from clicklake.plans.silver import run_silver
    from clicklake.sources.parquet import read_table

    raw = source(spark, data_dir("sf0.001"), "shop_events")
    counts = {}
    for flag in (False, True):
        out = str(tmp_path / f"silver_{flag}")
        run_silver(spark, raw, out, RefineConfig(rebalance_by_day=flag),
                   ingested_at="2024-11-02 00:00:00")
        files = sum(f.endswith(".parquet") for _, _, fs in os.walk(out) for f in fs)
        rows = sorted(map(repr, read_table(spark, out).collect()))
        counts[flag] = (files, rows)
    assert counts[True][1] == counts[False][1]
    assert counts[True][0] <= counts[False][0]
