"""Edge cases of typing, the price policy, sessions, the funnel, performance and ranking.

All rows are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import types as T

from clicklake.operators import analytics, cleaning, compare, sessions
from clicklake.operators.stats import median_of
from clicklake.plans.silver import refine
from clicklake.schemas import RAW_COLUMNS, TYPED_EVENT_SCHEMA


def test_parse_event_time_accepts_only_the_exact_shape(spark):
    texts = ["2019-11-01 10:00:00 UTC", "2019-11-01 10:00:00", " 2019-11-01 10:00:00 UTC ",
             "2019-02-30 10:00:00", "2019-11-01 10:00:00 CET", "2019-11-01 10:00:00.5",
             "2019-11-01T10:00:00Z", "", None, "2019-11-01 10:00:00 UTC UTC"]
    df = spark.createDataFrame([(t,) for t in texts], "event_time string")
    got = [r.event_time for r in cleaning.parse_time(df).collect()]
    ok = datetime(2019, 11, 1, 10, 0)
    assert got == [ok, ok, ok, None, None, None, None, None, None, None]


def test_cast_columns_rejects_unclean_numbers(spark):
    rows = [(" 12 ", " 1.5 "), ("1.5", "NaN"), ("abc", "12,50"), ("9223372036854775808", "1e999"),
            ("-7", "-3"), ("+8", ""), (None, "0.00")]
    df = spark.createDataFrame(rows, "product_id string, price string")
    got = [tuple(r) for r in cleaning.cast_columns(df, ["product_id"], ["price"]).collect()]
    assert got == [(12, 1.5), (None, None), (None, None), (None, None), (-7, -3.0), (8, None),
                   (None, 0.0)]


def _priced(spark, nulls, rows=100):
    data = [(None if i < nulls else float(i + 1),) for i in range(rows)]
    return spark.createDataFrame(data, "price double")


@pytest.mark.parametrize("nulls,expected_rows,filled", [(0, 100, 0), (4, 96, 0), (5, 100, 5),
                                                        (100, 100, 0)])
def test_price_policy_branches(spark, nulls, expected_rows, filled):
    df = _priced(spark, nulls)
    out = cleaning.resolve_nulls(df).collect()
    assert len(out) == expected_rows
    prices = [r.price for r in out]
    if nulls == 100:
        assert all(p is None for p in prices)
    else:
        assert all(p is not None for p in prices)
    policy, fill = cleaning.decide_price_policy(df)
    assert policy == {0: "keep", 4: "drop", 5: "impute", 100: "impute"}[nulls]
    literal = cleaning.apply_price_policy(df, policy, fill).collect()
    assert sorted(map(repr, literal)) == sorted(map(repr, out))


def test_price_policy_on_empty_input(spark):
    df = spark.createDataFrame([], "price double")
    assert cleaning.resolve_nulls(df).count() == 0
    row = cleaning.price_policy(df).first()
    assert (row.rows, row.nulls, row.null_share, row.policy) == (0, 0, 0.0, "keep")


def test_imputed_median_is_an_observed_value_in_the_rank_band(spark):
    df = _priced(spark, 100, rows=1000)
    present = sorted(float(i + 1) for i in range(100, 1000))
    m = cleaning.price_policy(df).first().fill_value
    assert m in present
    rank = present.index(m) + 1
    assert abs(rank - len(present) / 2) <= 0.01 * len(present)
    filled = cleaning.impute_median(df).collect()
    assert len(filled) == 1000
    assert sum(1 for r in filled if r.price == m) == 100 + present.count(m)


def test_exact_median_is_the_lower_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (None,)], "price double")
    assert tuple(median_of(df, "price", 0.0).first()) == (2.0, 4)
    empty = spark.createDataFrame([], "price double")
    assert tuple(median_of(empty, "price", 0.0).first()) == (None, 0)


def _raw(rows):
    return [dict(zip(RAW_COLUMNS, r)) for r in rows]


def test_silver_merges_rows_differing_only_by_missing_versus_unknown_brand(spark):
    base = ["2024-10-01 10:00:00 UTC", "view", "1", "2", "a.b", None, "5.00", "7", "s"]
    other = list(base)
    other[5] = "unknown"
    df = spark.createDataFrame([tuple(base), tuple(other)], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    out = refine(df).collect()
    assert len(out) == 1 and out[0].brand == "unknown" and out[0].session_id == "7_1"


def _events(spark, times, user=1):
    return spark.createDataFrame([(user, datetime.fromisoformat(t)) for t in times],
                                 "user_id long, event_time timestamp")


def _session_ids(df, **kw):
    return [r.session_id for r in sessions.sessionize(df, **kw).orderBy("event_time", "session_id").collect()]


def test_gap_of_exactly_the_limit_stays_and_one_more_second_splits(spark):
    df = _events(spark, ["2024-10-01 10:00:00", "2024-10-01 10:30:00", "2024-10-01 11:00:01"])
    assert _session_ids(df) == ["1_1", "1_1", "1_2"]


def test_ties_share_a_session_and_sessions_cross_midnight(spark):
    df = _events(spark, ["2024-10-01 08:00:00", "2024-10-01 12:00:00", "2024-10-01 12:00:00",
                         "2024-10-01 23:50:00", "2024-10-02 00:10:00"])
    assert _session_ids(df) == ["1_1", "1_2", "1_2", "1_3", "1_3"]


@pytest.mark.parametrize("bucket_seconds", [60, 600, 3600, 86400])
def test_sessions_do_not_depend_on_the_bucket_length(spark, bucket_seconds):
    times = ["2024-10-01 00:00:00", "2024-10-01 00:29:59", "2024-10-01 00:59:59",
             "2024-10-01 01:30:00", "2024-10-01 02:00:01", "2024-10-01 02:00:01",
             "2024-10-03 09:00:00", "2024-10-03 09:30:00", "2024-10-03 10:00:00"]
    df = _events(spark, times)
    assert _session_ids(df, bucket_seconds=bucket_seconds) == [
        "1_1", "1_1", "1_1", "1_2", "1_3", "1_3", "1_4", "1_4", "1_4"]
    gaps = [r.gap_sec for r in sessions.with_gaps(df, bucket_seconds=bucket_seconds)
            .orderBy("event_time", "gap_sec").collect()]
    assert gaps == [None, 1799, 1800, 1801, 0, 1801, 197999, 1800, 1800]


def _typed(spark, rows):
    full = [(datetime(2024, 10, 1, 10, i % 60), t, p, None, "c", b, price, u, "s", f"{u}_1")
            for i, (t, p, b, price, u) in enumerate(rows)]
    schema = T.StructType(TYPED_EVENT_SCHEMA.fields + [T.StructField("session_id", T.StringType())])
    return spark.createDataFrame(full, schema)


def test_funnel_without_views_and_with_unknown_types(spark):
    df = _typed(spark, [("cart", 1, "b", 1.0, 1), ("purchase", 1, "b", 1.0, 1), ("error", 1, "b", 1.0, 1)])
    rates = {r.event_type: r.conversion_rate_pct for r in analytics.funnel(df).collect()}
    assert rates == {"cart": None, "purchase": None, "error": None}
    df = _typed(spark, [("view", 1, "b", 1.0, 1), ("cart", 1, "b", 1.0, 1), ("cart", 2, "b", 1.0, 2)])
    rates = {r.event_type: r.conversion_rate_pct for r in analytics.funnel(df).collect()}
    assert rates == {"view": 100.0, "cart": 200.0}


def test_rates_round_half_up_exactly(spark):
    # 1 of 8 = 12.5%; 1 of 3 = 33.33%; 2 of 3 = 66.67%
    df = _typed(spark, [("view", 1, "b", 1.0, 1)] * 8 + [("cart", 1, "b", 1.0, 1)])
    assert {r.event_type: r.conversion_rate_pct for r in analytics.funnel(df).collect()}["cart"] == 12.5
    df = _typed(spark, [("view", 1, "b", 1.0, 1)] * 3 + [("cart", 1, "b", 1.0, 1)] * 2
                + [("purchase", 1, "b", 1.0, 1)])
    rates = {r.event_type: r.conversion_rate_pct for r in analytics.funnel(df).collect()}
    assert (rates["cart"], rates["purchase"]) == (66.67, 33.33)


def test_performance_rules_for_views_and_missing_keys(spark):
    df = _typed(spark, [
        ("view", 1, "only_viewed", 5.0, 1),
        ("purchase", 2, "b2", 1.10, 1), ("purchase", 2, "b2", 2.20, 2),
        ("view", None, "b3", 1.0, 1), ("purchase", None, "b3", 3.0, 1),
        ("purchase", 4, "b4", float("nan"), 1), ("view", 4, "b4", 1.0, 1),
    ])
    perf = {(r.dimension, r.value): (r.revenue, r.purchases, r.views)
            for r in analytics.performance(df).collect()}
    assert ("product", "1") not in perf
    assert perf[("product", "2")] == (3.3, 2, None)
    assert perf[("product", None)] == (3.0, 1, None)
    revenue, purchases, views = perf[("product", "4")]
    assert math.isnan(revenue) and (purchases, views) == (1, 1)
    assert perf[("brand", "b3")] == (3.0, 1, 1)


def test_top_k_ties_go_to_the_smaller_value(spark):
    perf = spark.createDataFrame(
        [("brand", "b", 10.0, 1, 1), ("brand", "a", 10.0, 1, 1), ("brand", "c", 5.0, 1, 1),
         ("brand", "n", float("nan"), 1, 1), ("product", "z", 99.0, 1, 1)],
        "dimension string, value string, revenue double, purchases long, views long")
    top = [(r.rank, r.value) for r in analytics.top_by_revenue(perf, "brand", 3).collect()]
    assert top == [(1, "n"), (2, "a"), (3, "b")]


def test_peak_hours_ties_go_to_the_smaller_hour(spark):
    df = spark.createDataFrame([(datetime(2024, 10, 1, h, 0),) for h in (5, 3, 3, 5, 7)],
                               "event_time timestamp")
    assert [(r.rank, r.hour, r.events) for r in analytics.peak_hours(df, 2).collect()] == [
        (1, 3, 2), (2, 5, 2)]


def test_comparison_keeps_the_newest_run_and_handles_zero_baselines(spark):
    log = spark.createDataFrame([
        ("2024-10-01 10:00:00", "j", "baseline", "s1", "10.0"),
        ("2024-10-02 10:00:00", "j", "baseline", "s1", "8.0"),
        ("2024-10-02 10:00:00", "j", "optimized", "s1", "6.0"),
        ("2024-10-02 10:00:00", "j", "baseline", "s2", "0.0"),
        ("2024-10-02 10:00:00", "j", "optimized", "s2", "1.0"),
        ("2024-10-02 10:00:00", "j", "baseline", "TOTAL", "20.0"),
        ("2024-10-02 10:00:00", "j", "optimized", "TOTAL", "20.02"),
        ("2024-10-02 10:00:00", "j", "aqe_on", "s3", "1.0"),
    ], "timestamp string, job string, label string, step string, duration_sec string")
    table = compare.with_gain(compare.pivot_metric(compare.latest(compare.typed_run_log(log))))
    rows = {r.step: (r.baseline, r.optimized, r.gain_pct)
            for r in compare.pin_last(table).orderBy("position").collect()}
    assert rows == {"s1": (8.0, 6.0, 25.0), "s2": (0.0, 1.0, None), "s3": (None, None, None),
                    "TOTAL": (20.0, 20.02, -0.1)}
    order = [r.step for r in compare.pin_last(table).orderBy("position").collect()]
    assert order == ["s1", "s2", "s3", "TOTAL"]
    only_base = compare.pivot_metric(compare.latest(compare.typed_run_log(log)), labels=("baseline",))
    assert "gain_pct" not in compare.with_gain(only_base).columns
