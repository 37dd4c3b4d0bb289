"""Small cases with results worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from datetime import datetime

import pytest

from clicklake.functions import parse_utc_time, to_double, to_long
from clicklake.functions.numeric import money_total
from clicklake.operators import quality, shoppers
from clicklake.plans.quarantine import set_aside
from clicklake.schemas import RAW_COLUMNS, text_schema
from clicklake.sources.parquet import clear

EVENT = "user_id long, product_id long, session_id string, event_type string, event_time timestamp, price double"


def at(day: int, hour: int = 12) -> datetime:
    return datetime(2024, 10, day, hour)


@pytest.mark.parametrize("prices, total", [
    ([0.1, 0.2, 0.005], 0.31),
    ([1e25, 2.5], 1e25),
    ([float("inf"), 3.0], math.inf),
    ([float("nan"), 1e25], math.nan),
    ([None], None),
])
def test_money_totals_of_any_size(spark, prices, total):
    got = spark.createDataFrame([(p,) for p in prices], "price double").agg(money_total("price").alias("t")).first().t
    assert got == total or (total is not None and math.isnan(total) and math.isnan(got))


def test_values_followed_by_a_line_break_are_unreadable(spark):
    row = spark.createDataFrame([("12\n", "1.5\n", "2024-10-05 10:00:00\n")], "a string, b string, c string")
    assert tuple(row.select(to_long("a"), to_double("b"), parse_utc_time("c")).first()) == (None, None, None)


def test_quality_report_counts_each_violation(spark):
    rows = [
        (None, "view", 4.0, 7, "7_1"),
        (at(3), "cart", 0.0, 7, None),
        (at(3), "cart", -2.0, 7, "7_1"),
        (at(4), "wishlist", 1.0, None, "7_1"),
        (at(5), "purchase", float("nan"), 7, "7_2"),
    ]
    df = spark.createDataFrame(
        rows, "event_time timestamp, event_type string, price double, user_id long, session_id string"
    )
    found = {r.check: (r.violations, r.passed) for r in quality.quality_report(df).collect()}
    by_kind = {name.partition(":")[0]: [] for name in found}
    for name, result in found.items():
        by_kind[name.partition(":")[0]].append(result)
    assert found["positive:price"] == (2, False)
    assert found["accepted:event_type"] == (1, False)
    assert found["not_null:event_type"] == (0, True)
    assert [found[f"not_null:{c}"] for c in ("event_time", "user_id", "session_id")] == [(1, False)] * 3
    assert [passed for name, (_, passed) in found.items() if "monotonic" in name] == [False]  # 2 carts, 1 view


def test_carts_are_abandoned_until_bought(spark):
    rows = [
        (1, 10, "a", "purchase", at(1), 5.0), (1, 10, "a", "cart", at(2), 5.0), (1, 10, "a", "cart", at(2), 6.0),
        (2, 10, "b", "cart", at(2), 5.0), (2, 10, "b", "purchase", at(2), 5.0),
        (3, None, "c", "cart", at(2), 5.0), (3, 11, "c", "view", at(3), 5.0),
    ]
    found = shoppers.abandoned_carts(spark.createDataFrame(rows, EVENT)).collect()
    assert [tuple(r) for r in found] == [(1, 10, at(2), 6.0)]


def test_retention_by_week_of_first_visit(spark):
    # 2024-10-07 is a Monday
    days = [(1, 6), (1, 7), (2, 1), (3, 8), (3, 22), (3, 23)]
    df = spark.createDataFrame([(u, 1, "s", "view", at(d), 1.0) for u, d in days], EVENT)
    found = {(str(r.cohort_week), r.week): (r.users, r.retention_pct) for r in shoppers.cohort_retention(df).collect()}
    assert found == {
        ("2024-09-30", 0): (2, 100.0), ("2024-09-30", 1): (1, 50.0),
        ("2024-10-07", 0): (1, 100.0), ("2024-10-07", 2): (1, 100.0),
    }


def test_products_viewed_in_the_same_sessions(spark):
    views = [("s", 1), ("s", 2), ("s", 2), ("s", 3), ("t", 1), ("t", 3), ("u", 4)]
    df = spark.createDataFrame([(1, p, s, "view", at(1), 1.0) for s, p in views], EVENT)
    found = sorted(tuple(r) for r in shoppers.related_products(df, keep=1).collect())
    assert found == [(1, 1, 3, 2), (2, 1, 1, 1), (3, 1, 1, 2)]


@pytest.mark.parametrize("per_block", [1, 7, 1000])
def test_large_sessions_are_split_without_losing_a_pair(spark, per_block):
    seen = {("large", p) for p in range(60)} | {(f"s{i}", (i * k) % 50) for i in range(30) for k in (1, 2, 5)}
    pairs = shoppers.product_pairs(spark.createDataFrame(sorted(seen), "session_id string, product_id long"), per_block)
    expected = Counter((a, b) for s, a in seen for t, b in seen if s == t and a < b)
    assert Counter(map(tuple, pairs.collect())) == expected


def test_unreadable_rows_are_set_aside_as_given(spark, tmp_path):
    good = ("2024-10-05 10:00:00 UTC", "view", "1", "2", None, None, "3.5", "7", "s")
    bad = (" yesterday ", "view", "1", "2", None, None, None, "n/a", "s")
    raw = spark.createDataFrame([good, good, bad], text_schema(RAW_COLUMNS))
    counts = set_aside(spark, raw, str(tmp_path / "aside"))
    assert counts == {"read": 3, "kept": 2, "set_aside": 1}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "aside")).collect()] == [(*bad, "event_time,user_id")]
