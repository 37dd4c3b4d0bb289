"""Queries whose median may be any value in a rank band, checked against brute force."""

from __future__ import annotations

from collections import Counter

import pytest

from clicklake.queries import cleaning
from clicklake.queries.sql import REQUIRED_SHOP_EVENTS
from tests.compare import duck_rows, rows_of
from tests.conftest import data_dir, duck_for


def _in_band(values: list[float], m: float, rel: float = 0.01) -> bool:
    """True when some rank of ``m`` (1-based) among ``values`` is within rel*n of n/2."""
    n = len(values)
    below = sum(1 for v in values if v < m)
    upto = sum(1 for v in values if v <= m)
    return upto > below and any(abs(r - n / 2) <= rel * n for r in range(below + 1, upto + 1))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_median_is_an_observed_price_in_the_band(spark, scale):
    con = duck_for(scale)
    prices = [r[0] for r in con.execute(
        "SELECT price FROM refined_events WHERE price IS NOT NULL "
        "AND lower(CAST(price AS VARCHAR)) <> 'nan'").fetchall()]
    row = cleaning.approx_median(spark, data_dir(scale)).first()
    assert row.values == len(prices)
    assert row.median in prices and _in_band(prices, row.median)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_policy_decision_matches_brute_force(spark, scale):
    required = duck_rows(duck_for(scale), REQUIRED_SHOP_EVENTS)
    n = sum(required.values())
    k = sum(c for r, c in required.items() if r[6] is None)
    decision = cleaning.null_policy_decision(spark, data_dir(scale)).first()
    expected = "keep" if k == 0 else ("drop" if k / n < 0.05 else "impute")
    assert (decision.rows, decision.nulls, decision.policy) == (n, k, expected)
    assert (decision.fill_value is None) == (expected != "impute")
    adapted = rows_of(cleaning.adaptive_null_policy(spark, data_dir(scale)))
    if expected == "impute":
        _assert_filled_once(required, adapted)
    else:
        assert adapted == Counter({r: c for r, c in required.items() if r[6] is not None})


def _assert_filled_once(required: Counter, got: Counter) -> None:
    present = [r[6] for r, c in required.items() for _ in range(c) if r[6] is not None]
    fills = {r[6] for r in (got - required)}
    if not any(r[6] is None for r in required):
        assert got == required
        return
    assert len(fills) == 1
    m = fills.pop()
    expected = Counter()
    for r, c in required.items():
        expected[r if r[6] is not None else r[:6] + (m,) + r[7:]] += c
    assert got == expected
    assert _in_band(present, m)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_impute_median_fills_every_missing_price_with_one_band_value(spark, scale):
    required = duck_rows(duck_for(scale), REQUIRED_SHOP_EVENTS)
    _assert_filled_once(required, rows_of(cleaning.impute_median(spark, data_dir(scale))))
