"""Randomized comparisons with plain-Python versions of the same rules (made-up events)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from clicklake.functions import half_up_ratio, money_total
from clicklake.operators import sessions

START = datetime(2024, 10, 1, 23, 0, 0)
STEPS = [0, 0, 1, 59, 1799, 1800, 1801, 3600, 7200, 86400]


def _random_events(seed: int, users: int = 120):
    rng = random.Random(seed)
    rows = []
    for user in range(1, users + 1):
        t = START + timedelta(seconds=rng.randrange(0, 200000))
        for _ in range(rng.randrange(1, 40)):
            rows.append((user, t))
            t += timedelta(seconds=rng.choice(STEPS))
    rng.shuffle(rows)
    return rows


def _brute_sessions(rows, gap=1800):
    by_user: dict[int, list[datetime]] = {}
    for user, t in rows:
        by_user.setdefault(user, []).append(t)
    out = []
    for user, times in by_user.items():
        n, prev = 0, None
        for t in sorted(times):
            if prev is None or (t - prev).total_seconds() > gap:
                n += 1
            out.append((user, t, f"{user}_{n}"))
            prev = t
    return sorted(out)


def _brute_gaps(rows):
    by_user: dict[int, list[datetime]] = {}
    for user, t in rows:
        by_user.setdefault(user, []).append(t)
    out = []
    for user, times in by_user.items():
        prev = None
        for t in sorted(times):
            out.append((user, t, None if prev is None else int((t - prev).total_seconds())))
            prev = t
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed,bucket_seconds,rows_per_bucket", [
    (1, 86400, None), (2, 3600, None), (3, 60, None), (4, 86400, 3), (5, 600, 2), (6, 86400, 1), (7, 7 * 86400, 5),
])
def test_sessions_and_gaps_match_brute_force(spark, seed, bucket_seconds, rows_per_bucket):
    rows = _random_events(seed)
    df = spark.createDataFrame(rows, "user_id long, event_time timestamp").repartition(5)
    busy = None
    if rows_per_bucket:
        busy = sessions.busy_buckets(df, rows_per_bucket=rows_per_bucket, bucket_seconds=bucket_seconds)
    got = sessions.sessionize(df, bucket_seconds=bucket_seconds, busy=busy).collect()
    assert sorted(tuple(r) for r in got) == _brute_sessions(rows)
    gaps = sessions.with_gaps(df, bucket_seconds=bucket_seconds, busy=busy).collect()
    assert sorted((tuple(r) for r in gaps), key=repr) == _brute_gaps(rows)


def test_half_up_ratio_matches_decimal_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(0, 5000), rng.randrange(1, 400)) for _ in range(3000)]
    pairs += [(1, 8), (1, 3), (2, 3), (5, 40), (0, 7), (123, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", half_up_ratio("n", "d", 100, 2).alias("r")).collect()
    for n, d, r in got:
        want = (Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert Decimal(str(r)) == want, (n, d, r, want)


def test_half_up_ratio_of_signed_decimals(spark):
    rng = random.Random(11)
    rows = [(round(rng.uniform(-500, 500), 2), round(rng.uniform(0.01, 500), 2)) for _ in range(2000)]
    rows += [(0.05, 100.0), (-0.05, 100.0), (1.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = df.select("a", "b", half_up_ratio("a", "b", 100, 1).alias("r")).collect()
    for a, b, r in got:
        if b == 0:
            assert r is None
            continue
        q = Decimal(str(a)) * 100 / Decimal(str(b))
        want = q.copy_abs().quantize(Decimal("0.1"), rounding=ROUND_HALF_UP) * (-1 if q < 0 else 1)
        assert Decimal(str(r)) == want, (a, b, r, want)


def test_money_total_is_exact_and_nan_aware(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.uniform(0, 999), 2)) for g in range(50) for _ in range(rng.randrange(1, 60))]
    rows += [(99, float("nan")), (99, 1.0), (98, None)]
    df = spark.createDataFrame(rows, "g long, p double")
    got = {r.g: r.t for r in df.groupBy("g").agg(money_total("p").alias("t")).collect()}
    for g in range(50):
        want = sum(Decimal(str(p)) for gg, p in rows if gg == g)
        assert Decimal(str(got[g])) == want.quantize(Decimal("0.01"))
    assert got[99] != got[99]
    assert got[98] is None


def _py_long(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not body.isascii() or not body.isdigit():
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def _py_double(text):
    import math
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _py_time(text):
    """The written rule: trimmed, one ' UTC' dropped, exact shape, a real proleptic second."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if t.endswith(" UTC"):
        t = t[:-4]
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", t)
    if not m:
        return None
    y, mo, d, h, mi, sec = map(int, m.groups())
    leap = y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)
    days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    if not (1 <= mo <= 12 and 1 <= d <= days[mo - 1] and h < 24 and mi < 60 and sec < 60):
        return None
    return t


def _random_number_texts(rng, n):
    parts = ["0", "7", "12", "007", "1234567", "9223372036854775807", "9223372036854775808",
             "-", "+", ".", ".5", "e", "E3", "e-2", ",50", " ", "  ", "NaN", "Infinity", "1e999",
             "n/a", "x", "٣"]
    return [None] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 4)))
                     for _ in range(n)]


def _random_time_texts(rng, n):
    out = [None, "", " UTC"]
    for _ in range(n):
        y, mo, d = rng.choice([2024, 2023, 1999, 0]), rng.randrange(0, 14), rng.randrange(0, 33)
        h, mi, s = rng.randrange(0, 26), rng.randrange(0, 61), rng.randrange(0, 62)
        body = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
        body = rng.choice([body, body.replace(" ", "T") + "Z", body + ".5", body[:-1]])
        out.append(rng.choice(["", " "]) + body + rng.choice(["", " UTC", " CET", " UTC UTC"])
                   + rng.choice(["", " "]))
    return out


def test_number_parsing_matches_the_written_rules(spark):
    from clicklake.functions import to_double, to_long

    rng = random.Random(5)
    texts = _random_number_texts(rng, 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for t, got_long, got_double in df.select("t", to_long("t"), to_double("t")).collect():
        assert got_long == _py_long(t), t
        assert got_double == _py_double(t), t


def test_time_parsing_matches_the_written_rule(spark):
    from clicklake.functions import parse_utc_time

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rng = random.Random(9)
    texts = _random_time_texts(rng, 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", F.date_format(parse_utc_time("t"), "yyyy-MM-dd HH:mm:ss").alias("p")).collect()
    for t, got in rows:
        assert got == _py_time(t), t
