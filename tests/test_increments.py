"""Silver built landing by landing against a full refinement of everything landed so far."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from clicklake.config import RefineConfig
from clicklake.operators.stats import median_of, value_at
from clicklake.plans import increments
from clicklake.plans.gold import gold_frames
from clicklake.plans.gold_increments import refresh_gold
from clicklake.plans.quarantine import account_for
from clicklake.plans.silver import read_silver, refine
from clicklake.queries import source
from clicklake.schemas import RAW_COLUMNS, text_schema
from clicklake.sources.versions import read_version
from tests.conftest import data_dir


def rows_of(df):
    return sorted(map(repr, df.drop("ingestion_ts").collect()))


def files(folder) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def event(time: str, price: str | None = "10.0", user: int = 1, kind: str = "view") -> tuple:
    return (f"2024-10-{time}", kind, "1000001", "7", None, "acme", price, str(user), "s")


# Made-up landings that reverse the price policy again and again.
LANDINGS = [
    # A user's sessions on three days; no price is missing.
    [event("01 10:00:00 UTC"), event("02 10:00:00 UTC"), event("03 10:00:00 UTC"), event("05 09:00:00 UTC", user=2)] * 6,
    # A late session on day 1 renumbers later days; a missing price, under 5%, is dropped, and is all of day 4.
    [event("01 20:00:00 UTC"), event("02 10:00:00 UTC"), event("04 10:00:00 UTC", None)],
    # Many missing prices: all are filled, the dropped one returns, one equals a priced row and merges.
    [event(f"03 {h:02}:00:00 UTC", None, 3) for h in range(9)] + [event("02 10:00:00 UTC", None)],
    # Only repeats, and rows that silver leaves out.
    [event("01 10:00:00 UTC"), event("not a time"), event("02 11:00:00 UTC", user="n/a")],
    # So many priced rows that filled ones go again; one late row joins two sessions over midnight.
    [event(f"06 10:{m:02}:{s:02} UTC", user=4) for m in range(60) for s in range(0, 60, 10)]
    + [event("01 23:50:00 UTC", user=5), event("02 00:40:00 UTC", user=5)],
    [event("02 00:15:00 UTC", user=5)],
]


@pytest.fixture
def landings(spark):
    return [spark.createDataFrame(rows, text_schema(RAW_COLUMNS)) for rows in LANDINGS]


def test_every_landing_leaves_what_a_full_refinement_gives(spark, landings, tmp_path):
    silver, state, gold = (str(tmp_path / name) for name in ("silver", "state", "gold"))
    config = RefineConfig(rows_per_bucket=50)  # user 4 has a busy day
    so_far, policies = None, []
    for number, landed in enumerate(landings, 1):
        before = files(silver)
        days = increments.add_landing(spark, landed, date(2024, 10, 10 + number), silver, state, config)
        so_far = landed if so_far is None else so_far.unionByName(landed)
        assert rows_of(read_silver(spark, silver)) == rows_of(refine(so_far, config).select(*read_silver(spark, silver).columns))
        untouched = {f for f in before if f.split("event_date=")[1][:10] not in map(str, days)}
        assert untouched <= files(silver)
        policies.append(max(spark.read.parquet(f"{state}/runs").collect(), key=lambda r: r.landed_on).policy)
        if number == 4:
            assert days == []
        if number != 2:  # the next publication makes up for the one left out
            refresh_gold(spark, silver, state, gold, date(2024, 10, 10 + number))
            for name, table in gold_frames(read_silver(spark, silver)).items():
                assert rows_of(read_version(spark, gold, name, f"2024-10-{10 + number}")) == rows_of(table)
    assert policies == ["keep", "drop", "impute", "impute", "drop", "drop"]


def test_a_landing_works_out_only_the_users_that_it_changes(spark, tmp_path):
    silver, state = str(tmp_path / "silver"), str(tmp_path / "state")
    # Made-up events: user 1 gets a late session, which renumbers the next day; user 2 only shares the days.
    first = [event(f"0{day} 10:00:00 UTC", user=user) for day in (1, 2) for user in (1, 2)]
    for day, rows in ((11, first), (12, [event("01 20:00:00 UTC")])):
        landed = spark.createDataFrame(rows, text_schema(RAW_COLUMNS))
        increments.add_landing(spark, landed, date(2024, 10, day), silver, state, ingested_at=f"2024-10-{day} 00:00:00")
    found = read_silver(spark, silver).select("session_id", "event_date", F.dayofmonth("ingestion_ts").alias("run"))
    assert sorted((r.session_id, r.event_date.day, r.run) for r in found.collect()) == [
        ("1_1", 1, 12), ("1_2", 1, 12), ("1_3", 2, 12), ("2_1", 1, 11), ("2_2", 2, 11)
    ]


@pytest.mark.parametrize("again", [True, False])
def test_a_failed_run_is_made_good_by_the_next(spark, landings, tmp_path, monkeypatch, again):
    silver, state = str(tmp_path / "silver"), str(tmp_path / "state")
    increments.add_landing(spark, landings[0], date(2024, 10, 11), silver, state)
    plain, written = increments.replace_days, []

    def fail_halfway(df, path, *rest):
        if written:
            raise OSError("storage is gone")
        written.append(path)
        plain(df.filter("event_date < '2024-10-03'"), path)

    monkeypatch.setattr(increments, "replace_days", fail_halfway)
    with pytest.raises(OSError):
        increments.add_landing(spark, landings[1], date(2024, 10, 12), silver, state)
    monkeypatch.setattr(increments, "replace_days", plain)
    landed = landings[0].unionByName(landings[1])
    if again:
        for day, raw in ((12, landings[1]), (12, landings[1]), (11, landings[0])):
            increments.add_landing(spark, raw, date(2024, 10, day), silver, state)
    else:
        landed = landed.unionByName(landings[3])
        increments.add_landing(spark, landings[3], date(2024, 10, 13), silver, state)
    found = read_silver(spark, silver)
    assert rows_of(found) == rows_of(refine(landed).select(*found.columns))


def test_daily_landings_equal_a_full_refinement(spark, tmp_path):
    landings = source(spark, data_dir("sf0.001"), "daily_landings")
    silver, state = str(tmp_path / "silver"), str(tmp_path / "state")
    for day in sorted(r.landed_on for r in landings.select("landed_on").distinct().collect()):
        increments.add_landing(spark, landings.filter(F.col("landed_on") == day).select(*RAW_COLUMNS), day, silver, state)
        found = read_silver(spark, silver)
        so_far = landings.filter(F.col("landed_on") <= day).select(*RAW_COLUMNS)
        assert rows_of(found) == rows_of(refine(so_far).select(*found.columns))


def test_the_value_at_every_rank_is_exact(spark):
    values = [round((i * 37 % 101) ** 3 / 7, 2) for i in range(600)] + [5.5] * 500 + [-1e300, 1e300]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "price double")
    counts = df.filter("price is not null and not isnan(price)").groupBy(F.col("price").alias("value")).agg(F.count("*").alias("rows"))
    for rank in (1, 2, 300, 700, len(values)):
        assert value_at(counts, rank, ranges=5) == sorted(values)[rank - 1]
    assert tuple(median_of(df, rel_error=0).first()) == (sorted(values)[(len(values) + 1) // 2 - 1], len(values))
    assert tuple(median_of(df.limit(0), rel_error=0).first()) == (None, 0)


def test_every_landed_row_is_accounted_for(spark, landings):
    dated = None
    for number, landed in enumerate(landings, 1):
        landed = landed.withColumn("landed_on", F.lit(date(2024, 10, 10 + number)))
        dated = landed if dated is None else dated.unionByName(landed)
    found = [(r.landed_on.day, r.landed, r.unreadable, r.unpriced, r.repeats, r.kept)
             for r in account_for(dated).orderBy("landed_on").collect()]
    assert found == [(11, 24, 0, 0, 20, 4), (12, 3, 0, 1, 1, 1), (13, 10, 0, 10, 0, 0),
                     (14, 3, 2, 0, 1, 0), (15, 362, 0, 0, 0, 362), (16, 1, 0, 0, 0, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_accounts_add_up(spark, scale):
    landings = source(spark, data_dir(scale), "daily_landings")
    report = account_for(landings).collect()
    assert {r.landed_on: r.landed for r in report} == {r.landed_on: r["count"] for r in landings.groupBy("landed_on").count().collect()}
    assert all(r.landed == r.unreadable + r.unpriced + r.repeats + r.kept for r in report)
    assert sum(r.kept for r in report) == refine(landings.select(*RAW_COLUMNS)).count()
