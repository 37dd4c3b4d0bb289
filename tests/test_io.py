"""CSV, Parquet and catalog round trips on small files built by the tests (made-up rows)."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from clicklake.schemas import RAW_COLUMNS
from clicklake.sources.catalog import register_tables, table_row_counts
from clicklake.sources.parquet import partition_counts, read_table, write_table

HEADER = ",".join(RAW_COLUMNS)


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
SWAPPED = HEADER.replace("category_code,brand", "brand,category_code")


def _write(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines) + newline)


def _landing(tmp_path):
    folder = str(tmp_path / "landing")
    _write(folder, "a.csv", [
        "﻿" + HEADER.upper(),
        '2024-10-01 10:00:00 UTC,view,1,2,"x.y",acme,5.00,7,s1',
        '2024-10-01 10:01:00 UTC,cart,1,2,x.y," o""brien , co ",5.00,7,s1',
        "2024-10-01 10:02:00 UTC,view,1,2,x.y,acme,5.00",
        "",
        "2024-10-01 10:03:00 UTC,view,1,2,x.y,acme,5.00,7,s1,extra",
    ])
    _write(folder, "b.csv", [
        SWAPPED,
        "2024-10-02 10:00:00 UTC,purchase,3,4,zeta,b.c,9.99,8,s2",
        ",,,,,,,,",
    ], newline="\r\n")
    return folder


def test_partitioned_overwrite_replaces_the_whole_dataset(spark, tmp_path):
    out = str(tmp_path / "silver")
    df = spark.createDataFrame([("2024-09-30", 1), ("2024-10-01", 2), ("2024-10-01", 3)],
                               "d string, v long").withColumn("event_date", F.to_date("d"))
    write_table(df.withColumn("kind", F.lit("old")), out, partition_by=["kind"])
    write_table(df, out, partition_by=["event_date"])
    entries = sorted(e for e in os.listdir(out) if not e.startswith(("_", ".")))
    assert entries == ["event_date=2024-09-30", "event_date=2024-10-01"]
    counts = {str(r.event_date): r.rows for r in partition_counts(spark, out).collect()}
    assert counts == {"2024-09-30": 1, "2024-10-01": 2}
    assert read_table(spark, out).schema["event_date"].dataType.typeName() == "date"


def test_registration_twice_shows_every_partition_and_keeps_files(spark, tmp_path):
    df = spark.createDataFrame([(1, "2024-10-01"), (2, "2024-10-02")], "v long, d string") \
        .withColumn("event_date", F.to_date("d"))
    paths = {
        "flat_t": write_table(df, str(tmp_path / "flat")),
        "by_day_t": write_table(df, str(tmp_path / "by_day"), partition_by=["event_date"]),
    }
    for _ in range(2):
        names = register_tables(spark, "io_test_db", paths, partitioned=["by_day_t"],
                                location=str(tmp_path / "catalog"))
    assert names == ["flat_t", "by_day_t"]
    counts = {r.table_name: r.rows for r in table_row_counts(spark, "io_test_db", names).collect()}
    assert counts == {"flat_t": 2, "by_day_t": 2}
    spark.sql("DROP TABLE io_test_db.flat_t")
    assert read_table(spark, paths["flat_t"]).count() == 2


def test_day_range_read_prunes_partitions(spark, tmp_path):
    from clicklake.sources.parquet import read_days

    df = spark.createDataFrame([(i, f"2024-10-{d:02d}") for i, d in enumerate([1, 2, 2, 3, 5])],
                               "v long, d string").withColumn("event_date", F.to_date("d"))
    path = write_table(df, str(tmp_path / "days"), partition_by=["event_date"])
    picked = read_days(spark, path, "2024-10-02", "2024-10-03")
    assert sorted(r.v for r in picked.collect()) == [1, 2, 3]
    assert "PartitionFilters: [isnotnull(event_date" in _plan(picked)
