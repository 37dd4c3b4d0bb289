"""Live tables stay complete while they are replaced; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicklake.plans import gold
from clicklake.queries import source
from clicklake.sources import versions
from clicklake.sources.parquet import write_table
from clicklake.streaming.sinks import complete_to_table, read_live
from tests.conftest import data_dir


def test_a_failed_version_is_never_seen(spark, tmp_path):
    root = str(tmp_path / "tables")
    with pytest.raises(FileNotFoundError):
        versions.read_version(spark, root, "a")
    versions.publish_version(spark, root, {"a": spark.range(3), "b": spark.range(4)}, "monday")
    with pytest.raises(Exception, match="broken"):
        broken = spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id"))
        versions.publish_version(spark, root, {"a": spark.range(5), "b": broken})
    count = lambda name, label=None: versions.read_version(spark, root, name, label).count()
    assert (count("a"), count("b")) == (3, 4)
    versions.publish_version(spark, root, {"a": spark.range(6), "b": spark.range(7)}, "tuesday")
    assert (count("a"), count("b"), count("a", "monday")) == (6, 7, 3)
    versions.publish_version(spark, root, {"a": spark.range(8)}, "monday")
    assert count("a", "monday") == 8


def test_gold_readers_see_the_last_publication_until_the_next_is_complete(spark, tmp_path, monkeypatch):
    root, seen = str(tmp_path / "gold"), []
    events = source(spark, data_dir("sf0.001"), "refined_events")
    config = gold.GoldConfig(database="live_gold")
    publish = lambda df: gold.publish(spark, df, root, config, database_location=str(tmp_path / "catalog")).collect()
    publish(events.filter("event_type = 'view'"))

    def watched(df, path, *rest):
        done = write_table(df, path, *rest)
        seen.append(versions.read_version(spark, root, "gold_funnel").count())
        seen.append(spark.table("live_gold.gold_funnel").count())
        return done

    monkeypatch.setattr(gold, "write_table", watched)
    publish(events)
    assert seen == [1] * 6
    after = spark.table("live_gold.gold_funnel").count()
    assert after == versions.read_version(spark, root, "gold_funnel").count() > 1


def test_a_live_stream_table_can_be_read_between_batches(spark, tmp_path):
    folder, live = str(tmp_path / "in"), str(tmp_path / "live")
    for n in range(1, 6):
        spark.range(n).write.mode("append").parquet(folder)
        stream = spark.readStream.schema("id long").parquet(folder).groupBy("id").count()
        complete_to_table(stream, live, str(tmp_path / "progress"), keep=1).awaitTermination()
        assert {r.id: r["count"] for r in read_live(spark, live).collect()} == {i: n - i for i in range(n)}
    assert versions.versions(spark, live).count() == 5
