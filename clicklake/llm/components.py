"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.storage import written


def _to_smallest(links: DataFrame, include_larger: bool) -> DataFrame:
    """Links ``(a, b)`` with ``a > b`` moved to the smallest neighbour.

    With ``include_larger`` every node hands its larger neighbours to its
    smallest one, else it hands over its smaller neighbours and itself.
    """
    if include_larger:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    smallest = sides.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = sides.join(smallest, "a")
    if include_larger:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.filter(F.col("a") != F.col("b")).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of ``links``.

    ``links`` has two comparable columns ``a`` and ``b``; order, repeated links
    and links to oneself don't matter.  Nothing reaches the driver but counts.
    """
    links = links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    links = written(spark, links, "links")
    state = None
    while True:
        links = written(spark, _to_smallest(_to_smallest(links, True), False), "links")
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)
