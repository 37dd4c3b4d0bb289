"""Shards of about equal size, with equal texts kept together: best-fit-decreasing bin packing.

Groups of equal texts are packed whole, the largest first, each into the shard
with the least room that still holds it.  A balanced tree of the shards' room
finds that shard.  Groups of one size are packed together as a run, so packing
takes time by the number of different sizes, not of groups; sizes are rounded up
to 12 significant bits, which leaves at most some 100,000 of them at any scale.
Only these run lengths reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.llm.storage import written

OVERHEAD = 16  # bytes that a row takes besides its text
ROWS_PER_PART = 250_000
#: Groups that hold more than this share of all rows are looked up by broadcast: there are at most 10,000.
HOT_SHARE = 1 / 10_000
_SIGNIFICANT_BITS = 12
_LEAF = 512

Runs = list[tuple[int, int]]  # sizes with their number of groups, the largest size first
Placement = tuple[int, int, int, int]  # size, the first of its groups, the one after the last, shard


class RoomTree:
    """Shards by the room left in them: a tree of sorted leaves of equal depth, split when full."""

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.largest: list[tuple[int, int]] = []

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        if not self.leaves:
            self.leaves, self.largest = [[entry]], [entry]
            return
        at = min(bisect_left(self.largest, entry), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, entry)
        if len(leaf) > _LEAF:
            self.leaves[at : at + 1] = leaf[: _LEAF // 2], leaf[_LEAF // 2 :]
            self.largest.insert(at, leaf[_LEAF // 2 - 1])
            at += 1
        self.largest[at] = self.leaves[at][-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the shard with the least room of at least ``size``."""
        wanted = (size, -1)
        at = bisect_left(self.largest, wanted)
        if at == len(self.leaves):
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, wanted))
        if leaf:
            self.largest[at] = leaf[-1]
        else:
            del self.leaves[at], self.largest[at]
        return found


def pack(runs: Runs, capacity: int, most: int | None = None) -> tuple[int, list[Placement]] | None:
    """Packs all groups into shards of ``capacity``; returns the number of shards and what goes where.

    A group larger than ``capacity`` gets a shard of its own.  None if it takes
    over ``most`` shards.
    """
    tree, shards, placements = RoomTree(), 0, []
    for size, count in runs:
        done = 0
        while done < count:
            found = tree.take(size)
            if found is None:
                if shards == most:
                    return None
                found, shards = (capacity, shards), shards + 1
            room, shard = found
            fit = max(1, min(count - done, room // size))
            placements.append((size, done, done + fit, shard))
            tree.add(room - fit * size, shard)
            done += fit
    return shards, placements


def pack_evenly(runs: Runs, shards: int) -> list[Placement]:
    """Packs all groups into ``shards`` shards of the smallest capacity that suffices.

    Groups larger than an even share of what is left get a shard each first.
    """
    runs, left, placements, free = list(runs), sum(size * count for size, count in runs), [], shards
    alone: dict[int, int] = {}
    while runs and free > 1 and runs[0][0] * free > left:
        size, count = runs[0]
        placements.append((size, alone.get(size, 0), alone.get(size, 0) + 1, shards - free))
        alone[size] = alone.get(size, 0) + 1
        runs[:1] = [(size, count - 1)] if count > 1 else []
        left, free = left - size, free - 1
    if not runs:
        return placements
    fails = max(-(-left // free), runs[0][0]) - 1
    works, step = fails + 1, 1
    while (found := pack(runs, works, free)) is None:
        fails, works, step = works, works + step, step * 2
    while works - fails > 1:
        middle = (works + fails) // 2
        better = pack(runs, middle, free)
        if better:
            works, found = middle, better
        else:
            fails = middle
    return placements + [
        (size, first + alone.get(size, 0), end + alone.get(size, 0), shard + shards - free)
        for size, first, end, shard in found[1]
    ]


def number_rows(df: DataFrame, group: str, order: list[str], name: str, parts: int) -> DataFrame:
    """Adds ``name``, which numbers the rows of each ``group`` from 0 without gaps.

    Every group is numbered in ``parts`` parts, so a hot one fills no task.
    """
    rows = df.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "__part").agg(F.count("*").alias("__rows"))
    sizes = sizes.select(group, "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(group, "__part").orderBy(*order)) - 1
    numbered = rows.withColumn("__within", within).join(sizes, [group, "__part"])
    return numbered.select(*df.columns, (F.col("__before") + F.col("__within")).cast("long").alias(name))


def _rounded(size: F.Column) -> F.Column:
    """``size`` rounded up to its first binary digits."""
    step = F.expr(f"shiftleft(1L, greatest(length(bin(bytes)) - {_SIGNIFICANT_BITS}, 0))")
    return (F.ceil(size / step) * step).cast("long")


def shard(
    spark: SparkSession, df: DataFrame, key: str, text: str, shards: int | None = 40, capacity: int | None = None
) -> DataFrame:
    """Every row's shard and its place there; rows with equal texts share a shard.

    Either into ``shards`` shards as equal in bytes as the groups allow, or, if
    ``shards`` is None, into as few shards of ``capacity`` bytes as best fit finds.
    Returns ``key``, ``size`` (the text's UTF-8 bytes and ``OVERHEAD``),
    ``text_crc32``, ``shard`` and ``slot``, both from 0.  A null text counts as
    empty.  Repeated rows and keys are kept, each with a slot of its own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = written(spark, df.select(
        F.col(key), (F.octet_length(content) + OVERHEAD).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("__group"),
    ), "sizes")
    groups = rows.groupBy("__group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    groups = written(spark, groups.withColumn("bytes", _rounded(F.col("bytes"))), "groups")
    runs = [(r.bytes, r["count"]) for r in groups.groupBy("bytes").count().orderBy(F.desc("bytes")).collect()]
    placements = pack(runs, capacity)[1] if shards is None else pack_evenly(runs, shards)
    total = rows.count()
    parts = -(-total // ROWS_PER_PART) or 1

    places = spark.createDataFrame(placements, "bytes long, first long, end long, shard int")
    numbered = number_rows(groups, "bytes", ["__group"], "number", parts)
    placed = numbered.join(F.broadcast(places), "bytes").filter("number >= first and number < end")
    placed = written(spark, placed.select("__group", "rows", "shard"), "placed")
    is_hot = F.col("rows") > total * HOT_SHARE
    hot, others = F.broadcast(placed.filter(is_hot).drop("rows")), placed.filter(~is_hot).drop("rows")
    sharded = rows.join(hot, "__group").unionByName(
        rows.join(hot, "__group", "left_anti").join(others, "__group")
    )
    slots = number_rows(written(spark, sharded, "sharded"), "shard", [key, "__group"], "slot", parts)
    return slots.select(key, "size", "text_crc32", "shard", "slot")
