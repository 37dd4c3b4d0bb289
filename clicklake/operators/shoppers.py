"""What shoppers do over time: carts left behind, visits in later weeks, products seen together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.numeric import half_up_ratio


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Each user and product whose latest cart event no purchase follows, with that event's time and price.

    A purchase at the same time counts as following.  Of several prices at the
    latest cart time the highest holds, NaN above all numbers.
    """
    kind, time = F.col("event_type"), F.col("event_time")
    rows = events.filter(F.col("product_id").isNotNull() & kind.isin("cart", "purchase"))
    latest = rows.groupBy("user_id", "product_id").agg(
        F.max(F.when(kind == "cart", F.struct("event_time", "price"))).alias("cart"),
        F.max(F.when(kind == "purchase", time)).alias("bought_at"),
    )
    open_carts = F.col("cart").isNotNull() & (
        F.col("bought_at").isNull() | (F.col("bought_at") < F.col("cart.event_time"))
    )
    return latest.filter(open_carts).select(
        "user_id", "product_id", F.col("cart.event_time").alias("carted_at"), "cart.price"
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """For users by the week of their first event: how many have an event in each later week.

    Weeks begin on Monday in the session's time zone.  ``week`` 0 is the first
    one; weeks without any user of the cohort have no row.
    """
    weeks = events.select("user_id", F.date_trunc("week", "event_time").cast("date").alias("at")).distinct()
    first = F.min("at").over(Window.partitionBy("user_id"))
    users = weeks.select(first.alias("cohort_week"), "at").groupBy(
        "cohort_week", F.floor(F.date_diff("at", "cohort_week") / 7).cast("int").alias("week")
    ).agg(F.count("*").alias("users"))
    size = F.max(F.when(F.col("week") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return users.withColumn("size", size).select(
        "cohort_week", "week", "users", half_up_ratio("users", "size").alias("retention_pct")
    )


def product_pairs(seen: DataFrame, per_block: int = 1000) -> DataFrame:
    """Each pair ``a < b`` of products that share a session, once for every such session.

    ``seen`` has one row per ``session_id`` and ``product_id``.  The products of a
    large session are dealt over blocks of about ``per_block``, and each two
    blocks meet on their own, so its pairs, which grow with the square of its
    products, are spread over many tasks.
    """
    large = seen.groupBy("session_id").agg(F.ceil(F.count("*") / per_block).cast("int").alias("blocks"))
    rows = seen.join(large.filter("blocks > 1"), "session_id", "left").select(
        "session_id", "product_id", F.coalesce("blocks", F.lit(1)).alias("blocks")
    ).withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    lower = rows.select(
        "session_id", F.col("product_id").alias("a"), F.col("block").alias("i"),
        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"),
    )
    upper = rows.select(
        "session_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), "block")).alias("i"),
        F.col("block").alias("j"),
    )
    pairs = lower.join(upper, ["session_id", "i", "j"]).filter("i < j or a < b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def related_products(events: DataFrame, keep: int = 5, per_block: int = 1000) -> DataFrame:
    """For each product, the ``keep`` others viewed in most of the same sessions; ties by smaller id.

    Repeated views in a session count once.  Large sessions are split (see ``product_pairs``).
    """
    views = events.filter((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    pairs = product_pairs(views.select("session_id", "product_id").distinct(), per_block)
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("sessions"))
    both = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_id")),
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "related_id")
    ranked = shared.select("sessions", F.inline(both)).withColumn("position", F.row_number().over(order))
    return ranked.filter(F.col("position") <= keep).select("product_id", "position", "related_id", "sessions")
