"""Silver kept up to date landing by landing, equal at any time to a full refinement.

A landing can change more than its own day: late rows join or renumber their
users' sessions on later days, rows can repeat earlier ones, and the share of
missing prices can reverse the price policy.  What is needed to tell is kept
beside silver, all of it by landing or by event day:

``events``   typed rows that no earlier landing had, by landing and event day
``prices``   how many rows of each landing had each price
``visits``   every user's days: first and last event, sessions, and the number of the first one
``runs``     per landing: whether its run finished, the price policy then in force, the days rewritten

A run types the landed rows, finds the event days with new rows or other prices
and counts these days' sessions.  From the users' days it then follows on which
other days sessions get new numbers.  Only all these days are written again, and
on them only the users with new rows or numbers are worked out anew: the other
rows are copied from silver without a shuffle.

The days are noted in ``runs`` before any of them is touched, and a run is marked as
finished last.  So a run that failed is made good by running the landing again,
or by the next landing, and running one again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.config import RefineConfig
from clicklake.operators.cleaning import apply_price_policy, fill_text, require, stamp, type_events
from clicklake.operators.sessions import BUCKET, add_time_bucket, busy_buckets, number_sessions
from clicklake.operators.stats import value_at
from clicklake.plans.silver import bind_by_position, read_silver
from clicklake.schemas import (
    PRICE_COLUMN,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    SILVER_COLUMNS,
    TEXT_FILL_COLUMNS,
    TYPED_EVENT_SCHEMA,
)
from clicklake.sources.parquet import clear, read_if_any, read_table, replace_days, stage, write_table

EVENTS = T.StructType([
    *TYPED_EVENT_SCHEMA, T.StructField("landed_on", T.DateType()), T.StructField("event_date", T.DateType())
])
PRICES = T.StructType().add("value", "double").add("rows", "long").add("landed_on", "date")
VISITS = (
    T.StructType().add("user_id", "long").add("first", "timestamp").add("last", "timestamp")
    .add("sessions", "long").add("opening", "long").add("event_date", "date")
)
RUNS = (
    T.StructType().add("finished", "boolean").add("policy", "string").add("fill_value", "double")
    .add("days", T.ArrayType(T.DateType())).add("landed_on", "date")
)


def _days(df: DataFrame) -> set[date]:
    return {row.event_date for row in df.select("event_date").distinct().collect()}


#: Places for the marks of users' days: with a million marks, one unmarked day in 17 is taken for a marked one.
_PLACES = 1 << 24


def divide(df: DataFrame, marked: DataFrame, whole: Iterable[date] = ()) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` on users' days that ``marked`` has too, or on a ``whole`` day, and all the others.

    ``marked`` becomes a table of bits small enough to broadcast, however many
    users there are, so ``df`` isn't shuffled.  A few of the other users' days have the bit of
    a marked one and go with it; the same days do so in every table.
    """
    place = F.pmod(F.xxhash64("user_id", "event_date"), F.lit(_PLACES))
    word, bit = F.shiftright(place, 6).alias("__word"), (place % 64).cast("int")
    bits = marked.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("__bits"))
    bits = bits.groupBy("__word").agg(F.bit_or("__bits").alias("__bits"))
    rows = df.select("*", word).join(F.broadcast(bits), "__word", "left")
    found = F.call_function("shiftright", F.col("__bits"), bit).bitwiseAND(1) == 1
    inside = F.coalesce(found, F.lit(False)) | F.col("event_date").isin(set(whole))
    return rows.filter(inside).select(df.columns), rows.filter(~inside).select(df.columns)


def unseen(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct rows of ``arrived`` that ``known`` doesn't have, found in one shuffle."""
    both = arrived.withColumn("__known", F.lit(False)).unionByName(known.withColumn("__known", F.lit(True)))
    rows = both.groupBy(arrived.columns).agg(F.bool_or("__known").alias("__known"))
    return rows.filter("not __known").drop("__known")


def price_policy(prices: DataFrame, config: RefineConfig, last_fill: float | None,
                 made: list[str]) -> tuple[int, str, float | None]:
    """The number of rows, the policy for missing prices and the fill value, from how often each price occurred.

    The last fill value stays as long as its rank is close enough to the median's:
    then no filled row has to be written again.
    """
    counts = stage(prices.groupBy("value").agg(F.sum("rows").alias("rows")), "price_counts", made)
    below, equal = F.col("value") < F.lit(last_fill), F.col("value") == F.lit(last_fill)
    rows, nulls, below, equal = (n or 0 for n in counts.agg(
        F.sum("rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))),
        F.sum(F.when(below, F.col("rows"))), F.sum(F.when(equal, F.col("rows"))),
    ).first())
    if not nulls:
        return rows, "keep", None
    if nulls / rows < config.null_threshold:
        return rows, "drop", None
    values = rows - nulls
    margin = config.rel_error * values / 2
    if equal and below + 1 <= values / 2 + margin and below + equal >= values / 2 - margin:
        return rows, "impute", last_fill
    median = value_at(counts.filter("value is not null"), (values + 1) // 2) if values else None
    return rows, "impute", median


def user_days(visits: DataFrame, gap_seconds: int) -> DataFrame:
    """``visits`` with ``opening``: the number of the session in which each user's day begins."""
    by_day = Window.partitionBy("user_id").orderBy("event_date")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(by_day))
    starts = F.coalesce((pause > gap_seconds).cast("long"), F.lit(1))
    before = F.sum(F.col("sessions") - 1 + F.col("__starts")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return visits.withColumn("__starts", starts).withColumn(
        "opening", F.coalesce(before, F.lit(0)) + F.col("__starts")
    ).drop("__starts")


def _note(spark: SparkSession, state: str, landed_on: date, finished: bool, policy: str, fill: float | None,
          days: Iterable[date]) -> None:
    row = (finished, policy, fill, sorted(days))
    write_table(spark.createDataFrame([row], T.StructType(RUNS.fields[:-1])), f"{state}/runs/landed_on={landed_on}")


def add_landing(spark: SparkSession, raw: DataFrame, landed_on: date, silver: str, state: str,
                config: RefineConfig = RefineConfig(), ingested_at: datetime | str | None = None) -> list[date]:
    """Bring ``silver`` up to date with the raw rows that landed on one day; return the days rewritten.

    Afterwards the table equals ``refine`` over all rows landed so far, however
    late, repeated or short of prices they are.  ``state`` is the folder with what is
    kept between runs; both start out missing.  Landings come one run each,
    oldest first; any of them can be run again with the same rows.
    """
    runs = [r for r in read_if_any(spark, f"{state}/runs", RUNS).collect()]
    finished = [r for r in runs if r.finished and r.landed_on != landed_on]
    last = max(finished, key=lambda r: r.landed_on, default=None)
    columns, made = [*RAW_COLUMNS, "event_date"], []

    typed = type_events(bind_by_position(raw), config.time_format, config.time_suffix)
    typed = fill_text(require(typed, REQUIRED_COLUMNS), TEXT_FILL_COLUMNS, config.fill_value)
    arrived = stage(typed.withColumn("event_date", F.to_date("event_time")), "arrived_events", made)
    prices = arrived.groupBy(F.col(PRICE_COLUMN).alias("value")).agg(F.count("*").alias("rows"))
    write_table(prices, f"{state}/prices/landed_on={landed_on}")
    earlier = read_if_any(spark, f"{state}/events", EVENTS).filter(F.col("landed_on") < F.lit(landed_on))
    known = earlier.filter(F.col("event_date").isin(_days(arrived))).select(columns)
    if finished:
        known, _ = divide(known, arrived)
    new = unseen(arrived.select(columns), known).hint("rebalance", "event_date")
    write_table(new, f"{state}/events/landed_on={landed_on}", ["event_date"])

    events = read_if_any(spark, f"{state}/events", EVENTS)
    prices = read_table(spark, f"{state}/prices", None, PRICES)
    total, policy, fill = price_policy(prices, config, last and last.fill_value, made)
    pending = events.filter(~F.col("landed_on").isin([r.landed_on for r in finished]))
    pending = pending.select("landed_on", "event_date").distinct().collect()
    changed = {row.event_date for row in pending}
    # days on which silver or the prices can't be relied on are worked out for all users
    whole = {row.event_date for row in pending if not finished or row.landed_on != landed_on}
    whole |= {day for r in runs if r not in finished for day in r.days}
    if last and (policy, fill) != (last.policy, last.fill_value):
        whole |= _days(events.filter(F.col(PRICE_COLUMN).isNull()))
    changed |= whole
    landed = events.filter(F.col("landed_on") == F.lit(landed_on))

    def priced(days: set[date]) -> DataFrame:
        rows = events.filter(F.col("event_date").isin(days)).select(columns)
        return apply_price_policy(rows, policy, fill, PRICE_COLUMN)

    def busy(rows: DataFrame) -> DataFrame | None:
        if total <= config.rows_per_bucket:
            return None
        return busy_buckets(rows, rows_per_bucket=config.rows_per_bucket, bucket_seconds=config.bucket_seconds)

    times = priced(changed).select("user_id", "event_time", "event_date")
    visits = read_if_any(spark, f"{state}/visits", VISITS)
    unchanged = visits.filter(~F.col("event_date").isin(changed))
    if changed - whole:
        times, _ = divide(times, landed, whole)
        unchanged = unchanged.unionByName(divide(visits.filter(F.col("event_date").isin(changed)), landed, whole)[1])
    sessions = number_sessions(times, gap_seconds=config.gap_seconds, bucket_seconds=config.bucket_seconds,
                               busy=busy(times), daily=True)
    counted = sessions.groupBy("user_id", "event_date").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.max("session").alias("sessions")
    )
    visits = unchanged.withColumnRenamed("opening", "was").unionByName(counted, allowMissingColumns=True)
    visits = stage(user_days(visits, config.gap_seconds), "visits", made)
    renumbered = visits.filter(~F.col("was").eqNullSafe(F.col("opening"))).select("user_id", "event_date")
    days = changed | _days(renumbered)
    visits = visits.filter(F.col("event_date").isin(days)).drop("was")
    emptied = days - _days(visits)
    _note(spark, state, landed_on, False, policy, fill, days)

    rows, copied = priced(days), None
    if days - whole:
        rows, _ = divide(rows, renumbered, whole)
        _, copied = divide(read_silver(spark, silver).filter(F.col("event_date").isin(days)), renumbered, whole)
    bucketed = add_time_bucket(rows, bucket_seconds=config.bucket_seconds, busy=busy(rows))
    shuffled = bucketed.repartition("user_id", BUCKET)
    unique = shuffled.dropDuplicates() if policy == "impute" else shuffled  # a filled row can equal a priced one
    numbered = number_sessions(unique, gap_seconds=config.gap_seconds, times=shuffled, openings=visits)
    labelled = numbered.withColumn("session_id", F.concat_ws("_", "user_id", "session"))
    written = stamp(labelled, "event_time", ingested_at).select(*SILVER_COLUMNS).hint("rebalance", "event_date")
    if copied is not None:
        written = written.unionByName(copied)
    replace_days(written, silver, emptied)
    replace_days(visits.hint("rebalance", "event_date"), f"{state}/visits", emptied)
    _note(spark, state, landed_on, True, policy, fill, days)
    clear(spark, made)
    return sorted(days)
