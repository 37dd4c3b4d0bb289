"""Gaps between a user's events and gap-based sessions.

A plain ``Window.partitionBy(user)`` puts every event of a user in one task; a
crawler account holding a large share of all rows would then be sorted by a
single task.  Here each user's timeline is cut into time buckets and the window
runs per ``(user, bucket)``.  What crosses a bucket edge — the time of the
previous event and the number of sessions started so far — comes from a small
per-bucket summary (one row per active user-bucket), so the event rows are
shuffled once, by ``(user, bucket)``, and a hot user spreads over as many tasks
as it has active buckets.  The result is the same whatever the bucket length.

A bucket (a day by default) in which one user has very many events is busy.  Its
events are counted, second by second, and it is cut into equal parts, as short as
its densest moment demands; see :func:`busy_buckets`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from clicklake.sources.parquet import stage

BUCKET = "__time_bucket"
DAY_SECONDS = 86400
#: At most so many busy buckets are cut up, the fullest ones, so that their list can be broadcast.
MOST_BUSY = 1_000_000
_PREV = "__prev_time"
_INNER_START = "__inner_start"
_INNER_CUM = "__inner_cum"
_PREV_LAST = "__prev_bucket_last"
_FIRST_START = "__first_start"
_OFFSET = "__sessions_before"
_WHOLE = "__whole_bucket"
_PART = "__part_seconds"


def _whole_bucket(time: str, bucket_seconds: int) -> Column:
    """The second at which the bucket of ``time`` begins; 0 for a missing time."""
    start = F.floor(F.unix_seconds(F.col(time)) / bucket_seconds) * bucket_seconds
    return F.coalesce(start, F.lit(0)).cast("long")


def busy_buckets(df: DataFrame, key: str = "user_id", time: str = "event_time",
                 rows_per_bucket: int = 250_000, bucket_seconds: int = DAY_SECONDS) -> DataFrame | None:
    """How finely to cut the buckets in which a key has over ``rows_per_bucket`` rows.

    One aggregation counts the rows of every key and bucket; a second one, over
    the busy buckets alone, counts their seconds.  Each busy bucket gets the
    longest part, out of a fixed series down to one second, that never holds
    more than ``rows_per_bucket`` rows.  All busy keys are found, however many
    there are and however their events bunch up.  Only a single second can stay
    fuller, as equal times can't be told apart; and, past ``MOST_BUSY`` busy
    buckets, one that holds less than that fraction of all rows.

    Returns a table for ``add_time_bucket`` and the operators here, or None if
    no bucket is busy.
    """
    total = Observation("rows")
    timed = df.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, _whole_bucket(time, bucket_seconds).alias(_WHOLE), F.unix_seconds(time).alias("second")
    )
    counts = timed.groupBy(key, _WHOLE).agg(F.count("*").alias("rows"))
    busy = counts.observe(total, F.sum("rows").alias("rows")).filter(F.col("rows") > rows_per_bucket)
    busy = stage(busy, "busy_buckets")
    busy = busy.filter(F.col("rows") > (total.get["rows"] or 0) / MOST_BUSY).select(key, _WHOLE)
    if busy.isEmpty():
        return None
    lengths, length = [], bucket_seconds
    while length > 1:
        length = max(1, length // 16)
        lengths.append(length)
    seconds = timed.join(F.broadcast(busy), [key, _WHOLE]).groupBy(key, _WHOLE, "second").agg(
        F.count("*").alias("rows")
    )
    parts = seconds.withColumn(_PART, F.explode(F.lit(lengths))).groupBy(
        key, _WHOLE, _PART, F.floor((F.col("second") - F.col(_WHOLE)) / F.col(_PART)).alias("part")
    ).agg(F.sum("rows").alias("rows"))
    fullest = parts.groupBy(key, _WHOLE, _PART).agg(F.max("rows").alias("rows"))
    cut = fullest.filter((F.col("rows") <= rows_per_bucket) | (F.col(_PART) == 1)).groupBy(key, _WHOLE).agg(
        F.max(_PART).alias(_PART)
    )
    return stage(cut, "busy_parts")


def add_time_bucket(df: DataFrame, time: str = "event_time", bucket_seconds: int = DAY_SECONDS,
                    busy: DataFrame | None = None, key: str = "user_id") -> DataFrame:
    """Add the time bucket of each row, named by the second at which it begins.

    Buckets last ``bucket_seconds``; those in ``busy`` (see ``busy_buckets``)
    are cut into shorter ones.  The bucket is never NULL (rows without a time,
    which the session operators leave out, get bucket 0): the optimizer then has
    no NULL condition to add on one branch of a plan only, so branches that read
    the same shuffle stay identical and Spark runs that shuffle once.
    """
    if BUCKET in df.columns:
        return df
    whole = _whole_bucket(time, bucket_seconds)
    if busy is None:
        return df.withColumn(BUCKET, whole)
    rows = df.withColumn(_WHOLE, whole).join(F.broadcast(busy), [key, _WHOLE], "left")
    into = F.coalesce(F.unix_seconds(F.col(time)) - F.col(_WHOLE), F.lit(0))
    part = F.coalesce(F.floor(into / F.col(_PART)) * F.col(_PART), F.lit(0)).cast("long")
    return rows.select(*df.columns, (F.col(_WHOLE) + part).alias(BUCKET))


def _seconds_between(later, earlier) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def _previous_bucket_last(times: DataFrame, key: str, time: str) -> DataFrame:
    """Per (key, bucket): the last event time of the key's previous non-empty bucket."""
    per_user = Window.partitionBy(key).orderBy(BUCKET)
    return (
        times.groupBy(key, BUCKET)
        .agg(F.max(time).alias("__last"))
        .select(key, BUCKET, F.lag("__last").over(per_user).alias(_PREV_LAST))
    )


def _bucket_summary(times: DataFrame, key: str, time: str, gap_seconds: int,
                    daily: bool, openings: DataFrame | None) -> DataFrame:
    """Per (key, bucket): whether its first event starts a session, and sessions before it.

    With ``daily`` or ``openings`` only what precedes on the same day counts; the
    latter tell with which number each key's day begins.

    ``times`` holds only ``(key, bucket, time)``, so the sort it needs is narrow.
    Exact repeats of a row never change where sessions start (a repeat is 0 s
    after its twin), so the times may come from rows before deduplication.
    """
    in_bucket = Window.partitionBy(key, BUCKET).orderBy(time)
    prev = F.lag(time).over(in_bucket)
    inner = (prev.isNotNull() & (_seconds_between(F.col(time), prev) > gap_seconds)).cast("int")
    day = F.to_date(F.timestamp_seconds(BUCKET))
    per_user = Window.partitionBy(key, *([day] if daily or openings else [])).orderBy(BUCKET)
    before = per_user.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        times.withColumn("__inner_flag", inner)
        .groupBy(key, BUCKET)
        .agg(
            F.min(time).alias("__first"),
            F.max(time).alias("__last"),
            F.sum("__inner_flag").alias("__inner"),
        )
        .withColumn(_PREV_LAST, F.lag("__last").over(per_user))
        .withColumn(
            _FIRST_START,
            (F.col(_PREV_LAST).isNull()
             | (_seconds_between(F.col("__first"), F.col(_PREV_LAST)) > gap_seconds)).cast("int"),
        )
        .withColumn(
            _OFFSET,
            F.coalesce(F.sum(F.col("__inner") + F.col(_FIRST_START)).over(before), F.lit(0)),
        )
        .select(key, BUCKET, _FIRST_START, _OFFSET)
    )
    if openings is None:
        return summary
    opening = openings.select(key, F.col("event_date").alias("__day"), "opening")
    return summary.withColumn("__day", day).join(opening, [key, "__day"]).select(
        key, BUCKET, _FIRST_START, (F.col(_OFFSET) + F.col("opening") - 1).alias(_OFFSET)
    )


def with_gaps(df: DataFrame, key: str = "user_id", time: str = "event_time",
              gap_col: str = "gap_sec", bucket_seconds: int = DAY_SECONDS,
              busy: DataFrame | None = None) -> DataFrame:
    """Add whole seconds since the key's previous event in time order (NULL for its first).

    Among rows with equal times, the first gets the gap to the earlier time and
    the rest 0.  Rows with a NULL key or time are left out.
    """
    base = df.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    events = add_time_bucket(base, time, bucket_seconds, busy, key)
    edges = _previous_bucket_last(events.select(key, BUCKET, time), key, time)
    in_bucket = Window.partitionBy(key, BUCKET).orderBy(time)
    out = events.withColumn(_PREV, F.lag(time).over(in_bucket)).join(edges, [key, BUCKET])
    out = out.withColumn(
        gap_col, _seconds_between(F.col(time), F.coalesce(F.col(_PREV), F.col(_PREV_LAST)))
    )
    return out.select(*[c for c in df.columns if c != BUCKET], gap_col)


def number_sessions(df: DataFrame, key: str = "user_id", time: str = "event_time",
                    gap_seconds: int = 1800, bucket_seconds: int = DAY_SECONDS,
                    name: str = "session", busy: DataFrame | None = None,
                    times: DataFrame | None = None, daily: bool = False,
                    openings: DataFrame | None = None) -> DataFrame:
    """Add ``name``, the number of each row's session among those of its key, from 1.

    A session starts at the key's first event and at every event more than
    ``gap_seconds`` after the previous one (a gap of exactly ``gap_seconds``
    stays in the session).  Rows with equal times share a session; sessions
    cross midnight and have no length limit.  Rows with a NULL key or time are
    left out.

    Session numbers count over the whole input; if ``daily``, anew from each
    day's first event; with ``openings``, whose rows give the number of each
    key's first session on each ``event_date``, from there.

    If ``df`` already carries the bucket column and is partitioned by
    ``(key, bucket)`` — as silver arranges it, to deduplicate in the same
    shuffle — no further exchange of the event rows is planned.  ``busy`` cuts
    busy buckets up (see ``busy_buckets``).  ``times`` may supply the bucketed
    rows the per-bucket summary is built from, such as ``df`` before
    deduplication, so that branch reads the shared shuffle without repeating the
    deduplication.
    """
    base = df.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    events = add_time_bucket(base, time, bucket_seconds, busy, key)
    summary_rows = events if times is None else times
    summary = _bucket_summary(summary_rows.select(key, BUCKET, time), key, time, gap_seconds, daily, openings)

    in_bucket = Window.partitionBy(key, BUCKET).orderBy(time)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(time).over(in_bucket)
    events = events.withColumn(_PREV, prev).withColumn(
        _INNER_START,
        (F.col(_PREV).isNotNull()
         & (_seconds_between(F.col(time), F.col(_PREV)) > gap_seconds)).cast("int"),
    ).withColumn(_INNER_CUM, F.sum(_INNER_START).over(running))

    number = F.col(_OFFSET) + F.col(_FIRST_START) + F.col(_INNER_CUM)
    return events.join(summary, [key, BUCKET]).select(
        *[c for c in df.columns if c != BUCKET], number.alias(name)
    )


def sessionize(df: DataFrame, key: str = "user_id", time: str = "event_time",
               gap_seconds: int = 1800, bucket_seconds: int = DAY_SECONDS,
               id_col: str = "session_id", busy: DataFrame | None = None,
               times: DataFrame | None = None) -> DataFrame:
    """Add ``id_col`` = ``<key>_<n>``, where n is the session's number (see ``number_sessions``)."""
    numbered = number_sessions(df, key, time, gap_seconds, bucket_seconds, "__session", busy, times)
    label = F.concat_ws("_", F.col(key).cast("string"), F.col("__session").cast("string"))
    return numbered.withColumn(id_col, label).drop("__session")


def session_spans(df: DataFrame, key: str = "user_id", time: str = "event_time",
                  id_col: str = "session_id") -> DataFrame:
    """One row per session: key, id, first and last time, rows, and length in seconds.

    Partial aggregation combines each task's rows before the shuffle, so a very
    long session costs one row per task on the wire.
    """
    return (
        df.groupBy(key, id_col)
        .agg(
            F.min(time).alias("session_start"),
            F.max(time).alias("session_end"),
            F.count(F.lit(1)).alias("events"),
        )
        .withColumn("duration_sec", _seconds_between(F.col("session_end"), F.col("session_start")))
    )
