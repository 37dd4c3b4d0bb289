"""Document fingerprints by SimHash, and the search for near fingerprints.

A text's terms are its pairs of neighbouring lower-case words.  Each term has a
128-bit hash and a weight (its length, at most ``MAX_WEIGHT``); every term votes
with its weight for or against each bit, and the majority sets the bit.  Texts
that share most of their terms get fingerprints that differ in few bits.

The search cuts fingerprints into blocks.  Two fingerprints within ``radius``
bits of each other agree wholly in all but ``radius`` blocks at least, so one
lookup table per choice of the remaining blocks finds every such pair.

Only Spark's own functions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.llm.storage import written

BITS = 128
MAX_WEIGHT = 16
_LANES = 0x0000000100000001  # two 32-bit counters in one 64-bit sum: enough for any text
_BLOCK_BITS = 16


def vote_columns(first: Column, second: Column) -> list[Column]:
    """Aggregates that count the weighted votes of terms (two words each, the second may be null)."""
    weight = F.least(
        F.lit(MAX_WEIGHT), F.length(first) + F.coalesce(F.length(second), F.lit(0))
    ).cast("long")
    votes = [F.sum(weight).alias("total")]
    for word, seed in enumerate(("a", "b")):
        h = F.xxhash64(F.lit(seed), first, second)
        for shift in range(32):
            lanes = F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(_LANES))
            votes.append(F.sum(lanes * weight).alias(f"v{word}_{shift}"))
    return votes


def fingerprint_words(word: int) -> Column:
    """The ``word``-th 64 bits of the fingerprint, from the summed votes."""
    bits = F.lit(0).cast("long")
    for shift in range(32):
        lanes = F.col(f"v{word}_{shift}")
        for half, votes in ((0, lanes.bitwiseAND(F.lit(0xFFFFFFFF))), (32, F.shiftrightunsigned(lanes, 32))):
            bit = F.when(votes * 2 > F.col("total"), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
            bits = bits.bitwiseOR(F.shiftleft(bit, shift + half))
    return bits


def terms(text: Column) -> Column:
    """Rows of neighbouring lower-case words; the last word stands alone, an empty text is one empty word."""
    words = F.split(F.lower(F.trim(text)), r"\s+")
    return F.arrays_zip(words.alias("first"), F.slice(words, 2, F.size(words)).alias("second"))


def fingerprints(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with ``fp_a`` and ``fp_b``, the two halves of each text's fingerprint.

    ``keys`` must identify a row.  A null text counts as empty; equal texts get
    equal fingerprints, and texts may be of any length.
    """
    exploded = df.select(*keys, F.explode(terms(F.coalesce(F.col(text), F.lit("")))).alias("term"))
    votes = exploded.groupBy(*keys).agg(*vote_columns(F.col("term.first"), F.col("term.second")))
    return votes.select(*keys, fingerprint_words(0).alias("fp_a"), fingerprint_words(1).alias("fp_b"))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Differing bits of two fingerprints."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Share of equal bits, 0 to 1; unrelated texts come to about a half."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def hex_text(a: Column, b: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def in_descending_order(df: DataFrame, key: str, value: str, buckets: int) -> DataFrame:
    """Rows numbered by falling ``key`` within ``buckets`` ranges of keys, each with its successor.

    Returns ``key``, ``value``, ``successor`` (the next row's value), ``bucket``,
    ``place`` and ``guest``.  The row that follows a range's last one, the
    largest of the range below, stands in the range too, marked as ``guest``;
    the largest key of all follows the smallest.  No range holds more than its
    share of the rows, so none needs the whole table in one task.  Null keys
    come last; rows with equal keys are ordered by their value's hash.
    """
    shares = [i / buckets for i in range(1, buckets)] or [0.5]
    bounds, top = df.agg(
        F.percentile_approx(key, shares, max(10_000, 20 * buckets)), F.max(key)
    ).first()
    bounds = sorted(set(bounds or []))
    chunk = max(1, int(len(bounds) ** 0.5))
    chunks = [bounds[i : i + chunk] for i in range(0, len(bounds), chunk)]
    none = F.array().cast("array<long>")

    k = F.col(key)
    below = lambda values: F.size(F.filter(values, lambda b: b < k))
    df = df.select(key, value)
    if chunks:
        df = df.withColumn("__chunk", F.coalesce(below(F.lit([c[-1] for c in chunks])), F.lit(0)))
        df = df.withColumn("__bounds", F.coalesce(F.get(F.lit(chunks), F.col("__chunk")), none))
        number = F.least(F.col("__chunk") * chunk + below(F.col("__bounds")), F.lit(len(bounds)))
        bucket = F.when(k.isNull(), 0).otherwise(number)
        is_bound = F.coalesce(F.array_contains("__bounds", k), F.lit(False))
    else:
        bucket, is_bound = F.lit(0), F.lit(False)
    place = lambda bucket, rank: F.struct(bucket.cast("int").alias("bucket"), F.lit(rank).alias("rank"))
    nowhere = F.lit(None).cast("struct<bucket:int,rank:int>")
    places = F.array_compact(F.array(
        place(bucket, 0),
        F.when(is_bound, place(bucket + 1, 1)).otherwise(nowhere),
        F.when(k.eqNullSafe(F.lit(top)), place(F.lit(0), 2)).otherwise(nowhere),
    ))
    placed = df.select(key, value, F.inline(places))
    order = Window.partitionBy("bucket").orderBy(
        "rank", F.col(key).desc_nulls_last(), F.xxhash64(value)
    )
    return placed.select(
        key,
        value,
        F.lead(value).over(order).alias("successor"),
        "bucket",
        F.row_number().over(order).alias("place"),
        (F.col("rank") > 0).alias("guest"),
    )


def edited(text: Column, successor: Column) -> Column:
    """``text`` with its last third replaced by the start of ``successor``, as far as that goes."""
    cut = F.floor(F.length(text) / 3).cast("int")
    return F.concat(
        F.substring(text, F.lit(1), F.length(text) - cut),
        F.substring(successor, F.lit(1), cut),
    )


def compare_with_successors(df: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """Every text's fingerprint, that of its edited text, and their likeness to each other and the next text's.

    Columns: ``key``, ``n_chars``, ``edited_sha256``, ``fp_a``, ``fp_b``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.
    One row per input row, repeated rows included; a null text counts as empty.
    """
    plain = df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    pairs = in_descending_order(plain, key, "__text", buckets)
    new_text = F.when(F.col("guest"), F.lit("")).otherwise(
        edited(F.col("__text"), F.coalesce("successor", F.lit("")))
    )
    texts = pairs.withColumn("__edited", new_text).select(
        key, "bucket", "place", "guest",
        F.length("__text").cast("long").alias("n_chars"),
        F.sha2(F.col("__edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("__text", "__edited")).alias("is_edited", "__text"),
    )
    facts = [key, "bucket", "place", "guest", "n_chars", "edited_sha256"]
    prints = fingerprints(texts, [*facts, "is_edited"], "__text")
    of = lambda name, kind: F.max(F.when(F.col("is_edited") == kind, F.col(name)))
    rows = prints.repartition("bucket").groupBy(*facts).agg(
        of("fp_a", 0).alias("fp_a"), of("fp_b", 0).alias("fp_b"),
        of("fp_a", 1).alias("edited_a"), of("fp_b", 1).alias("edited_b"),
    )
    order = Window.partitionBy("bucket").orderBy("place")
    own, changed, following = (
        (F.col(a), F.col(b)) for a, b in (("fp_a", "fp_b"), ("edited_a", "edited_b"), ("next_a", "next_b"))
    )
    return (
        rows.withColumns({"next_a": F.lead("fp_a").over(order), "next_b": F.lead("fp_b").over(order)})
        .filter(~F.col("guest"))
        .select(
            key, "n_chars", "edited_sha256", "fp_a", "fp_b",
            hex_text(*own).alias("fingerprint"),
            hex_text(*changed).alias("edited_fingerprint"),
            likeness(own, changed).alias("near_edited"),
            likeness(own, following).alias("near_next"),
        )
    )


def _blocks(a: Column, b: Column) -> list[Column]:
    mask = F.lit((1 << _BLOCK_BITS) - 1)
    return [
        F.shiftrightunsigned(word, shift).bitwiseAND(mask)
        for word in (a, b)
        for shift in range(0, 64, _BLOCK_BITS)
    ]


def block_tables(prints: DataFrame, radius: int) -> DataFrame:
    """One row per fingerprint and lookup table: the set of blocks that form the key, and the key."""
    parts = _blocks(F.col("fp_a"), F.col("fp_b"))
    keys = [
        F.struct(
            F.lit(sum(1 << i for i in chosen)).alias("chosen"),
            F.xxhash64(*(parts[i] for i in chosen)).alias("block_key"),
        )
        for chosen in combinations(range(len(parts)), len(parts) - radius)
    ]
    return prints.select("*", F.inline(F.array(*keys)))


def within_radius(prints: DataFrame, queries: DataFrame, radius: int) -> DataFrame:
    """For each distinct query fingerprint, how many rows of ``prints`` lie within ``radius`` bits.

    Both have ``fp_a`` and ``fp_b``.  Returns ``fp_a``, ``fp_b`` and ``n_near``,
    which counts the query's own row if it is in ``prints``.  Equal fingerprints
    are looked up once and counted as often as they occur.  ``radius`` must be
    less than the number of blocks (8 of 16 bits).
    """
    n_blocks = BITS // _BLOCK_BITS
    if not 0 <= radius < n_blocks:
        raise ValueError(f"radius must lie between 0 and {n_blocks - 1}, not {radius}")
    stored = block_tables(prints.groupBy("fp_a", "fp_b").agg(F.count("*").alias("rows")), radius)
    wanted = block_tables(queries.select("fp_a", "fp_b").distinct(), radius).select(
        F.col("fp_a").alias("query_a"), F.col("fp_b").alias("query_b"),
        F.col("chosen").alias("query_chosen"), F.col("block_key").alias("query_key"),
    )
    query, found = (F.col("query_a"), F.col("query_b")), (F.col("fp_a"), F.col("fp_b"))
    agreed = F.lit(0)
    for i, (a, b) in enumerate(zip(_blocks(*query), _blocks(*found), strict=True)):
        agreed = agreed.bitwiseOR(F.when(a == b, F.lit(1 << i)).otherwise(F.lit(0)))
    # A pair meets in every table whose blocks agree; only the one made of its first agreeing
    # blocks counts it: no agreeing block may be missing below that table's highest.
    missing = agreed.bitwiseAND(F.bitwise_not("chosen"))
    first_table = missing.bitwiseAND(F.negative(missing)) > F.col("chosen")
    near = wanted.join(
        stored,
        (F.col("query_chosen") == F.col("chosen"))
        & (F.col("query_key") == F.col("block_key"))
        & (distance(query, found) <= radius)
        & (first_table | (missing == 0)),
    )
    return near.groupBy(F.col("query_a").alias("fp_a"), F.col("query_b").alias("fp_b")).agg(
        F.sum("rows").alias("n_near")
    )


def fingerprint_report(
    spark: SparkSession, df: DataFrame, key: str, text: str, radius: int = 6, query_step: int = 100
) -> DataFrame:
    """:func:`compare_with_successors` plus ``n_near`` for the keys divisible by ``query_step``.

    ``n_near`` counts the rows of the table whose fingerprint lies within
    ``radius`` bits, the row itself among them; it is null for other keys.
    """
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = written(spark, compare_with_successors(df, key, text, buckets), "fingerprints")
    is_query = F.coalesce(F.col(key) % query_step == 0, F.lit(False))
    asked = rows.filter(is_query)
    answered = asked.join(within_radius(rows, asked, radius), ["fp_a", "fp_b"])
    rest = rows.filter(~is_query).withColumn("n_near", F.lit(None).cast("long"))
    return answered.unionByName(rest).drop("fp_a", "fp_b")
