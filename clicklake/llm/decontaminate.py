"""Documents that repeat benchmark passages, found with spaced-seed hashing.

A seed is a fixed mask laid over neighbouring words; words under a 0 are ignored,
so a seed still matches when such a word was replaced.  Equal seed hashes of a
document and a benchmark item line the two texts up; the words around the hit
are then compared one by one, and replaced words only lower the score.

Only Spark's own functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.storage import with_keys, written

#: Together these find any 15 equal words of which up to two were replaced, and 99% of those with three.
MASKS = ("1001010111", "1111001001", "1100010111")
#: A replaced word takes back the score of so many equal words.
MISMATCH = 2
#: The overlap must score this much, or this share of a short item's words.
MIN_SCORE, MIN_SHARE = 12, 0.6
#: An item of up to so many words is also found if this share of all its words is equal, wherever the others are.
SHORT_ITEM, SHORT_SHARE = 20, 0.8
#: Seeds of the benchmark that are broadcast at once (about 40 bytes each).
BROADCAST_SEEDS = 2_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(df: DataFrame, column: str) -> DataFrame:
    """Every row's seeds: ``position`` (from 0) of the window in the words of ``column``, and ``seed``.

    Texts with fewer words than a mask is long have none.
    """
    span = len(MASKS[0])
    used = [i for i in range(span) if any(m[i] == "1" for m in MASKS)]
    shifted = [
        F.slice(column, i + 1, F.greatest(F.size(column), F.lit(1))).alias(f"w{i}") for i in used
    ]
    windows = df.select("*", F.posexplode(F.arrays_zip(*shifted)).alias("position", "window"))
    whole = windows.filter(F.col(f"window.w{used[-1]}").isNotNull())
    hashes = [
        F.xxhash64(F.lit(n), *(F.col(f"window.w{i}") for i in used if mask[i] == "1"))
        for n, mask in enumerate(MASKS)
    ]
    return whole.select("*", F.explode(F.array(*hashes)).alias("seed")).drop("window")


def overlap(item: Column, document: Column, shift: Column) -> Column:
    """The best-scoring stretch of ``item`` against ``document`` moved by ``shift`` words.

    A struct: ``best`` score, ``start`` and ``end`` (item words, end exclusive),
    and ``equal``, the number of equal words in the whole item.
    Equal words count 1, others minus ``MISMATCH``.
    """
    state = F.struct(
        F.lit(0).alias("at"), F.lit(0).alias("score"), F.lit(0).alias("since"),
        F.lit(0).alias("best"), F.lit(0).alias("start"), F.lit(0).alias("end"),
        F.lit(0).alias("equal"),
    )

    def step(s: Column, word: Column) -> Column:
        place = s["at"] + shift
        same = (place >= 0) & F.coalesce(F.get(document, place) == word, F.lit(False))
        score = F.greatest(s["score"] + F.when(same, 1).otherwise(-MISMATCH), F.lit(0))
        since = F.when(score == 0, s["at"] + 1).otherwise(s["since"])
        better = score > s["best"]
        return F.struct(
            (s["at"] + 1).alias("at"), score.alias("score"), since.alias("since"),
            F.when(better, score).otherwise(s["best"]).alias("best"),
            F.when(better, since).otherwise(s["start"]).alias("start"),
            F.when(better, s["at"] + 1).otherwise(s["end"]).alias("end"),
            (s["equal"] + F.when(same, 1).otherwise(0)).alias("equal"),
        )

    return F.aggregate(item, state, step)


def find_hits(
    documents: DataFrame, benchmark: DataFrame, broadcast_seeds: int = BROADCAST_SEEDS
) -> DataFrame:
    """Where documents and benchmark items share a seed: ``doc_id``, ``item_id`` and ``shift``.

    ``shift`` is the place in the document of the item's first word.  The
    benchmark's seeds are broadcast in parts of about ``broadcast_seeds``, each
    compared with all documents in a pass of its own, so documents are never
    shuffled for it, whatever the benchmark's size.
    """
    split = lambda df, key: seeds(df.select(key, words(F.col("text")).alias("words")), "words").drop("words")
    found = split(benchmark, "item_id").withColumnRenamed("position", "item_position")
    n_parts = max(1, math.ceil(found.count() / broadcast_seeds))
    texts = split(documents, "doc_id")
    hits = None
    for part in range(n_parts):
        own = found.filter(F.pmod(F.hash("seed"), F.lit(n_parts)) == part)
        shared = texts.join(F.broadcast(own), "seed").select(
            "doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift")
        )
        hits = shared if hits is None else hits.unionByName(shared)
    return hits.distinct()


def find_overlaps(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item whose texts overlap.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``score``, ``first_word`` and ``n_words`` of the best overlap (words of the
    document, from 0).  An overlap must score ``MIN_SCORE``, or ``MIN_SHARE`` of
    the words of a shorter item; or ``SHORT_SHARE`` of the words of an item of up to
    ``SHORT_ITEM`` are equal, and the overlap is the whole item.  Items shorter
    than a mask are not searched.
    Null texts have no words, rows with a null id have no result, repeated rows
    have one.
    """
    hits = written(spark, find_hits(documents, benchmark), "hits")
    texts = with_keys(documents, hits.select("doc_id").distinct(), "doc_id").select(
        "doc_id", words(F.col("text")).alias("doc_words")
    )
    items = benchmark.select("item_id", words(F.col("text")).alias("item_words"))
    scored = hits.join(items, "item_id").join(texts, "doc_id").withColumn(
        "overlap", overlap(F.col("item_words"), F.col("doc_words"), F.col("shift"))
    )
    size, shift = F.size("item_words"), F.col("shift")
    enough = F.col("overlap.best") >= F.least(F.lit(MIN_SCORE), F.ceil(size * MIN_SHARE))
    whole = (size <= SHORT_ITEM) & (F.col("overlap.equal") >= size * SHORT_SHARE)
    start = F.when(enough, F.col("overlap.start")).otherwise(F.greatest(F.lit(0), -shift))
    end = F.when(enough, F.col("overlap.end")).otherwise(F.least(size, F.size("doc_words") - shift))
    place = F.struct(
        F.col("overlap.best").alias("score"), (-start - shift).alias("before"), (end - start).alias("n_words")
    )
    return (
        scored.filter(enough | whole)
        .groupBy("doc_id", "item_id")
        .agg(F.max(place).alias("best"))
        .select(
            "doc_id", "item_id", "best.score",
            (-F.col("best.before")).alias("first_word"), "best.n_words",
        )
    )
