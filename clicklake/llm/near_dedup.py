"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles.

Every document gets ``BANDS * ROWS`` samples of its weighted shingles.  Two
documents draw the same sample with a probability equal to their weighted
Jaccard similarity, so similar ones agree in all rows of some band and meet in
that band's bucket.  Documents of a bucket are compared with its leader, the one
that meets most others (often the original of its copies), by their exact
weighted similarity.  Those that the leader doesn't bind are then compared with
all others of the bucket, block by block, so that no link within a bucket is
lost; a block returns only links that join two groups.  Equal texts are put
together beforehand, so a group of copies costs one comparison, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import shingles as sh
from clicklake.llm.components import components
from clicklake.llm.storage import with_keys, written
from clicklake.llm.tally import tally

BANDS, ROWS = 12, 4
MIN_SIMILARITY = 0.8
#: Total weight of the texts in one block of a bucket, about as many shingles.
BLOCK_WEIGHT = 100_000
_DRAWS = 1 << 16  # random draws are looked up by 16 bits of a shingle's hash


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many of all texts hold a shingle of each hash bucket, and the number of texts."""

    def count(batch: pd.DataFrame) -> np.ndarray:
        found = np.zeros(sh.BUCKETS + 1, np.int64)
        found[-1] = len(batch)
        for _, run in sh.chunks(batch["text"].tolist()):
            found[:-1] += np.bincount(sh.bucket(sh.shingles(run)[1]), minlength=sh.BUCKETS)
        return found

    found = tally(texts.select("text"), count, sh.BUCKETS + 1)
    return found[:-1], int(found[-1])


class Sampler:
    """Improved consistent weighted sampling with draws looked up in small tables."""

    def __init__(self, samples: int, seed: int = 1) -> None:
        draws = np.random.default_rng(seed)
        self.r = draws.gamma(2, 1, _DRAWS).astype(np.float32)
        self.log_c = np.log(draws.gamma(2, 1, _DRAWS)).astype(np.float32)
        self.keys = draws.integers(1 << 62, size=samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(self, shingle: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One column per text (its shingles begin at ``starts``), one row per sample."""
        log_w = np.log(weight).astype(np.float32)
        low = np.uint64(_DRAWS - 1)
        out = np.empty((len(self.keys), len(starts)), np.uint64)
        for i, key in enumerate(self.keys):
            h = shingle * key
            h ^= h >> np.uint64(29)
            r = self.r[h & low]
            log_c = self.log_c[(h >> np.uint64(16)) & low]
            beta = ((h >> np.uint64(32)) & low).astype(np.float32) * np.float32(1 / _DRAWS)
            t = np.floor(log_w / r + beta)
            log_a = log_c - r * (t - beta) - r
            # the smallest value wins; its float is turned into an integer of the same order
            order = log_a.view(np.int32)
            order = np.where(order < 0, ~order, order | np.int32(-(1 << 31))).view(np.uint32)
            drawn = (h ^ (t.astype(np.int64).astype(np.uint64) * key)) >> np.uint64(32)
            out[i] = np.minimum.reduceat((order.astype(np.uint64) << np.uint64(32)) | drawn, starts)
            out[i] = (out[i] & np.uint64(0xFFFFFFFF)) ^ (out[i] >> np.uint64(32))
        return out


def signatures(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id`` of each text with ``content``, equal for equal words, and its ``bands``.

    ``total`` is the sum of the text's weights.
    """
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = Sampler(BANDS * ROWS)
        mixers = sampler.keys.reshape(BANDS, ROWS, 1)
        for batch in batches:
            for first, run in sh.chunks(batch["text"].tolist()):
                text, shingle, counts, content = sh.shingles(run)
                starts = np.searchsorted(text, np.arange(len(run)))
                weight = sh.weights(shingle, counts, shared.value)
                drawn = sampler.sample(shingle, weight, starts)
                bands = sh.mix((drawn.reshape(BANDS, ROWS, -1) * mixers).sum(axis=1, dtype=np.uint64))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first : first + len(run)].to_numpy(),
                    "content": content.view(np.int64),
                    "bands": list(bands.T.view(np.int64)),
                    "total": np.add.reduceat(weight, starts),
                })

    return texts.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, content long, bands array<long>, total double"
    )


def similarities(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``pairs`` of ``leader`` and ``member`` with the weighted Jaccard ``similarity`` of their texts."""
    shared = pairs.sparkSession.sparkContext.broadcast(idf)
    both = pairs.join(texts.select(F.col("doc_id").alias("member"), F.col("text").alias("own")), "member")
    both = both.join(
        texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("first")), "leader"
    )

    def vector(text: str) -> tuple[np.ndarray, np.ndarray]:
        _, shingle, counts, _ = sh.shingles([text.encode("utf-8", "replace")])
        return shingle, sh.weights(shingle, counts, shared.value)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, leader = None, None
        for batch in batches:
            found = []
            for lead, text, own in zip(batch["leader"], batch["first"], batch["own"], strict=True):
                if lead != last:
                    last, leader = lead, vector(text)
                shingle, weight = vector(own)
                _, i, j = np.intersect1d(leader[0], shingle, assume_unique=True, return_indices=True)
                shared_weight = np.minimum(leader[1][i], weight[j]).sum()
                found.append(shared_weight / (leader[1].sum() + weight.sum() - shared_weight))
            yield batch[["leader", "member"]].assign(similarity=found)

    return both.select("leader", "member", "first", "own").mapInPandas(
        compare, "leader long, member long, similarity double"
    )


def _led(buckets: DataFrame) -> DataFrame:
    """The members of each bucket (``band``, ``key``) that holds two or more, with their ``leader`` and number."""
    leaders = buckets.groupBy("band", "key").agg(
        F.count("*").alias("n"), F.max_by("member", F.struct("met", -F.col("member"))).alias("leader")
    )
    return buckets.join(leaders.filter("n > 1"), ["band", "key"])


def _crowded(buckets: DataFrame) -> DataFrame:
    """The members of buckets with two or more; ``met`` is how many each meets in all its buckets."""
    sizes = buckets.groupBy("band", "key").agg(F.count("*").alias("n")).filter("n > 1")
    crowded = buckets.join(sizes, ["band", "key"])
    return crowded.drop("n").join(crowded.groupBy("member").agg(F.sum("n").alias("met")), "member")


def _blocks(spark: SparkSession, active: DataFrame, bound: DataFrame, totals: DataFrame) -> DataFrame:
    """What is still to compare in each bucket: members that its leader didn't bind, with all the others.

    Both are dealt to blocks of about ``BLOCK_WEIGHT``; each pair of blocks
    (``band``, ``key``, ``asked``, ``asking``) has the rows of one block to
    compare (``asks``) with those of the other.
    """
    leaders = bound.select(F.col("member").alias("leader"), F.col("component").alias("group"))
    rows = active.join(bound, "member").join(leaders, "leader").join(totals, "member").select(
        "band", "key", "member", "component", "total", (F.col("component") != F.col("group")).alias("unbound")
    )
    rows = written(spark, rows, "members")
    blocks = lambda weight: F.ceil(F.sum(weight) / BLOCK_WEIGHT)
    sizes = rows.groupBy("band", "key").agg(
        blocks(F.col("total")).alias("n_asked"), blocks(F.when(F.col("unbound"), F.col("total"))).alias("n_asking")
    )
    rows = rows.join(sizes.filter("n_asking > 0"), ["band", "key"])

    def dealt(own: str, other: str) -> DataFrame:
        return rows.filter(F.col("unbound") | F.lit(own == "asked")).select(
            "band", "key", "member", "component", F.lit(own == "asking").alias("asks"),
            F.pmod(F.xxhash64("member"), F.col(f"n_{own}")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"n_{other}") - 1)).alias(other),
        )

    return dealt("asked", "asking").unionByName(dealt("asking", "asked"))


def joining_links(blocks: DataFrame, texts: DataFrame, idf: np.ndarray, min_similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between the components of similar members in each pair of blocks.

    Two components that are joined already aren't linked again, so there are
    fewer links than members.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(idf)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("asks", ignore_index=True)
        n_asked = int((~rows["asks"]).sum())
        parts = []
        for first, run in sh.chunks(rows["text"].tolist()):
            text, shingle, counts, _ = sh.shingles(run)
            parts.append((text + first, shingle, sh.weights(shingle, counts, shared.value)))
        text, shingle, weight = (np.concatenate(x) for x in zip(*parts, strict=True))
        distinct, column = np.unique(shingle, return_inverse=True)
        starts = np.searchsorted(text, np.arange(len(rows) + 1))
        total = np.add.reduceat(weight, starts[:-1])
        asked = slice(0, starts[n_asked])
        component = rows["component"].to_numpy().copy()
        own, links = np.zeros(len(distinct)), []
        for i in range(n_asked, len(rows)):
            mine = slice(starts[i], starts[i + 1])
            own[column[mine]] = weight[mine]
            common = np.add.reduceat(np.minimum(own[column[asked]], weight[asked]), starts[:n_asked])
            own[column[mine]] = 0
            similar = common >= min_similarity * (total[:n_asked] + total[i] - common)
            joined = np.setdiff1d(component[:n_asked][similar], component[i])
            links += [(component[i], other) for other in joined]
            component[np.isin(component, joined)] = component[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    rows = blocks.join(texts.select(F.col("doc_id").alias("member"), "text"), "member")
    return rows.groupBy("band", "key", "asked", "asking").applyInPandas(join, "a long, b long")


def near_duplicates(
    spark: SparkSession, documents: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of the document's group of near copies.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  One
    row per distinct id, so repeated rows count once.  Groups are connected by
    pairs of at least ``min_similarity``; letter case and kinds of white space
    don't matter.  Null and empty texts are copies of each other.  Rows without
    an id have no row in the result.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.lower(F.coalesce(F.col("text"), F.lit(""))).alias("text")
    )
    frequencies, n = document_frequencies(texts)
    idf = sh.idf_table(frequencies, n)
    signed = written(spark, signatures(texts, idf), "signatures")
    copies = signed.groupBy("content").agg(
        F.min("doc_id").alias("first_id"),
        *(F.min_by(c, "doc_id").alias(c) for c in ("bands", "total")),
    )
    copies = written(spark, copies, "copies")

    buckets = copies.select(
        F.col("first_id").alias("member"), F.posexplode("bands").alias("band", "key")
    )
    active = written(spark, _led(_crowded(buckets)), "buckets")
    needed = active.select(F.col("member").alias("doc_id")).distinct()
    texts = written(spark, with_keys(texts, needed, "doc_id").dropDuplicates(["doc_id"]), "texts")
    pairs = active.filter("leader != member").select(
        F.least("leader", "member").alias("leader"), F.greatest("leader", "member").alias("member")
    )
    compared = written(spark, similarities(pairs.distinct(), texts, idf), "similarities")
    links = compared.filter(F.col("similarity") >= min_similarity)
    bound = components(spark, links.select(F.col("leader").alias("a"), F.col("member").alias("b")))
    bound = active.select("member").distinct().join(bound.withColumnRenamed("node", "member"), "member", "left")
    bound = written(spark, bound.withColumn("component", F.coalesce("component", "member")), "bound")

    totals = copies.select(F.col("first_id").alias("member"), "total")
    more = joining_links(_blocks(spark, active, bound, totals), texts, idf, min_similarity)
    joined = components(spark, more).toDF("component", "joined")
    groups = (
        copies.join(bound.withColumnRenamed("member", "first_id"), "first_id", "left")
        .join(joined, "component", "left")
        .select("content", F.coalesce("joined", "component", "first_id").alias("class_id"))
    )
    return signed.select("doc_id", "content").join(groups, "content").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id")
    )


def keep_first(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` without those that have a near copy with a smaller id.

    All columns stay.  Of rows that share an id one stays; rows without an id all
    stay.
    """
    groups = near_duplicates(spark, documents)
    copies = written(spark, groups.filter("doc_id != class_id").select("doc_id"), "copies")
    kept = with_keys(documents, copies, "doc_id", "left_anti").select(*documents.columns)
    repeated = documents.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1")
    repeated = written(spark, repeated.select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = with_keys(kept, repeated, "doc_id", "left_anti").select(*documents.columns)
    again = with_keys(kept, repeated, "doc_id").select(*documents.columns)
    return once.unionByName(again.dropDuplicates(["doc_id"]))
