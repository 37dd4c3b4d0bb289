"""Ranked lexical search that scores equal bags of words once.

1. Each document is reduced to the terms that the searched items use, with their
   counts.  With its length class that is all a score depends on.
2. Documents equal in both form a class.  They meet by hash, and equality is
   verified on the whole bag.  Of each class only as many documents are kept as
   an item can return, the smallest ids first.
3. Every class is scored once for each item, in blocks, and its documents take
   its score.

A term's weight is the scaled logarithm of how rare it is; repeats count less and
less, and long documents need more of them.  Scores are integers, so they don't
depend on the order of adding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.llm.storage import written
from clicklake.llm.tally import tally

#: Items are searched together as long as they have at most so many different terms.
TERMS_AT_ONCE = 200_000
_BLOCK = 1 << 21  # term counts in memory at once
#: Terms are runs of ASCII letters and digits and all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(_TERM_BYTES).split()


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def bags(spark: SparkSession, df: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """``doc``, ``length`` (its terms) and ``bag`` (the numbered terms and their counts) of documents with terms.

    A bag is two lists of 32-bit integers of equal length, sorted by term.
    """

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, found = [], []
            for content in batch["content"]:
                words = terms(content)
                counts = Counter(words)
                bag = sorted((numbers[t], n) for t, n in counts.items() if t in numbers)
                lengths.append(len(words))
                found.append(np.array(bag, np.int32).reshape(-1, 2).T.tobytes())
            yield pd.DataFrame({"doc": batch["doc"], "length": lengths, "bag": found})

    texts = df.select(F.col(key).alias("doc"), F.col(text).cast("binary").alias("content"))
    schema = f"doc {_type(texts, 'doc')}, length long, bag binary"
    reduced = texts.filter("content is not null").mapInPandas(reduce, schema)
    return written(spark, reduced.filter("length > 0"), "bags")


def _document_counts(found: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batch: pd.DataFrame) -> np.ndarray:
        bags = [np.frombuffer(b, np.int32) for b in batch["bag"]]
        held = np.concatenate([b[: len(b) // 2] for b in bags]) if bags else np.empty(0, np.int32)
        return np.bincount(held, minlength=size)

    return tally(found.select("bag"), count, size)


class Scorer:
    """The best classes of documents for each item among those seen so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, keep: int):
        self.items, self.weights, self.keep = items, weights, keep
        self.best: list[list[tuple]] = [[] for _ in items]  # (-score, smallest id, ids)

    def add(self, bags: list[bytes], lengths: np.ndarray, docs: list[np.ndarray]) -> None:
        """Scores a block of classes: their bags, length classes and documents."""
        pairs = [np.frombuffer(b, np.int32).reshape(2, -1) for b in bags]
        column = np.repeat(np.arange(len(pairs)), [p.shape[1] for p in pairs])
        term, count = np.concatenate(pairs, axis=1).astype(np.int64)
        parts = np.zeros((len(self.weights), len(pairs)), np.int64)
        parts[term, column] = self.weights[term] * (
            (1_000_000_000 * count) // (1000 * count + 8 * lengths[column])
        )
        for number, wanted in enumerate(self.items):
            scores = parts[wanted].sum(axis=0)
            best = self.best[number]
            least = max(1, -best[-1][0]) if len(best) == self.keep else 1
            if len(scores) > self.keep:
                least = max(least, np.partition(scores, -self.keep)[-self.keep])
            found = np.flatnonzero(scores >= least)
            if len(found):
                best += [(-int(scores[i]), docs[i][0], docs[i]) for i in found]
                best.sort(key=lambda entry: entry[:2])
                del best[self.keep :]


def _search(spark: SparkSession, df: DataFrame, key: str, text: str, items: dict, keep: int) -> DataFrame:
    numbers = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    found = bags(spark, df, key, text, numbers)
    documents, all_terms = found.agg(F.count("*"), F.sum("length")).first()
    weights = np.array(
        [floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in _document_counts(found, max(1, len(numbers))).tolist()],
        np.int64,
    )
    wanted = [np.array(sorted(numbers[t] for t in held), np.int64) for held in items.values()]

    length = F.expr(f"10 + (90 * length * {documents}) div {all_terms or 1}")
    equal = ["hash", "m", "bag"]
    classes = found.filter("length(bag) > 0 and doc is not null").select("doc", length.alias("m"), "bag")
    classes = classes.withColumn("hash", F.xxhash64("m", "bag"))
    place = F.row_number().over(Window.partitionBy(*equal).orderBy("doc"))
    classes = classes.withColumn("place", place).filter(F.col("place") <= keep).groupBy(*equal).agg(
        F.sort_array(F.collect_list("doc")).alias("docs")
    )
    rows = max(16, _BLOCK // max(1, len(numbers)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(wanted, weights, keep)
        for batch in batches:
            for at in range(0, len(batch), rows):
                block = batch.iloc[at : at + rows]
                scorer.add(list(block["bag"]), block["m"].to_numpy(), list(block["docs"]))
        best = [(i, -less, docs) for i, found in enumerate(scorer.best) for less, _, docs in found]
        yield pd.DataFrame(best, columns=["item", "score", "docs"])

    schema = f"item int, score long, docs array<{_type(found, 'doc')}>"
    scored = classes.select("m", "bag", "docs").mapInPandas(score, schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = scored.select("item", "score", F.explode("docs").alias("doc")).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= keep)


def search(
    spark: SparkSession, df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", keep: int = 10,
) -> DataFrame:
    """The ``keep`` documents that match each item best: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Both tables have an id and a ``text``.  Equal scores are ranked by smaller
    document id.  Documents that share no weighty term with an item aren't
    returned for it, so an item can have fewer rows or none.  Null texts have no
    terms; documents without an id count in the statistics but aren't returned;
    items with the same id are searched as one, repeated documents are ranked
    one by one.

    Items are the questions put to the corpus; they are read on the driver, in
    blocks of up to ``TERMS_AT_ONCE`` terms, and each block is one search.
    """
    rows = items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("content")).orderBy("item")
    blocks: list[dict] = [{}]
    held: set[bytes] = set()
    for row in rows.toLocalIterator():
        found = set(terms(row.content or b""))
        if len(held) > TERMS_AT_ONCE and row.item not in blocks[-1]:
            blocks.append({})
            held = set()
        held |= found
        blocks[-1].setdefault(row.item, set()).update(found)
    results = None
    for block in blocks:
        ids = spark.createDataFrame(list(enumerate(block)), f"item int, item_id {_type(rows, 'item')}")
        found = _search(spark, df, key, text, block, keep).join(F.broadcast(ids), "item").select(
            "item_id", F.col("rank").cast("int").alias("rank"), F.col("doc").alias("doc_id"), "score"
        )
        results = found if results is None else results.unionByName(found)
    return results
