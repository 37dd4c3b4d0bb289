"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A store is a folder on shared storage.  Documents arrive, change and go in
numbered batches.  A batch is written in two parts: the new count of each changed
document, and by how much the totals change.  The totals are the sum of the
changes of all committed batches, so no earlier document is ever counted again.

A batch counts once it is listed in ``commits``.  Applying it again after success
does nothing; after a failure it starts anew and ignores the files left behind.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

GROUPS = ["source", "lang", "version"]
_COUNTS = "doc_id long, source string, lang string, version string, n_tokens long"
_CHANGES = "source string, lang string, version string, documents long, tokens long"
_COMMITS = "batch long, attempt string"
#: How the tokenizer's rank files expect text to be split.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def version_of(rank_file: str) -> str:
    """The tokenizer version that a rank file stands for: its name without the ending."""
    return os.path.basename(rank_file).partition(".")[0]


def token_count(text: Column, rank_file: str) -> Column:
    """The number of tokens of each text; a null text has none.  The file must exist on every executor."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _encoding(rank_file).encode_ordinary
        for batch in batches:
            yield pd.Series([len(encode(t)) if t else 0 for t in batch], dtype="int64")

    return count.asNondeterministic()(text)  # so that it runs once, whatever uses its result


def _table(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{store}/{name}")
    except AnalysisException:  # nothing has been written yet
        return spark.createDataFrame([], schema)


def committed(spark: SparkSession, store: str) -> dict[int, str]:
    """The attempt that counts for each committed batch."""
    rows = _table(spark, store, "commits", _COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return {row.batch: row.attempt for row in rows.collect()}


def _parts(spark: SparkSession, store: str, name: str, schema: str, attempts: dict[int, str]) -> DataFrame:
    """The rows of some attempts, with their ``batch``."""
    if not attempts:
        return spark.createDataFrame([], f"{schema}, batch long")
    paths = [f"{store}/{name}/batch={batch}/attempt={attempt}" for batch, attempt in attempts.items()]
    rows = spark.read.schema(f"{schema}, batch long").option("basePath", f"{store}/{name}").parquet(*paths)
    return rows.select(*spark.createDataFrame([], schema).columns, "batch")


def apply_batch(spark: SparkSession, store: str, batch: int, changes: DataFrame) -> bool:
    """Applies ``changes`` as ``batch``; returns whether it did, and not an earlier call.

    ``changes`` has ``doc_id``, ``source``, ``lang``, ``version`` and
    ``n_tokens``: the document's new count under that version, or null if it is
    gone.  Other columns are ignored.  Of several changes to one document and
    version, that with the highest count holds.  Rows without an id can't be
    changed later; each one counts.  Batches must be applied in order of their
    numbers.
    """
    done = committed(spark, store)
    if batch in done:
        return False
    if done and batch < max(done):
        raise ValueError(f"batch {batch} comes after batch {max(done)}")
    attempt = uuid.uuid4().hex
    place = f"batch={batch}/attempt={attempt}"
    rows = changes.select(*(F.col(c).cast(t) for c, t in (x.split() for x in _COUNTS.split(", "))))
    rows.write.parquet(f"{store}/counts/{place}")

    new = _parts(spark, store, "counts", _COUNTS, {batch: attempt})
    old = _parts(spark, store, "counts", _COUNTS, done)
    touched = new.filter("doc_id is not null").select("doc_id", "version").distinct()
    old = old.join(touched, ["doc_id", "version"], "left_semi").select(*new.columns)
    states = new.filter("doc_id is not null").unionByName(old)
    # of each document's states, the newest is added and the one before it taken back
    latest = states.groupBy("doc_id", "version", "batch").agg(
        F.max(F.struct("n_tokens", "source", "lang")).alias("state")
    )
    order = Window.partitionBy("doc_id", "version").orderBy(F.desc("batch"))
    signed = latest.withColumn("age", F.row_number().over(order)).filter("age <= 2").select(
        "state.source", "state.lang", "version", "state.n_tokens",
        F.when(F.col("age") == 1, 1).otherwise(-1).alias("sign"),
    )
    nameless = new.filter("doc_id is null").select(*GROUPS, "n_tokens", F.lit(1).alias("sign"))
    totals = signed.unionByName(nameless).filter("n_tokens is not null").groupBy(*GROUPS).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
    )
    totals.write.parquet(f"{store}/changes/{place}")
    spark.createDataFrame([(batch, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``documents`` and ``tokens`` for each source, language and version that has any."""
    changes = _parts(spark, store, "changes", _CHANGES, committed(spark, store))
    sums = changes.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.filter("documents != 0")
