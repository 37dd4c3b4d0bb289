"""The training-data operators applied to the source tables, one query each.

Each function takes a ``SparkSession`` and the folder that holds the tables
``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet, works on
whole tables and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import (
    decontaminate,
    language,
    near_dedup,
    page_text,
    personal_data,
    quality,
    search,
    segmentations,
    shards,
    simhash,
    web_archive,
)
from clicklake.queries import source


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash, its likeness to an edited copy and to the next document, and near ones."""
    return simhash.fingerprint_report(spark, source(spark, root, "documents"), "doc_id", "text")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Each document and benchmark item whose texts overlap, replaced words included."""
    return decontaminate.find_overlaps(
        spark, source(spark, root, "documents"), source(spark, root, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the smallest id of its group of near copies."""
    return near_dedup.near_duplicates(spark, source(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents; the rest is held out."""
    documents = source(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.train(documents.filter(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score",
        "found.similarity", "found.rejected",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, learned from two thirds of the documents; the rest is held out."""
    documents = source(spark, root, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    labels = source(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(documents.filter(~held_out), labels)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in each document: counts and a digest of what the rules find, and all spans."""
    documents = source(spark, root, "documents").select("doc_id", "text")
    field = personal_data.train(documents)
    found = documents.select("doc_id", personal_data.detect(F.col("text"), field).alias("found"))
    return found.select("doc_id", "found.*").drop("redacted")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page's WARC record, written to ZIP archives and read back by byte ranges."""
    return web_archive.archive_and_read(spark, source(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sampled_segmentations(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Two distinct sampled SentencePiece segmentations of each document.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentations.segmentations(source(spark, root, "documents"), "doc_id", "text", model_file)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page, without menus, adverts and other page furniture."""
    return page_text.main_text(source(spark, root, "pages"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in one of 40 shards of about equal size; copies of a text share a shard."""
    placed = shards.shard(spark, source(spark, root, "documents"), "doc_id", "text", 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),  # adding a shard packs everything anew
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(spark, source(spark, root, "documents"), source(spark, root, "benchmark"))
