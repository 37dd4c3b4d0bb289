"""From raw documents to training data: five stages, each working on what the one before kept.

Every stage is a function of ``(spark, docs, sf_dir)``.  ``docs`` has the columns
of the table ``documents``; all stages but the last return these columns.
``sf_dir`` holds the other source tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import decontaminate, language, near_dedup, personal_data, segmentations
from clicklake.llm.storage import with_keys, written
from clicklake.queries import source


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that resemble none of the corpus's languages; fills in missing languages."""
    model = language.train(docs)
    found = docs.withColumn("__found", language.identify(F.col("text"), model)).filter("not __found.rejected")
    return found.withColumn("lang", F.coalesce("lang", "__found.language")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return near_dedup.keep_first(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    leaks = decontaminate.find_overlaps(spark, docs, source(spark, sf_dir, "benchmark"))
    leaks = written(spark, leaks.select("doc_id").distinct(), "leaks")
    return with_keys(docs, leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind, such as ``<EMAIL>``."""
    found = docs.withColumn("__found", personal_data.detect(F.col("text"), personal_data.train(docs)))
    masked = F.col("__found.redacted")
    size = F.when(masked.isNull(), F.col("n_chars")).otherwise(F.length(masked))
    return found.withColumns({
        "text": F.coalesce(masked, "text"), "n_chars": size.cast(docs.schema["n_chars"].dataType)
    }).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled SentencePiece segmentations of each text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentations.segmentations(docs, "doc_id", "text", model_file)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("segmentations", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each stage's result written as Parquet and read again."""
    docs = source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name)
    return docs
