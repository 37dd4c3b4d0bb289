"""Language identification by the nearest centroid.

A text becomes a TF-IDF vector of its letter pairs and triples, hashed into
``SIZE`` buckets and normalised.  The texts of each language are clustered, and a
new text gets the language of the centroid with the highest cosine.  A text that
is much farther from every centroid than the learned texts of its length is
rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.tally import tally

SIZE = 1 << 13
CENTROIDS = 4
#: Texts, over all languages, from which the centroids are fitted.
SAMPLE = 2_000
UNKNOWN = "und"
#: Below this share of the lowest similarity usual for its length, a text is rejected.
REJECT_SHARE = 0.25
_TEXTS, _CHARS = 256, 1 << 20  # texts and characters whose vectors are made at once
_SHARPNESS = 20.0  # how fast the score follows a lead in similarity
_LENGTHS = 40  # classes of text length, by powers of two


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter or a mark on one."""
    return np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(0x110000)])


def runs(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs small enough for one matrix, each with the place of its first text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (i - start == _TEXTS or size + len(text) > _CHARS):
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def gram_counts(texts: list[str]) -> np.ndarray:
    """How often each text holds the letter pairs and triples of each bucket; other characters part words."""
    padded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64), [len(t) for t in padded])
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (row[1:] != row[:-1])
    codes, row = codes[keep], row[keep]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] + codes[2:] * np.uint32(0xC2B2AE3D)
    found = np.zeros(len(texts) * SIZE, np.int64)
    for grams, last in ((pairs, 1), (triples, 2)):
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        inside = row[last:] == row[:-last]
        at = row[:-last] * SIZE + (grams >> np.uint32(32 - SIZE.bit_length() + 1))
        found += np.bincount(at[inside], minlength=len(found))
    return found.reshape(len(texts), SIZE)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF rows; a row without counts stays zero."""
    rows = np.log1p(counts, dtype=np.float32) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(0, _LENGTHS - 1)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` normalised centroids of normalised ``rows``, by spherical k-means."""
    draws = np.random.default_rng(0)
    centers = rows[[draws.integers(len(rows))]]
    while len(centers) < min(k, len(rows)):
        far = np.maximum(1 - (rows @ centers.T).max(axis=1), 0).astype(np.float64)
        if far.sum() < 1e-6:
            break
        centers = np.vstack((centers, rows[draws.choice(len(rows), p=far / far.sum())]))
    for _ in range(rounds):
        nearest = (rows @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(size > 0, sums / np.maximum(size, 1e-9), centers)
    return centers


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their language, the weights of buckets, and the lowest similarity per length class."""

    languages: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    idf: np.ndarray
    limits: np.ndarray

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """``language``, ``score`` (0 to 1), ``similarity`` and ``rejected`` of each text."""
        counts = gram_counts(texts)
        close = vectors(counts, self.idf) @ self.centroids.T
        best = np.full((len(texts), len(self.languages)), -1, np.float32)
        for i in range(len(self.languages)):
            best[:, i] = close[:, self.owner == i].max(axis=1)
        top = best.argmax(axis=1)
        lead = np.exp(_SHARPNESS * (best - best.max(axis=1, keepdims=True)))
        similarity = best.max(axis=1).astype(float).clip(0, 1)
        lettered = np.array([any(map(str.isalpha, t)) for t in texts])
        return pd.DataFrame({
            "language": np.where(lettered, np.array(self.languages, object)[top], UNKNOWN),
            "score": np.where(lettered, (1 / lead.sum(axis=1)).astype(float), 0.0),
            "similarity": np.where(lettered, similarity, 0.0),
            "rejected": ~lettered | (similarity < self.limits[_length_class(counts)]),
        })


def train(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel | None:
    """A model of the languages in ``lang``, learned from ``text``; None without labelled texts.

    The frequencies of letter groups cover all rows.  The centroids are fitted
    on about ``sample`` texts, an equal number for each language as far as there
    are so many.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None

    def count(batch: pd.DataFrame) -> np.ndarray:
        return sum((gram_counts(run) > 0).sum(axis=0) for _, run in runs(batch["text"].tolist()))

    found = tally(labelled.select("text"), count, SIZE)
    idf = (np.log((1 + sum(sizes.values())) / (1 + found)) + 1).astype(np.float32)

    def vectorise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, run in runs(batch["text"].tolist()):
                counts = gram_counts(run)
                rows = vectors(counts, idf).astype(np.float16)
                yield pd.DataFrame({
                    "lang": batch["lang"].iloc[first : first + len(run)].to_numpy(),
                    "length": _length_class(counts),
                    "vector": [x.tobytes() for x in rows],
                })

    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, sample / len(sizes) / n).otherwise(share)
    chosen = labelled.filter(F.rand(1) < share) if sum(sizes.values()) > sample else labelled
    chosen = chosen.mapInPandas(vectorise, "lang string, length int, vector binary").toPandas()
    rows = np.array([np.frombuffer(v, np.float16) for v in chosen["vector"]], np.float32)
    languages = sorted(chosen["lang"].unique())
    groups = [cluster(rows[(chosen["lang"] == lang).to_numpy()], centroids) for lang in languages]
    owner = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    model = np.vstack(groups)
    return LanguageModel(languages, model, owner, idf, _limits(rows @ model.T, chosen["length"].to_numpy()))


def _limits(close: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The similarity below which a text of each length class is rejected; longer texts have no lower limit."""
    limits = np.zeros(_LENGTHS)
    for i in range(_LENGTHS):
        own = close[length == i].max(axis=1) if (length == i).any() else np.zeros(0)
        limits[i] = REJECT_SHARE * np.quantile(own, 0.01) if len(own) >= 20 else limits[i - 1] if i else 0
    return np.maximum.accumulate(limits)


def identify(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``language``, ``score``, ``similarity`` and ``rejected`` for each text.

    Texts that are null or hold no letter are ``und``, score 0 and are rejected;
    so are all texts if there is no model.
    """
    if model is None:
        nothing = {"language": F.lit(UNKNOWN), "score": F.lit(0.0), "similarity": F.lit(0.0)}
        return F.struct(*(v.alias(k) for k, v in nothing.items()), F.lit(True).alias("rejected"))

    @F.pandas_udf("language string, score double, similarity double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [model.predict(run) for _, run in runs(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else model.predict([""]).iloc[:0]

    return predict.asNondeterministic()(text)  # so that it runs once, whatever uses its result
