"""Document quality by attention over passages.

A text is cut into passages of ``PASSAGE`` bytes.  Each is described by how often
it uses each kind of character and how it repeats words, and encoded by a small
network.  Gated attention weighs the passages, and the weighted mean of their
codes is scored.  Only whole documents have labels; which passages matter is
learned from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm import shingles as sh
from clicklake.llm.storage import with_keys

PASSAGE = 512
CODE = 24
#: Labelled documents from which the network is fitted.
SAMPLE = 6_000
_EPOCHS, _BATCH, _RATE, _DECAY = 30, 128, 0.01, 1e-4


def _kinds() -> np.ndarray:
    """The kind of each byte: one for each ASCII sign, and one each for digits, letters and white space."""
    kinds = np.zeros(256, np.int64)
    signs = [i for i in range(33, 127) if not chr(i).isalnum()]
    for i in range(256):
        c = chr(i)
        if i in signs:
            kinds[i] = 7 + signs.index(i)
        elif i < 128:
            kinds[i] = 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c == "\n" else 4
        else:  # the second byte of accented letters of western Europe tells their case
            kinds[i] = 5 if i < 0xA0 else 6
    return kinds


_KIND = _kinds()
_KINDS = int(_KIND.max()) + 1
FEATURES = _KINDS + 4


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the first passage of each text.  An empty text has one passage."""
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    n_passages = np.maximum((sizes - 1 + PASSAGE // 2) // PASSAGE, 1)  # a short rest joins the last one
    first = np.cumsum(n_passages) - n_passages
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.minimum((np.arange(len(data)) - starts[text]) // PASSAGE, n_passages[text] - 1) + first[text]
    total = int(n_passages.sum())
    kinds = np.bincount(place * _KINDS + _KIND[data], minlength=total * _KINDS).reshape(total, _KINDS)
    rows = np.zeros((total, FEATURES), np.float32)
    rows[:, :_KINDS] = np.sqrt(kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1))

    words, _ = sh.word_hashes(texts)
    begins = sh.word_starts(data)
    at = place[begins]
    n_words = np.maximum(np.bincount(at, minlength=total), 1)
    for column, lag in ((0, 1), (1, 2)):
        same = np.zeros(len(words))
        same[lag:] = (words[lag:] == words[:-lag]) & (text[begins[lag:]] == text[begins[:-lag]])
        rows[:, _KINDS + column] = np.bincount(at, weights=same, minlength=total) / n_words
    distinct = np.unique(words ^ sh.mix(at.astype(np.uint64)), return_index=True)[1]
    rows[:, _KINDS + 2] = np.bincount(at[distinct], minlength=total) / n_words
    rows[:, _KINDS + 3] = np.log1p(np.bincount(place, minlength=total) / n_words) / 4
    return rows, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """The network's weights and the features' usual values."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def score(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text, given its passages."""
        return _forward(self.weights, (rows - self.mean) / self.spread, first)["p"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    code = np.tanh(x @ w["encode"] + w["encode_0"])
    view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
    logit = (view * gate) @ w["attend"]
    size = np.diff(np.append(first, len(x)))
    peak = np.repeat(np.maximum.reduceat(logit, first), size)
    share = np.exp(logit - peak)
    share /= np.repeat(np.add.reduceat(share, first), size)
    pooled = np.add.reduceat(code * share[:, None], first, axis=0)
    p = _sigmoid(pooled @ w["score"] + w["score_0"])
    return {"code": code, "view": view, "gate": gate, "share": share, "size": size, "pooled": pooled, "p": p}


def _gradient(
    w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray
) -> dict[str, np.ndarray]:
    """Of the mean log loss."""
    f = _forward(w, x, first)
    error = (f["p"] - label) / len(label)
    pooled = np.repeat(error[:, None] * w["score"], f["size"], axis=0)
    gain = (pooled * f["code"]).sum(axis=1) * f["share"]
    logit = gain - f["share"] * np.repeat(np.add.reduceat(gain, first), f["size"])
    both = logit[:, None] * w["attend"]
    view = both * f["gate"] * (1 - f["view"] ** 2)
    gate = both * f["view"] * f["gate"] * (1 - f["gate"])
    code = pooled * f["share"][:, None] + view @ w["view"].T + gate @ w["gate"].T
    code *= 1 - f["code"] ** 2
    return {
        "encode": x.T @ code, "encode_0": code.sum(axis=0),
        "view": f["code"].T @ view, "gate": f["code"].T @ gate,
        "attend": (f["view"] * f["gate"]).T @ logit,
        "score": f["pooled"].T @ error, "score_0": error.sum(),
    }


def fit(bags: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """The network for documents given as arrays of passages, with labels 0 and 1 (Adam, fixed seed)."""
    draws = np.random.default_rng(0)
    everything = np.vstack(bags)
    mean, spread = everything.mean(axis=0), everything.std(axis=0) + 0.02
    bags = [(b - mean) / spread for b in bags]
    shapes = {"encode": (FEATURES, CODE), "view": (CODE, CODE), "gate": (CODE, CODE), "attend": (CODE,), "score": (CODE,)}
    w = {k: draws.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()}
    w |= {"encode_0": np.zeros(CODE), "score_0": np.zeros(())}
    moving = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    for _ in range(_EPOCHS):
        order = draws.permutation(len(bags))
        for at in range(0, len(order), _BATCH):
            chosen = order[at : at + _BATCH]
            size = np.array([len(bags[i]) for i in chosen])
            g = _gradient(w, np.vstack([bags[i] for i in chosen]), np.cumsum(size) - size, labels[chosen])
            step += 1
            for k, v in w.items():
                grad = g[k] + _DECAY * v
                m, s = (0.9 * moving[k][0] + 0.1 * grad, 0.999 * moving[k][1] + 0.001 * grad**2)
                moving[k] = (m, s)
                w[k] = v - _RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return QualityModel({k: v.astype(np.float32) for k, v in w.items()}, mean, spread)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """A model learned from about ``sample`` labels; None without labels.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``.  Labels other than 0 and 1, and those without a document, are left
    out; null texts count as empty.
    """
    labels = labels.filter(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int"))
    known = with_keys(labels, documents, "doc_id")
    n = known.count()
    if n > sample:
        known = known.filter(F.rand(1) < sample / n)
    chosen = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # sample rows at most

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, run in sh.chunks(batch["text"].fillna("").tolist()):
                rows, first = passages(run)
                yield pd.DataFrame({
                    "label": batch["label"].iloc[start : start + len(run)].to_numpy(),
                    "passages": [x.astype(np.float32).tobytes() for x in np.split(rows, first[1:])],
                })

    found = chosen.select("label", "text").mapInPandas(describe, "label int, passages binary").toPandas()
    if found.empty:
        return None
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in found["passages"]]
    return fit(bags, found["label"].to_numpy(float))


def score(text: Column, model: QualityModel | None) -> Column:
    """The probability, 0 to 1, that a text is good; a half for all texts without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [model.score(*passages(run)) for _, run in sh.chunks(batch.fillna("").tolist())]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0), dtype=float)

    return predict.asNondeterministic()(text)  # so that it runs once, whatever uses its result
