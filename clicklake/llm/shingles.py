"""Weighted word shingles of many texts at once, as numpy arrays.

A shingle is ``WORDS`` neighbouring words, split at ASCII white space.  Its
weight in a text is ``(1 + ln tf) * idf``, where ``idf`` runs from 1 for a
shingle that every document has to 2 for one that hardly any has.  Document
frequencies are counted in a table of ``BUCKETS`` hash buckets, so the table has
the same size for any corpus; buckets shared by rare shingles leave these all
about equally heavy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
BUCKETS = 1 << 18
#: Bytes of text that are hashed together; a longer text is hashed alone.
CHUNK_BYTES = 1 << 19
#: A text's number within its run must fit 16 bits.
MAX_TEXTS = 1 << 16

_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ORDER = np.uint64(0xC2B2AE3D27D4EB4F) ** np.arange(1, WORDS + 1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def chunks(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts' bytes in runs of about ``CHUNK_BYTES``, each with the place of its first text."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if run and (size + len(data) > CHUNK_BYTES or len(run) == MAX_TEXTS):
            yield start, run
            start, size, run = i, 0, []
        run.append(data)
        size += len(data) + 1
    if run:
        yield start, run


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where each word of the bytes ``data`` begins."""
    space = _SPACE[data]
    return np.flatnonzero(~space & np.concatenate(([True], space[:-1])))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the first word of each text (plus the end)."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    begins = word_starts(data)
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    powers = np.empty(len(data), dtype=np.uint64)
    powers[0] = 1
    powers[1:] = _BASE
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers, dtype=np.uint64)))
    powers[1:] = _INVERSE
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes = mix((sums[ends] - sums[begins]) * powers[begins])
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(begins, text_starts)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles: their text's number, 48-bit hash and count; and a hash of each text.

    Texts of fewer than ``WORDS`` words have one shingle of all their words, texts without words one
    empty shingle.  Texts whose words are equal have equal hashes.
    """
    hashes, first = word_hashes(texts)
    n_words = np.diff(first)
    n_shingles = np.maximum(n_words - WORDS + 1, 1)
    text = np.repeat(np.arange(len(texts)), n_shingles)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    at = first[text] + offset
    padded = np.concatenate((hashes, np.zeros(WORDS, np.uint64)))
    total = np.zeros(len(text), np.uint64)
    for i in range(WORDS):
        total += np.where(offset + i < n_words[text], padded[at + i] * _ORDER[i], np.uint64(0))
    total = mix(total)
    starts = np.cumsum(n_shingles) - n_shingles
    whole = mix(np.add.reduceat(total * (offset.astype(np.uint64) * np.uint64(2) + np.uint64(1)), starts))
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (total >> np.uint64(16)))
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts, whole


def bucket(shingle: np.ndarray) -> np.ndarray:
    """The frequency bucket of each shingle hash."""
    return (shingle >> np.uint64(30)).astype(np.int64)


def weights(shingle: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * idf[bucket(shingle)]


def idf_table(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """The inverse document frequency of each bucket, from 1 (in every document) to 2 (in one)."""
    n = max(documents, 2)
    share = np.clip(frequencies, 1, n) / n
    return (1 - np.log(share) / np.log(n)).astype(np.float64)
