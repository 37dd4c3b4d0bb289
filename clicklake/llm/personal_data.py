"""Personal data in texts: written rules, and a skip-chain random field for what they miss.

The rules find e-mail and IP addresses, card and phone numbers by their form.
They can't see a phone number that is repeated without its country code, or two
card numbers in a row.  The random field labels each word that holds a digit or
an ``@``.  Neighbouring words share a potential, and so do distant words with
the same or similar digits, so a label that is clear in one place carries over
to the others.  Loopy message passing makes the labels of a document agree.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Texts with digits from which the field's weights are fitted.
SAMPLE = 4_000
#: A word gets a label only if it is at least so probable.
MIN_PROBABILITY = 0.9
_ROUNDS = 15
#: What a label by the written rules adds to a word's weight for it.
_CERTAIN = 20.0

Span = tuple[str, int, int]

_MARK = re.compile(r"[0-9@]")
_NUMBERS = re.compile(r"\+?[0-9][ ().0-9-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_SPACE = re.compile(r"\s")


def digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def luhn(number: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = number[-1::-2], number[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_card(number: str) -> bool:
    return 14 <= len(number) <= 19 and luhn(number)


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = _local_start(text, done, at)
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _local_start(text: str, low: int, at: int) -> int:
    start = at
    while start > low and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
        start -= 1
    return start


def rule_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """The spans that the written rules find, and the places of numbers that have a rule's form but fail its check.

    Per kind, matches are taken from the left and don't overlap.
    """
    found: list[Span] = [("email", *span) for span in _emails(text)]
    failed = []
    for zone in _NUMBERS.finditer(text):
        if zone.end() - zone.start() < 7:
            continue
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            for m in pattern.finditer(text, zone.start(), zone.end()):
                number = digits(m[0])
                if is_ip(m[0]) if kind == "ip" else is_card(number) if kind == "card" else 10 <= len(number) <= 15:
                    found.append((kind, *m.span()))
                elif len(number) >= 14:
                    failed.append(m.span())
    return in_order(found), failed


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


# ---- the skip-chain field ----

LABELS = ("none", *KINDS)
_CONTACT = re.compile(r"(?:tel|phone|call|fax|mobil|card|visa|carte|karte|tarjeta|mail)", re.IGNORECASE)
#: What is known of a word, with the weight that each label starts from (none, email, ip, card, phone).
FEATURES = {
    "always": (3, -2, -2, -2, -2),
    "address": (0, 8, 0, 0, 0),
    "at sign": (0, 1, 0, 0, 0),
    "four numbers up to 255": (0, 0, 8, 0, 0),
    "card length, right check digit": (0, 0, 0, 9, 0),
    "card length, wrong check digit": (4, 0, 0, -2, 0),
    "10 to 13 digits": (0, 0, 0, 0, 1),
    "7 to 9 digits": (0, 0, 0, 0, 1),
    "3 to 6 digits": (0, 0, 0, 0, 0),
    "1 or 2 digits": (1, 0, 0, 0, 0),
    "plus first": (0, 0, 0, 0, 5),
    "bracket": (0, 0, 0, 0, 3),
    "letters and digits": (3, 0, 0, 0, -2),
    "after a contact word": (0, 0.5, 0, 0.5, 1),
}
_PRIOR = np.array(list(FEATURES.values()), float)
_NEXT = np.diag([0.0, 0, 0, 0, 5])  # words of one number follow each other
_SAME = np.diag([0.0, 8, 8, 8, 8])  # repeated words mean the same


@dataclass
class Words:
    """The words with a digit or ``@`` of some texts, and the pairs of them that share a potential."""

    places: list[tuple[int, int, int]]  # text, start, end
    features: np.ndarray
    neighbours: np.ndarray  # pairs in order of place
    repeats: np.ndarray


def _features(word: str, before: str) -> list[bool]:
    number = digits(word)
    n = len(number)
    form = word.strip("()[]<>,;:!?\"'.")
    card = 14 <= n <= 19 and not any(c.isalpha() for c in word)
    good = card and luhn(number)
    return [
        True, "@" in word and "." in word.rpartition("@")[2].strip("."), "@" in word,
        bool(_IP.fullmatch(form)) and is_ip(form), good, card and not good,
        10 <= n <= 13, 7 <= n <= 9, 3 <= n <= 6, 1 <= n <= 2, word[0] == "+", "(" in word or ")" in word,
        n > 0 and "@" not in word and any(c.isalpha() for c in word), bool(_CONTACT.search(before)),
    ]


def marked_words(texts: list[str]) -> Words:
    """Each word is linked to the last one with the same digits or the same last seven, or the same address."""
    places, rows, neighbours, repeats = [], [], [], []
    for number, text in enumerate(texts):
        last: dict[str, int] = {}
        end = 0
        mark = _MARK.search(text)
        while mark:
            start = max(text.rfind(c, end, mark.start()) for c in " \n\t\r")
            start = start + 1 if start >= 0 else end
            stop = _SPACE.search(text, mark.end())
            before, end = end, stop.start() if stop else len(text)
            word, me = text[start:end], len(places)
            if me and places[-1][0] == number and start - before == 1:
                neighbours.append((me - 1, me))
            n = digits(word)
            keys = {word.lower().strip(".,;:()<>")} if "@" in word else {n, n[-7:]} if len(n) >= 7 else ()
            repeats += {(last[k], me) for k in keys if k in last}
            last |= dict.fromkeys(keys, me)
            places.append((number, start, end))
            rows.append(_features(word, text[max(0, start - 12) : start]))
            mark = _MARK.search(text, end)
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Words(places, np.array(rows, float).reshape(-1, len(FEATURES)), pairs(neighbours), pairs(repeats))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass(frozen=True)
class Field:
    """Weights of the features, and potentials of neighbouring and of repeated words."""

    features: np.ndarray
    following: np.ndarray
    same: np.ndarray

    def probabilities(self, words: Words, known: np.ndarray) -> np.ndarray:
        """Each word's label probabilities after rounds of messages between linked words.

        ``known`` holds the labels that the written rules give, 0 for none.
        """
        own = words.features @ self.features
        sure = np.flatnonzero(known > 0)
        own[sure, known[sure]] += _CERTAIN
        links = np.vstack((words.neighbours, words.repeats))
        n = len(links)
        table = np.concatenate((
            np.broadcast_to(self.following, (len(words.neighbours), 5, 5)),
            np.broadcast_to(self.same, (len(words.repeats), 5, 5)),
        ))
        table = np.concatenate((table, table.transpose(0, 2, 1)))  # to the later word, then to the earlier
        source, target = np.concatenate((links, links[:, ::-1])).T
        back = np.concatenate((np.arange(n, 2 * n), np.arange(n)))
        messages = np.zeros((2 * n, len(LABELS)))
        belief = own
        for _ in range(_ROUNDS if n else 0):
            rest = belief[source] - messages[back]
            new = _log_sum(rest[:, :, None] + table, axis=1)
            messages = 0.5 * messages + 0.5 * (new - _log_sum(new, axis=1)[:, None])
            belief = own.copy()
            np.add.at(belief, target, messages)
        return np.exp(belief - _log_sum(belief, axis=1)[:, None]) if len(own) else own


PRIOR = Field(_PRIOR, _NEXT, _SAME)


def _rule_labels(spans: list[tuple[list[Span], list[tuple[int, int]]]], words: Words) -> np.ndarray:
    """Each word's label by the written rules; -1 where a number has their form but fails their check."""
    labels = np.zeros(len(words.places), np.int64)
    marked = [
        (text, start, end, LABELS.index(kind))
        for text, (rules, _) in enumerate(spans) for kind, start, end in rules
    ] + [(text, start, end, -1) for text, (_, failed) in enumerate(spans) for start, end in failed]
    # words are in order and don't overlap, so those that a span touches follow each other
    for text, start, end, label in marked:
        i = bisect_right(words.places, (text, start), key=lambda w: (w[0], w[2]))
        while i < len(labels) and words.places[i][0] == text and words.places[i][1] < end:
            if labels[i] <= 0:
                labels[i] = label
            i += 1
    return labels


def fit(texts: list[str], steps: int = 200, rate: float = 0.5, pull: float = 0.02) -> Field:
    """The field that best predicts what the rules find from each word and the labels of linked words.

    Weights stay near :data:`PRIOR` where the texts say little.
    """
    words = marked_words(texts)
    labels = _rule_labels([rule_spans(t) for t in texts], words)
    known = labels >= 0
    if not known.any():
        return PRIOR
    truth = np.eye(len(LABELS))[np.maximum(labels, 0)] * known[:, None]
    (a, b), (c, d) = words.neighbours.T, words.repeats.T
    w, t, s = _PRIOR.copy(), _NEXT.copy(), _SAME.copy()
    for _ in range(steps):
        logits = words.features @ w
        np.add.at(logits, b, truth[a] @ t)
        np.add.at(logits, a, truth[b] @ t.T)
        np.add.at(logits, d, truth[c] @ s)
        np.add.at(logits, c, truth[d] @ s.T)
        error = (truth - np.exp(logits - _log_sum(logits, axis=1)[:, None])) * known[:, None] / known.sum()
        w += rate * (words.features.T @ error - pull * (w - _PRIOR))
        t += rate * (truth[a].T @ error[b] + error[a].T @ truth[b] - pull * (t - _NEXT))
        g = truth[c].T @ error[d] + truth[d].T @ error[c]
        s += rate * ((g + g.T) / 2 - pull * (s - _SAME))
    return Field(w, t, s)


def train(texts: DataFrame, sample: int = SAMPLE) -> Field:
    """A field fitted on about ``sample`` values of ``text`` that hold a digit or ``@``."""
    marked = texts.filter(F.col("text").rlike("[0-9@]")).select("text")
    n = marked.count()
    chosen = marked.filter(F.rand(1) < sample / n) if n > sample else marked

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # only the surroundings of marked words are needed
            yield pd.DataFrame({"text": [_surroundings(t) for t in batch["text"]]})

    return fit([r.text for r in chosen.mapInPandas(shorten, "text string").collect()])


def _surroundings(text: str, reach: int = 40) -> str:
    parts, end = [], 0
    for number, start, stop in marked_words([text]).places:
        del number
        parts.append(text[max(end, start - reach) : stop])
        end = stop
    return "".join(parts)


def _complete(kind: str, text: str) -> bool:
    n = digits(text)
    if kind == "phone":
        return 10 <= len(n) <= 15
    return is_card(n) if kind == "card" else True


def find(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the written rules, and those that the field adds beside them."""
    words = marked_words(texts)
    spans = [rule_spans(t) for t in texts]
    found = [(rules, []) for rules, _ in spans]
    known = _rule_labels(spans, words)
    p = field.probabilities(words, known)
    label = np.where(p[:, 1:].max(axis=1) >= MIN_PROBABILITY, p[:, 1:].argmax(axis=1), -1) if len(p) else []
    linked = {b for _, b in words.neighbours.tolist()}
    last = None
    for i, (number, start, end) in enumerate(words.places):
        if label[i] < 0:
            last = None
            continue
        text, kind = texts[number], KINDS[label[i]]
        added = found[number][1]
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        if start == end or known[i] > 0:
            last = None
        elif last == kind and i in linked and added and not _complete(kind, text[added[-1][1] : added[-1][2]]):
            added[-1] = (kind, added[-1][1], end)
        else:
            added.append((kind, start, end))
            last = kind
    return found


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    parts, done = [], 0
    for kind, start, end in in_order(spans):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def detect(text: Column, field: Field) -> Column:
    """For each text a struct: counts of the rules' spans, their SHA-256, all ``spans``, and ``redacted``.

    A span is ``kind:start:end`` in code points, end exclusive; spans are in
    order of their start, then of :data:`KINDS`.  ``redacted`` is null if
    nothing was found.  A null text counts as empty.
    """

    @F.pandas_udf(
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, redacted string"
    )
    def spans_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            rows = []
            for text, (rules, added) in zip(texts, find(texts, field), strict=True):
                every = in_order(rules + added)
                rows.append((
                    *(sum(k == kind for k, _, _ in rules) for kind in KINDS),
                    hashlib.sha256(joined(rules).encode()).hexdigest(), joined(every),
                    redacted(text, every) if every else None,
                ))
            yield pd.DataFrame(rows, columns=[
                "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "redacted"
            ])

    return spans_of.asNondeterministic()(text)  # so that it runs once, whatever uses its result
