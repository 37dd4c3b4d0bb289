"""Groups of spelling variants, found through an index of variable-length grams.

1. Grams of ``SHORTEST`` to ``LONGEST`` letters are counted over all words.  A
   gram gets longer versions in the dictionary only where it is frequent, so no
   gram stands in very many words and the dictionary's size has a fixed bound.
2. Each word is cut into the longest dictionary grams that start at each of its
   letters, without those inside another one.
3. One changed letter can only touch the grams near it.  For each word the
   largest number of grams that any one change can touch is worked out: its
   bound.  A word within one change shares all but so many of the grams, so it
   shares one of the ``bound + 1`` rarest.  Only these lists are merged.
4. Words that meet in a list are compared letter by letter.

What stands before a shared gram, or what follows it, is equal too, as there is
only one change; the lists are therefore kept apart by that.  Words so short that
one change can touch all their grams meet by what is left of them without a letter.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.storage import written

SHORTEST, LONGEST = 2, 4
#: A gram is lengthened if it makes up more than this share of all grams of its length,
EXTENDED_SHARE = 1 / 16_000
#: and the longer one is kept if it makes up this share.  There are at most 3 / KEPT_SHARE grams.
KEPT_SHARE = EXTENDED_SHARE / 16
_START, _END = "\x01", "\x02"


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: how often each word occurs, without short, rare and null ones."""
    counts = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """The grams of the column ``word`` that are worth a list of their own, with their counts."""
    marked = F.concat(F.lit(_START), "word", F.lit(_END))
    grams = F.flatten(F.transform(
        F.sequence(F.lit(SHORTEST), F.lit(LONGEST)),
        lambda size: F.transform(
            F.sequence(F.lit(1), F.length(marked) - size + 1), lambda at: F.substring(marked, at, size)
        ),
    ))
    long_enough = words.filter(F.length("word") >= LONGEST)
    counts = long_enough.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    total = long_enough.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    kept = {r.gram: r.n for r in counts.filter(F.col("n") > total * KEPT_SHARE).collect()}
    frequent = total * EXTENDED_SHARE
    return {g: n for g, n in kept.items() if len(g) == SHORTEST or kept.get(g[:-1], 0) > frequent}


class GramIndex:
    """Cuts words into dictionary grams and tells which lists a word must be looked up in."""

    def __init__(self, dictionary: dict[str, int]):
        self.counts = dictionary
        self.beginnings = {g[:i] for g in dictionary for i in range(SHORTEST, len(g))}
        self.insides = {g[i:j] for g in dictionary for i in range(1, len(g)) for j in range(i + SHORTEST, len(g) + 1)}

    def cut(self, text: str) -> tuple[list[int], list[int]]:
        """Where the grams of ``text`` start and end; both rise from gram to gram."""
        starts, ends = [], [0]
        for start in range(len(text) - SHORTEST + 1):
            end = min(start + LONGEST, len(text))
            while end - start > SHORTEST and text[start:end] not in self.counts:
                end -= 1
            if end > ends[-1]:
                starts.append(start)
                ends.append(end)
        return starts, ends[1:]

    def bound(self, text: str, starts: list[int], ends: list[int]) -> int:
        """The most grams that one inserted, deleted or replaced letter can touch.

        Left of the change a gram is touched if it, or one that starts before it,
        could become a longer one; right of it, if a new gram could enclose it.
        """
        worst = 0
        for at in range(1, len(text)):
            reach = at
            for start in range(max(0, at - LONGEST + 1), at):
                if at - start < SHORTEST or text[start:at] in self.beginnings:
                    reach = start
                    break
            first = min(bisect_left(starts, reach), bisect_right(ends, at))
            for rest in (at, at + 1)[: len(text) - at]:  # a letter inserted at `at`; the letter there changed
                end = rest
                while end < len(text) and (end + 1 - rest < SHORTEST or text[rest : end + 1] in self.insides):
                    end += 1
                worst = max(worst, max(bisect_left(starts, rest), bisect_right(ends, end)) - first)
        return worst

    def lists(self, word: str) -> list[str]:
        """The lists in which ``word`` meets every word within one change."""
        text = _START + word + _END
        starts, ends = self.cut(text)
        bound = self.bound(text, starts, ends)
        grams = [(text[a:b], a, b) for a, b in zip(starts, ends, strict=True)]
        rarest = sorted(grams, key=lambda gram: (self.counts.get(gram[0], 0), gram))[: bound + 1]
        found = [text[:end] for _, _, end in rarest] + [text[start:] for _, start, _ in rarest]
        if bound >= len(grams):
            found += [word, *{word[:i] + word[i + 1 :] for i in range(len(word))}]
        return found


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, each pair once.

    ``words`` has the columns ``word``, without nulls or repeats, and ``n``.
    Returns ``a``, ``a_n``, ``b`` and ``b_n``.
    """
    dictionary = gram_dictionary(words)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = GramIndex(dictionary)
        for batch in batches:
            word = batch["word"]
            yield batch.assign(
                letters=[sum(1 << i for i in {ord(c) % 63 for c in w}) for w in word],
                lists=[index.lists(w) for w in word],
            )

    entries = words.select("word", "n").mapInPandas(look_up, "word string, n long, letters long, lists array<string>")
    entries = written(spark, entries, "gram_lists")

    def side(name: str) -> DataFrame:
        return entries.select(
            F.explode("lists").alias("list"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"),
            F.col("letters").alias(f"{name}_letters"),
        )

    near = (
        (F.col("a") < F.col("b"))
        # One change adds and removes one kind of letter at most: a cheap test before the exact one.
        & (F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2)
        & (F.levenshtein("a", "b", 1) == 1)
    )
    return side("a").join(side("b"), "list").filter(near).select("a", "a_n", "b", "b_n").distinct()


def follow(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms that starts at each word ends.

    ``forms`` has ``word`` and ``form`` and no circles.  Every round doubles the
    steps made, so a chain of a thousand forms takes ten rounds.
    """
    reached = written(spark, forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        )
        step = written(spark, step, "roots")
        reached = step.drop("moved")
        if step.filter("moved").isEmpty():
            return reached


def spelling_variants(spark: SparkSession, words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Each word with the more usual word that it is likely a variant of.

    ``words`` has a row per occurrence, with the column ``word``; nulls, words
    under ``min_length`` letters and those seen less than ``min_count`` times
    are left out.  ``form`` is the most frequent word within one changed letter
    (of equally frequent ones the first in code-point order), if it is at least
    twice as frequent, else null; ``root`` is the end of the chain of forms.
    Also returns ``n`` and ``form_n``, the words' frequencies, and ``n_near``,
    the number of words within one changed letter.
    """
    counted = written(spark, count_words(words, min_length, min_count), "words")
    pairs = near_words(spark, counted)
    sides = F.array(
        F.struct(F.col("a").alias("word"), F.col("b_n").alias("n"), F.col("b").alias("form")),
        F.struct(F.col("b").alias("word"), F.col("a_n").alias("n"), F.col("a").alias("form")),
    )
    best = F.min(F.struct((-F.col("n")).alias("less"), "form")).alias("best")
    near = pairs.select(F.inline(sides)).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= 2 * F.col("n")
    found = written(spark, counted.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    ), "forms")
    roots = follow(spark, found.filter(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
