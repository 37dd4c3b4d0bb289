"""Spelling variants, shards and ranked search against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from clicklake.llm import search, shards, spelling

DOCS = "doc_id long, text string"


def one_change_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed: int, number: int, letters: str) -> Counter:
    """Words of few letters, many of them one change apart, with skewed frequencies."""
    draws = random.Random(seed)
    words: Counter = Counter()
    for _ in range(number):
        word = "".join(draws.choice(letters) for _ in range(draws.randint(5, 11)))
        for _ in range(4):
            words[word] += draws.choice((3, 4, 6, 9, 40))
            at = draws.randrange(len(word))
            word = word[:at] + draws.choice((letters[0], "", "x", word[at] * 2)) + word[at + 1 :]
    return words


@pytest.mark.parametrize("letters", ["ab", "stoneé", "abcdefghijklmnop"])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, letters):
    words = made_up_words(1, 120, letters)
    words["a" * 3000] = 5  # a very long word and its variant
    words["a" * 3001] = 3
    df = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)] + [(None,)], "word string")
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in kept if one_change_apart(w, x)] for w in kept}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-kept[x], x), default=None)
        if best and kept[best] >= 2 * kept[w]:
            form[w] = best
    expected = set()
    for w, n in kept.items():
        root = w
        while root in form:
            root = form[root]
        expected.add((w, form.get(w), root, n, len(near[w]), kept.get(form.get(w))))
    assert {tuple(r) for r in spelling.spelling_variants(spark, df).collect()} == expected


def test_no_change_touches_more_grams_than_the_bound():
    words = list(made_up_words(2, 60, "stone"))
    grams = Counter(f"\1{w}\2"[i : i + q] for w in words for q in (2, 3, 4) for i in range(len(w) + 3 - q))
    for least in (0, 5, 50):
        index = spelling.GramIndex({g: n for g, n in grams.items() if len(g) == 2 or n > least})

        def cut(word: str) -> Counter:
            text = f"\1{word}\2"
            return Counter(text[a:b] for a, b in zip(*index.cut(text), strict=True))

        for w in words[:80]:
            text = f"\1{w}\2"
            bound = index.bound(text, *index.cut(text))
            for i in range(len(w) + 1):
                for new in (w[:i] + w[i + 1 :], w[:i] + "t" + w[i + 1 :], w[:i] + "s" + w[i:], w[:i] + "?" + w[i:]):
                    assert (cut(w) - cut(new)).total() <= bound


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark, spark.createDataFrame([], "word string")).count() == 0


def test_best_fit_takes_the_fullest_shard_that_has_room():
    draws = random.Random(3)
    sizes = sorted((draws.randint(1, 60) for _ in range(3000)), reverse=True)
    rooms: list[int] = []  # plain best fit, group by group
    for size in sizes:
        fits = [i for i, room in enumerate(rooms) if room >= size]
        at = min(fits, key=lambda i: rooms[i]) if fits else len(rooms)
        if not fits:
            rooms.append(100)
        rooms[at] -= size
    runs = sorted(Counter(sizes).items(), reverse=True)
    number, placements = shards.pack(runs, 100)
    left = [100] * number
    for size, first, end, shard in placements:
        left[shard] -= size * (end - first)
    assert sorted(left) == sorted(rooms)


def test_shards_are_even_and_keep_copies_together(spark):
    draws = random.Random(4)
    texts = ["x" * draws.randint(1, 3000) + str(i) for i in range(600)]
    rows = [(i, draws.choice(texts)) for i in range(2000)] + [(5000 + i, "hot copy " * 20) for i in range(500)]
    rows += [(9000, None), (9001, ""), (None, "é€"), (9002, "again"), (9002, "again")]
    df = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as shard", "2 as size", "3 as bytes")
    found = shards.shard(spark, df, "doc_id", "text", 8).collect()
    contents = {i: (t or "").encode() for i, t in rows}
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    places, slots, filled = defaultdict(set), defaultdict(list), Counter()
    for r in found:
        assert r.size == len(contents[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(contents[r.doc_id])
        places[contents[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        filled[r.shard] += r.size
    assert all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(filled) == 8 and max(filled.values()) < 1.002 * min(filled.values())


def test_a_group_larger_than_its_share_gets_a_shard_and_the_rest_stay_even(spark):
    rows = [(i, "the same text") for i in range(900)] + [(1000 + i, f"text {i:04d}") for i in range(600)]
    found = shards.shard(spark, spark.createDataFrame(rows, DOCS), "doc_id", "text", 4).toPandas()
    assert sorted(found.groupby("shard").size()) == [200, 200, 200, 900]


def test_shards_of_a_fixed_capacity_and_of_nothing(spark):
    df = spark.createDataFrame([(i, "x" * 34) for i in range(3)] + [(9, "y" * 500)], DOCS)
    found = shards.shard(spark, df, "doc_id", "text", None, 200).toPandas()
    assert found.groupby("shard")["size"].sum().tolist() == [516, 150]
    assert shards.shard(spark, df.limit(0), "doc_id", "text").count() == 0


def test_rows_are_numbered_without_gaps_in_any_number_of_parts(spark):
    df = spark.range(1000).selectExpr("id", "least(id % 7, 3) as kind")
    numbered = shards.number_rows(df, "kind", ["id"], "n", 6).toPandas()
    assert numbered.groupby("kind").n.apply(lambda n: sorted(n) == list(range(len(n)))).all()


PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return PATTERN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 25)  # several blocks of items
    monkeypatch.setattr(search, "_BLOCK", 600)  # and of documents
    draws = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["École", "naïve", "ÉTÉ", "x·y", "7", "Ab"]
    rows = [(i, " ".join(draws.choices(vocabulary, k=draws.randint(1, 12)))) for i in range(300)]
    rows += [(i + 1000, "w1, w2; w2! common") for i in range(40)]  # copies that tie
    rows += [(2000, None), (2001, "... !"), (2002, ""), (7, "W1-w2/W2 common"), (2003, "w3 " * 5000)]
    items = [(1, "w1 w2 w2"), (2, "w3 école ÉTÉ"), (3, None), (4, "unheard"), (5, "common"), (5, "w9"), (None, "w5 7")]
    items += [(10 + i, " ".join(draws.choices(vocabulary, k=6))) for i in range(12)]
    documents = [(i, Counter(plain_terms(t))) for i, t in rows]
    documents = [(i, c, c.total()) for i, c in documents if c]
    total = sum(n for *_, n in documents)
    held = Counter(t for _, c, _ in documents for t in c)
    asked = defaultdict(set)
    for i, t in items:
        asked[i] |= set(plain_terms(t))
    expected = []
    for item, wanted in asked.items():
        scores = []
        for doc, counts, n in documents:
            m = 10 + (90 * n * len(documents)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(documents) + 2) / (2 * held[t] + 1)))
                * ((10**9 * counts[t]) // (1000 * counts[t] + 8 * m))
                for t in wanted if t in counts
            )
            if score:
                scores.append((-score, doc))
        expected += [(item, rank, doc, -less) for rank, (less, doc) in enumerate(sorted(scores)[:10], 1)]
    df = spark.createDataFrame(rows, DOCS).selectExpr("*", "'clash' as item", "0 as score", "1 as m")
    found = search.search(spark, df, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_search_in_or_for_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(spark, docs.limit(0), items).count() == 0
    assert search.search(spark, docs, items.limit(0)).count() == 0
