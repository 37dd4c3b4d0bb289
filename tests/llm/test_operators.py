"""The training-data operators on small tables; all texts and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklake.llm import (
    decontaminate,
    language,
    near_dedup,
    page_text,
    personal_data,
    quality,
    segmentations,
    simhash,
    token_counts,
    web_archive,
)
from clicklake.llm.components import components

DOCS = "doc_id long, text string"
WORDS = ["river", "stone", "cloud", "market", "winter", "garden", "letter", "bridge", "silver", "window",
         "paper", "summer", "forest", "island", "dinner", "button", "castle", "candle", "ladder", "mirror"]


def prose(seed: int, n: int) -> list[str]:
    draws = random.Random(seed)
    return [draws.choice(WORDS) + draws.choice("abcdefgh") for _ in range(n)]


def test_fingerprints_compare_each_text_with_the_next(spark):
    texts = {7: " ".join(prose(1, 90)), 300: " ".join(prose(2, 80)), 5: None, 200: " ".join(prose(2, 80)), 9: "é"}
    df = spark.createDataFrame(list(texts.items()), DOCS).withColumn("n_near", F.lit("clash"))
    rows = {r.doc_id: r for r in simhash.fingerprint_report(spark, df, "doc_id", "text").collect()}
    ids = sorted(texts, reverse=True)
    for i, doc in enumerate(ids):
        text, following = texts[doc] or "", texts[ids[(i + 1) % len(ids)]] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc].n_chars == len(text)
    assert rows[300].fingerprint == rows[200].fingerprint
    assert rows[300].near_next == 1.0 and rows[300].n_near == 2 and rows[7].n_near is None
    assert rows[7].near_edited > rows[7].near_next


@pytest.mark.parametrize("buckets", [1, 5, 8, 32, 200])
def test_every_text_meets_its_successor_whatever_the_number_of_ranges(spark, buckets):
    ids = random.Random(5).sample(range(10_000), 1_000)
    df = spark.createDataFrame([(i, f"text {i}") for i in ids], DOCS)
    rows = simhash.in_descending_order(df, "doc_id", "text", buckets).filter("not guest").collect()
    falling = sorted(ids, reverse=True)
    following = dict(zip(falling, falling[1:] + falling[:1], strict=True))
    assert {r.doc_id: r.successor for r in rows} == {i: f"text {following[i]}" for i in ids}


def test_every_fingerprint_within_the_radius_is_found_once(spark):
    draws = random.Random(3)
    base = [draws.getrandbits(128) for _ in range(20)]
    prints = [b ^ sum(1 << k for k in draws.sample(range(128), n)) for b in base for n in (0, 1, 3, 4, 5)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(signed(p >> 64), signed(p & (1 << 64) - 1)) for p in prints]
    df = spark.createDataFrame(rows, "fp_a long, fp_b long")
    found = {(r.fp_a, r.fp_b): r.n_near for r in simhash.within_radius(df, df, 4).collect()}
    expected = {r: sum((p ^ q).bit_count() <= 4 for q in prints) for r, p in zip(rows, prints, strict=True)}
    assert found == expected


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    item = prose(4, 30)
    changed = [*item[:9], "other", *item[10:20], "word", *item[21:]]
    docs = [
        (1, " ".join(prose(5, 60) + changed + prose(6, 10))), (2, " ".join(prose(7, 200))), (3, None),
        (4, "! ".join(item).upper()), (4, "! ".join(item).upper()), (5, " ".join(item[:6])),
    ]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontaminate.find_overlaps(spark, spark.createDataFrame(docs, DOCS), bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {(1, 1, 60, 30), (4, 1, 0, 30)}
    assert decontaminate.find_overlaps(spark, spark.createDataFrame([], DOCS), bench).count() == 0


def test_short_items_are_found_with_three_words_replaced(spark):
    item = prose(9, 16)
    changed = lambda *places: ["other" if i in places else word for i, word in enumerate(item)]
    docs = [(1, changed(3, 8, 12)), (2, changed(2, 5, 8, 11)), (3, [])]
    docs = [(i, " ".join(prose(20 + i, 30) + words + prose(30 + i, 30))) for i, words in docs]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontaminate.find_overlaps(spark, spark.createDataFrame(docs, DOCS), bench).collect()
    assert [(r.doc_id, r.first_word, r.n_words) for r in found] == [(1, 30, 16)]


def test_benchmark_parts_give_the_same_hits(spark):
    item = " ".join(prose(8, 40))
    docs = spark.createDataFrame([(1, item)], DOCS)
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    whole = decontaminate.find_hits(docs, bench).collect()
    assert sorted(decontaminate.find_hits(docs, bench, broadcast_seeds=20).collect()) == sorted(whole) != []


def jaccard(a: list[str], b: list[str]) -> float:
    grams = [{tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in (a, b)]
    return len(grams[0] & grams[1]) / len(grams[0] | grams[1])


def test_near_copies_form_one_group(spark):
    original, other = prose(10, 200), prose(11, 200)
    near = [*original[:100], "changed", *original[101:]]
    shared = [*prose(12, 150), *original[:60]]
    assert jaccard(original, near) > 0.9 and jaccard(original, shared) < 0.3
    docs = [(9, " ".join(original)), (4, " ".join(near)), (6, " ".join(other)), (8, "\n ".join(original).upper()),
            (2, " ".join(shared)), (20, None), (21, ""), (None, "no id"), (6, " ".join(other))]
    df = spark.createDataFrame(docs, DOCS)
    assert {tuple(r) for r in near_dedup.near_duplicates(spark, df).collect()} == {
        (9, 4), (4, 4), (8, 4), (6, 6), (2, 2), (20, 20), (21, 20)
    }
    kept = near_dedup.keep_first(spark, df.withColumn("class_id", F.lit(1)))
    assert Counter(r.doc_id for r in kept.collect()) == Counter([4, 6, 2, 20, None])
    assert near_dedup.near_duplicates(spark, df.limit(0)).count() == 0


@pytest.mark.parametrize("block_weight", [near_dedup.BLOCK_WEIGHT, 3000])
def test_near_duplicates_keep_the_links_of_all_pairs(spark, monkeypatch, block_weight):
    """A large group of copies with few to many replaced words, against all pairs compared in plain Python."""
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", block_weight)
    draws, texts = np.random.default_rng(5), {}
    for i in range(240):
        words = prose(i % 3, 220)
        for at in draws.integers(220, size=draws.integers(1, 12)):
            words[at] = f"new{i}x{at % 7}"
        texts[i] = " ".join(words)
    shingles = {i: Counter(zip(*(t.split()[k:] for k in range(5)), strict=False)) for i, t in texts.items()}
    n_texts = Counter(s for found in shingles.values() for s in found)
    weigh = lambda s, n: (1 + np.log(n)) * (1 - np.log(n_texts[s] / len(texts)) / np.log(len(texts)))
    weights = {i: {s: weigh(s, n) for s, n in found.items()} for i, found in shingles.items()}
    totals = {i: sum(w.values()) for i, w in weights.items()}

    def similarity(a: int, b: int) -> float:
        common = sum(min(w, weights[b][s]) for s, w in weights[a].items() if s in weights[b])
        return common / (totals[a] + totals[b] - common)

    df = spark.createDataFrame(list(texts.items()), DOCS)
    group = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark, df).collect()}
    similar = {(a, b): similarity(a, b) for a in texts for b in range(a)}
    links = [pair for pair, s in similar.items() if s >= 0.801]
    assert len(links) > 200
    assert np.mean([group[a] == group[b] for a, b in links]) > 0.99
    assert set(group) == set(texts)
    alone = [i for i in texts if all(s < 0.799 for pair, s in similar.items() if i in pair)]
    assert alone and all(group[i] == i for i in alone)


def test_samples_agree_as_often_as_weights_overlap():
    draws = np.random.default_rng(5)
    shingle = draws.integers(1 << 48, size=300, dtype=np.uint64)
    a, b = draws.uniform(1, 3, 300), draws.uniform(1, 3, 300)
    a[250:], b[:50] = 1e-12, 1e-12
    sampler = near_dedup.Sampler(4000)
    start = np.zeros(1, np.int64)
    same = (sampler.sample(shingle, a, start) == sampler.sample(shingle, b, start)).mean()
    assert abs(same - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 9)] + [(20, 30), (30, 25), (40, 40)]
    found = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 10), 1) | dict.fromkeys((20, 25, 30), 20)


def test_rules_find_personal_data_by_its_form():
    text = "a.b@mail.example.org, x@y 10.0.0.256 1.2.3.4.5 4111 1111 1111 1111 +1 (555) 010-9999 4111111111111112"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.rule_spans(text)[0]]
    assert found == [("email", "a.b@mail.example.org"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-9999 4111111111111112")][:2]


def test_repeated_words_take_over_a_label():
    text = "Call +1 (555) 010-9999 today. Ask for Ann.\nAgain: (555) 010-9999. Room 12, since 1999."
    rules, added = personal_data.find([text], personal_data.PRIOR)[0]
    assert [text[a:b] for _, a, b in rules] == ["+1 (555) 010-9999"]
    assert [(kind, text[a:b]) for kind, a, b in added] == [("phone", "(555) 010-9999")]
    assert "9999" not in personal_data.redacted(text, rules + added)


def test_two_cards_in_a_row_are_two_cards(spark):
    text = "é pay 4111111111111111 5500005555555559 now"
    df = spark.createDataFrame([(text,), (None,), ("x" * 50_000 + "1" * 50_000,)], "text string")
    rows = df.select(personal_data.detect(F.col("text"), personal_data.PRIOR).alias("r")).select("r.*").collect()
    assert rows[0].spans == "card:6:22,card:23:39" and rows[0].n_card == 0
    assert rows[0].redacted == "é pay <CARD> <CARD> now"
    assert rows[1].spans == rows[2].spans == "" and rows[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_archives_give_every_page_back(spark):
    long, short = "<p>ünï</p>" * 200, "<p>x</p>"
    pages = [(1, "http://a/1", long), (5, "http://a/5", long), (3, None, long), (2, "u", short), (4, "u", short),
             (6, "u", None), (-7, "u", "\r\n\r\n" * 300)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0))
    rows = {r.page_id: r for r in web_archive.archive_and_read(spark, df).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert rows[page].refers_to == (5 if page in (1, 3) else None)
        assert rows[page].payload == (None if page in (1, 3) else payload)
    assert web_archive.archive_and_read(spark, df.limit(0)).count() == 0


def test_zip64_directories_are_read(tmp_path):
    import zipfile

    path = tmp_path / "x.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for i in range(66_000):  # more members than the short end record can count
            archive.writestr(f"m{i}", str(i))
    with path.open("rb") as file:
        members = web_archive.zip_members(file, path.stat().st_size)
        at, n = members["m65999"]
        file.seek(at)
        assert len(members) == 66_000 and file.read(n) == b"65999"


def test_article_without_page_furniture(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><nav>menu</nav>
    <div class="cookie-notice">We use cookies</div><div class="box"><h1>Fish &amp; chips</h1><p>One <b>two</b>
    three<p>{}</p></div><div id="comments"><p>First!</p></div><form>Search</form><footer>end</footer>"""
    pages = [(i, f"http://host/{i}", page.format(f"text {i} " * 30)) for i in range(5)]
    pages += [(8, None, None), (9, "http://host/9", "plain < text"), (10, "http://host/10", "<p" * 3000)]
    rows = {r.page_id: r for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[3].text == "Fish & chips\nOne two three\n" + " ".join(["text 3"] * 30)
    assert rows[3].n_chars == len(rows[3].text)
    assert (rows[8].text, rows[9].text) == ("", "plain < text") and len(rows) == 8


def articles(spark, pages: list[str]) -> list[str]:
    """The main text of pages of one host."""
    rows = [(i, f"http://host/{i}", page) for i, page in enumerate(pages)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_template_text_is_left_out_wherever_it_stands(spark):
    texts = [" ".join(prose(i, 8)) for i in range(208)]
    first = '<body><div class="top-links">Home and away</div><div><p>{}</p><div class="x">Read on</div><p>Bye</p></div>'
    second = '<body><div class="top-links">Home and away</div><table><tr><td>Old design<td>{}</table>'
    pages = [first.format(t + ("<p>Said twice" if i % 9 == 0 else "")) for i, t in enumerate(texts[:200])]
    pages += [second.format(t) for t in texts[200:]]  # a template on few of the pages
    found = articles(spark, pages)
    assert found[1] == texts[1] and found[9] == f"{texts[9]}\nSaid twice" and found[200:] == texts[200:]


def test_copies_of_an_article_are_no_template(spark):
    copy = "<article><table><tr><td>" + "<tr><td>".join(" ".join(prose(i, 9)) for i in range(4)) + "</table></article>"
    found = articles(spark, [copy] * 8 + [f"<article><p>{' '.join(prose(i, 9))}</article>" for i in range(20, 40)])
    assert all(len(text.split("\n")) == 4 for text in found[:8])


def test_names_alone_hide_no_article(spark):
    text = " ".join(prose(1, 40))
    wraps = ['<div class="content no-sidebar">', '<div class="has-sidebar">', '<div class="elementor-widget x">',
             '<div class="page-widget">', "<form>", '<div style="overflow: hidden">', '<div class="overflow-hidden">']
    comments = '<div class="comments"><article>First!</article></div>'
    pages = [f"{w}<article><h1>Title</h1><p>{text}</article>{comments}" for w in wraps[:5]]
    assert articles(spark, pages) == [f"Title\n{text}"] * 5
    for wrap in wraps:
        for page in (f"{wrap}<h1>Title</h1><p>{text}", f"{wrap}<article><h1>Title</h1><p>{text}</article>{comments}"):
            assert page_text.article(page_text.parse(page), set()) == f"Title\n{text}"
    assert page_text.article(page_text.parse(f"<p>{text}<div hidden>no</div><div class='ad'>buy</div>"), set()) == text


def test_headline_and_lead_outside_the_body(spark):
    body = " ".join(prose(2, 300))
    page = "<article><h1>Head {0}</h1><p>Lead {0}</p><div class='body'><p>{1} {0}</p></div></article>"
    assert articles(spark, [page.format(i, body) for i in range(9)]) == [
        f"Head {i}\nLead {i}\n{body} {i}" for i in range(9)
    ]


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    draws = random.Random(1)
    text = lambda lang: " ".join("".join(draws.choices(letters[lang], k=5)) for _ in range(30))
    learned = spark.createDataFrame([(text(k), k) for k in letters for _ in range(40)], "text string, lang string")
    model = language.train(learned)
    new = [text("aa"), text("bb"), "щгнш " * 60, "12 34", None]
    df = spark.createDataFrame([(t,) for t in new], "text string")
    found = df.select(language.identify(F.col("text"), model).alias("r")).select("r.*").collect()
    assert [r.language for r in found[:2]] == ["aa", "bb"] and not found[0].rejected
    assert found[2].rejected and [r.language for r in found[3:]] == ["und", "und"]
    assert language.train(learned.limit(0)) is None


def test_quality_is_learned_from_whole_documents(spark):
    def text(good: bool, seed: int) -> str:  # a bad text is noisy only in one part
        words = prose(seed, 300)
        return " ".join(words if good else [*words[:200], *(w + "%#" for w in words[200:])])

    rows = [(i, text(i % 2 == 0, i), i % 2 == 0) for i in range(300)]
    df = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(999, None)], DOCS)
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i < 200], "doc_id long, label int")
    model = quality.train(df, labels)
    found = {r.doc_id: r.s for r in df.select("doc_id", quality.score(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(found[i] >= 0.5) == good for i, _, good in rows[200:]]) > 0.95
    assert 0 <= found[999] <= 1
    assert quality.train(df, labels.limit(0)) is None


@pytest.fixture(scope="module")
def pieces():
    return segmentations.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_segmentations_are_drawn_without_replacement(pieces):
    n = 20_000
    drawn = segmentations.sample(["then a"] * n, np.arange(n, dtype=np.uint64), pieces, 2)
    firsts, pairs, chance = Counter(), Counter(), {}
    by_text: dict[int, dict[int, tuple]] = {}
    for text, number, ids, log_p, log_in in drawn:
        by_text.setdefault(text, {})[number] = (tuple(ids.tolist()), log_p, log_in)
        chance[tuple(ids.tolist())] = np.exp(log_p)
    for found in by_text.values():
        firsts[found[0][0]] += 1
        pairs[found[0][0], found[1][0]] += 1
    a, b = sorted(chance, key=chance.get, reverse=True)[:2]
    assert abs(firsts[a] / n - chance[a]) < 0.01
    assert abs(pairs[a, b] / n - chance[a] * chance[b] / (1 - chance[a])) < 0.015
    weights = [sum(np.exp(p - q) for _, p, q in found.values()) for found in by_text.values()]
    assert abs(np.mean(weights) - 1) < 0.01  # inclusion scores make up for what was left out


def test_a_text_of_a_million_words_leaves_the_next_alone(pieces):
    texts, keys = ["a " * 1_100_000, "then a river"], np.arange(2, dtype=np.uint64)
    drawn = segmentations.sample(texts, keys, pieces, 2)
    assert len(drawn) == 4 and all(pieces.decode(ids) == texts[text] for text, _, ids, _, _ in drawn)
    alone = segmentations.sample(texts[1:], keys[1:], pieces, 2)
    assert [(ids.tolist(), round(p, 6)) for text, _, ids, p, _ in drawn if text] == [
        (ids.tolist(), round(p, 6)) for _, _, ids, p, _ in alone
    ]


def test_samples_do_not_depend_on_the_words_met_before(pieces, monkeypatch):
    texts = [" ".join(prose(seed, 200)) + f" {seed}é漢" for seed in range(30)]
    keys = np.arange(30, dtype=np.uint64)

    def samples(rows: int, run: int) -> list[tuple]:
        monkeypatch.setattr(segmentations, "KEPT_ROWS", rows)
        segmentations.known_words.cache_clear()
        found = []
        for i in range(0, 30, run):
            part = segmentations.sample(texts[i : i + run], keys[i : i + run], pieces, 3)
            found += [(i + text, n, ids.tolist(), round(p, 4)) for text, n, ids, p, _ in part]
        return sorted(found)

    expected = samples(1 << 20, 30)
    assert len(expected) == 90
    assert samples(1 << 20, 1) == samples(500, 7) == samples(0, 4) == expected
    segmentations.known_words.cache_clear()


def test_characters_beyond_the_vocabulary_and_texts_with_one_segmentation(pieces):
    texts = ["an otter \U0001F9A6 and \U00020000", "\n\n", "a river"]
    drawn = segmentations.sample(texts, np.arange(3, dtype=np.uint64), pieces, 2)
    assert Counter(text for text, *_ in drawn) == {0: 2, 1: 1, 2: 2}
    assert all(pieces.decode(ids) == texts[text] for text, _, ids, _, _ in drawn)
    assert len(segmentations.sample(texts[1:2], np.zeros(1, np.uint64), pieces, 2)) == 1


def test_lattices_of_many_words_take_little_memory(pieces):
    codes = segmentations._codes("".join(" " + word for word in prose(3, 2000)).replace(" ", "▁"))
    starts = np.flatnonzero(codes == ord("▁"))
    ends = np.append(starts[1:], len(codes))
    left = np.concatenate([np.arange(end - start, -1, -1) for start, end in zip(starts, ends, strict=True)])
    rows = np.concatenate([np.append(np.arange(start, end), start) for start, end in zip(starts, ends, strict=True)])
    lattice = segmentations.build_lattice(codes[rows], left, pieces)
    assert sum(column.nbytes for column in vars(lattice).values()) < 100 * len(rows)


def test_segmentations_decode_to_the_text(spark, pieces):
    texts = ["Über  uns:\n☃ 漢字 ok", "", None, "x" * 3000, " lead", "a"]
    df = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("sample", F.lit("clash"))
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = segmentations.segmentations(df, "doc_id", "text", model_file, 2).collect()
    assert all(r.exact for r in rows) and {r.doc_id for r in rows} == set(range(len(texts)))
    found = Counter((r.doc_id, tuple(r.ids)) for r in rows)
    assert max(found.values()) == 1 and sum(r.doc_id == 0 for r in rows) == 2
    again = segmentations.segmentations(df.repartition(3), "doc_id", "text", model_file, 2).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in again) == found


def test_token_totals_follow_signed_changes(spark, tmp_path):
    store = f"file://{tmp_path}/store"
    schema = "doc_id long, source string, lang string, version string, n_tokens long"
    change = lambda *rows: spark.createDataFrame([(*r[:3], "v1", r[3]) for r in rows], schema)
    totals = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, store).collect()}
    assert totals() == {}
    assert token_counts.apply_batch(spark, store, 1, change((1, "a", "en", 10), (2, "a", "en", 5), (3, "b", None, 7)))
    assert totals() == {("a", "en"): (2, 15), ("b", None): (1, 7)}
    second = change((1, "a", "en", 12), (2, "b", "en", 5), (3, "b", None, None), (None, "a", "en", 1), (4, "c", "en", None))
    assert token_counts.apply_batch(spark, store, 2, second)
    expected = {("a", "en"): (2, 13), ("b", "en"): (1, 5)}
    assert totals() == expected
    assert not token_counts.apply_batch(spark, store, 2, second) and totals() == expected
    with pytest.raises(ValueError):
        token_counts.apply_batch(spark, store, 0, second)


def test_a_failed_batch_leaves_no_trace(spark, tmp_path):
    store = f"file://{tmp_path}/store"
    row = spark.createDataFrame([(1, "a", "en", "v1", 3)], "doc_id long, source string, lang string, version string, n_tokens long")
    row.write.parquet(f"{store}/counts/batch=1/attempt=broken")  # written, never committed
    assert token_counts.apply_batch(spark, store, 1, row)
    assert [tuple(r) for r in token_counts.totals(spark, store).collect()] == [("a", "en", "v1", 1, 3)]
