"""The main text of web pages, by deducing the templates that a host's pages share.

The tokens of a page are its elements, told apart by their path of tag names and
classes, and its blocks of text, told apart by path and wording.  Tokens that
occur on the same pages of a host have equal occurrence vectors and form an
equivalence class.  A class that has elements and texts, and whose pages differ
otherwise, belongs to a template: its texts are left out wherever they stand.
A template used in only one part of a host has classes of its own.  Occurrence
vectors are compared by an order-free hash, so no task ever holds all pages of a
host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.storage import BROADCAST_KEYS

#: Tokens on fewer pages of a host don't show a template: texts may be equal by chance.
MIN_PAGES = 6
#: The pages of a template have at least about so many different long blocks; copies of one article have fewer.
MIN_VARIETY = 5
#: On a page without an article element, text outside elements named like furniture is the article from this share on.
MIN_TEXT_SHARE = 0.25

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|noscript|template|svg|iframe|textarea|select|object|title)\b[^>]*>.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_CONTAINERS = frozenset("article body center div main section table tbody td tr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_BLOCKS = _CONTAINERS | _HEADINGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hr "
    "html head li menu nav ol option p pre summary tfoot th thead ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLES = frozenset(("article", "main"))
_UNSEEN = frozenset(("button", "dialog", "head"))
_FURNITURE = frozenset("aside footer header menu nav".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s/]|=(?!["']?false)|$)""", re.IGNORECASE)
_VALUE = re.compile(r"""=\s*(?:"(?!false")[^"]*"|'(?!false')[^']*')""", re.IGNORECASE)
_NOT_SHOWN = re.compile(r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
#: Words in an element's class, id or role that hint at page furniture, but not ``no-sidebar`` and the like.
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?<!\belementor[_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|popup|promo\w*|"
    r"related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_WHITE = re.compile(r"\s+")
_NUMBER = re.compile(r"\d+")


@dataclass
class Element:
    """An open element: ``path`` is a hash of its path, ``start`` its first block."""

    tag: str
    path: int
    start: int
    unseen: bool
    furniture: bool
    hint: bool


@dataclass
class Page:
    """The text blocks of a page, each with its token, and the paths of its elements.

    ``furniture`` has the first block and end of elements whose tag marks page
    furniture, ``hints`` the path, first block and end of those whose names only
    hint at it, and ``articles`` first block and end of articles.
    """

    blocks: list[str] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)
    paths: set[int] = field(default_factory=set)
    furniture: list[tuple[int, int]] = field(default_factory=list)
    hints: list[tuple[int, int, int]] = field(default_factory=list)
    articles: list[tuple[int, int]] = field(default_factory=list)


def _token(path: int, content: str) -> int:
    data = path.to_bytes(8, "little", signed=True) + content.encode("utf-8", "replace")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


@lru_cache(1 << 16)
def _path(parent: int, tag: str, names: str) -> int:
    """Numbers in names differ from page to page, as in ``post-17``, and count as equal."""
    return _token(parent, f"<{tag} {_NUMBER.sub('0', names)}>")


def parse(source: str) -> Page:
    """Splits a page into blocks.  Missing and crossed end tags are tolerated as browsers do."""
    page, open_tags, text = Page(), [], []
    unseen = 0  # how many open elements are not shown

    def finish_block() -> None:
        if text:
            block = _WHITE.sub(" ", html.unescape("".join(text))).strip()
            text.clear()
            if block:
                page.blocks.append(block)
                page.tokens.append(_token(open_tags[-1].path if open_tags else 0, block))

    def close(n: int) -> None:
        nonlocal unseen
        while len(open_tags) > n:
            element = open_tags[-1]
            if element.tag in _BLOCKS:
                finish_block()
            open_tags.pop()
            unseen -= element.unseen
            if len(page.blocks) > element.start:
                if element.furniture:
                    page.furniture.append((element.start, len(page.blocks)))
                elif element.hint:
                    page.hints.append((element.path, element.start, len(page.blocks)))
                if element.tag in _ARTICLES:
                    page.articles.append((element.start, len(page.blocks)))

    def innermost(tags: set[str], within: frozenset[str]) -> int:
        for n in range(len(open_tags) - 1, -1, -1):
            if open_tags[n].tag in tags:
                return n
            if open_tags[n].tag in within:
                break
        return len(open_tags)

    done = 0
    for m in _TOKEN.finditer(source):
        if m.start() > done and not unseen:
            text.append(source[done : m.start()])
        done = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["end"]:
            close(innermost({tag}, frozenset()))
            continue
        if tag in _BLOCKS:
            close(innermost({"p"}, _CONTAINERS | {"li"}))
            if tag in _CLOSES:
                close(innermost(_CLOSES[tag], frozenset(("ul", "ol", "dl", "table"))))
            finish_block()
        elif tag == "br" and not unseen:
            text.append(" ")
        if tag in _VOID or m["attributes"].endswith("/") and tag not in _BLOCKS:
            continue
        names = " ".join("".join(x) for x in _NAMES.findall(m["attributes"])) if m["attributes"] else ""
        whole = tag in ("html", "body")
        furniture = tag in _FURNITURE and not _is_title(tag, open_tags)
        hint = tag == "form" or bool(names) and not whole and tag not in _ARTICLES and bool(_FURNITURE_NAME.search(names))
        away = tag in _UNSEEN or bool(m["attributes"]) and _is_hidden(m["attributes"])
        path = open_tags[-1].path if open_tags else 0
        if tag in _BLOCKS or hint:
            path = _path(path, tag, "" if whole else names)
            if not unseen and not away:
                page.paths.add(path)
        start = len(page.blocks) + any(map(str.strip, text))  # text before it becomes a block of its own
        open_tags.append(Element(tag, path, start, away, furniture, hint))
        unseen += away
    if not unseen:
        text.append(source[done:])
    close(0)
    finish_block()
    return page


def _is_title(tag: str, open_tags: list[Element]) -> bool:
    """A header inside an article holds the article's title."""
    return tag == "header" and any(e.tag in _ARTICLES for e in open_tags)


def _is_hidden(attributes: str) -> bool:
    """Whether an element isn't shown; the word in a value, as in ``overflow: hidden``, doesn't count."""
    return bool(_NOT_SHOWN.search(attributes)) or (
        "hidden" in attributes.lower() and bool(_HIDDEN.search(_VALUE.sub("= ", attributes)))
    )


def _host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``texts``, the tokens of all texts that belong to one of the host's templates."""

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page_id, source in zip(batch["host"], batch["page_id"], batch["html"], strict=True):
                page = parse(source)
                longest = sorted(zip(map(len, page.blocks), page.tokens, strict=True))[-2:]
                marks = 0
                for _, token in longest:
                    marks |= 1 << token % 63
                rows += [(host, page_id, token, True, marks) for token in set(page.tokens)]
                rows += [(host, page_id, path, False, marks) for path in page.paths]
            yield pd.DataFrame(rows, columns=["host", "page_id", "token", "is_text", "marks"])

    found = pages.select(
        _host("url").alias("host"), F.xxhash64("page_id", "url").alias("page_id"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).mapInPandas(tokens, "host string, page_id long, token long, is_text boolean, marks long")
    by_token = found.groupBy("host", "token", "is_text").agg(
        F.bit_xor(F.xxhash64("page_id")).alias("vector"), F.count("*").alias("pages"), F.bit_or("marks").alias("marks")
    )
    classes = by_token.filter(F.col("pages") >= MIN_PAGES).groupBy("host", "vector").agg(
        F.count_if(~F.col("is_text")).alias("elements"),
        F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"),
        F.bit_or("marks").alias("marks"),
    )
    valid = (F.col("elements") > 0) & (F.size("texts") > 0) & (F.bit_count("marks") >= MIN_VARIETY)
    return classes.filter(valid).groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts"))


def article(page: Page, template: set[int]) -> str:
    """The page's text without the texts of ``template`` and without page furniture.

    Names are only a hint: an element named like furniture is kept if it holds
    the longest block of the article, and so are others with the same path.
    """
    kept = [token not in template for token in page.tokens]
    for start, end in page.furniture:
        kept[start:end] = [False] * (end - start)
    if page.hints:
        sizes = [len(block) * keep for block, keep in zip(page.blocks, kept, strict=True)]
        longest = _longest(page, sizes)
        held = {path for path, start, end in page.hints if start <= longest < end}
        for path, start, end in page.hints:
            if path not in held:
                kept[start:end] = [False] * (end - start)
    return "\n".join(block for block, keep in zip(page.blocks, kept, strict=True) if keep)


def _longest(page: Page, sizes: list[int]) -> int:
    """The longest block of the largest article element, or else of the text outside named furniture, if it's enough."""
    start, end = max(page.articles, key=lambda a: sum(sizes[a[0] : a[1]]), default=(0, 0))
    if any(sizes[start:end]):
        return max(range(start, end), key=sizes.__getitem__)
    outside = sizes.copy()
    for _, start, end in page.hints:
        outside[start:end] = [0] * (end - start)
    if sum(outside) >= MIN_TEXT_SHARE * sum(sizes):
        sizes = outside
    return max(range(len(sizes)), key=sizes.__getitem__)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` and its length ``n_chars`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line break.  A null page counts as empty
    and gives an empty text; pages without a host count as one host.
    """
    found = templates(pages)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), _host("url").alias("host"))
    if rows.select("host").distinct().count() <= BROADCAST_KEYS:
        found = F.broadcast(found)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [set() if t is None else set(t.tolist()) for t in batch["texts"]]
            texts = [article(parse(h), t) for h, t in zip(batch["html"], known, strict=True)]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    joined = rows.join(found, "host", "left").select("page_id", "url", "html", "texts")
    return joined.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
