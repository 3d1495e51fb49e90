"""The main text of web pages as a maximum-scoring run of words and tags.

A page is a sequence of words and tags. Words score by the tag they follow and
tags by their own name and class; both weights are log odds of standing inside
the content, counted on pages that mark it with an ``article`` element. One
scan finds the run with the highest total score.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.sampling import hashed_sample
from cambio.session import ship_library

#: About the number of pages that the weights are counted on, or all of fewer.
SAMPLE_PAGES = 5_000

# a tag, comment or value without its end runs to the end of the page, as in browsers, so one scan reads any page
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|</?([a-z][^\s/>\"'<]*+)((?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|[^<]+|<", re.S | re.I)
#: Elements without main text, each taken as one tag.
_ASIDE = set("noscript template svg nav aside header form footer select button textarea".split())
#: First parts of the classes, ids and roles of such elements.
_ASIDE_MARKS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary cookie "
                   "cookies menu navigation newsletter notice promo related respond search share sidebar social "
                   "sponsor sponsored subscribe".split())
#: First parts of marks that speak for main text, whatever else an element is marked as.
_MAIN_MARKS = set("article content entry main post story".split())
#: Elements that have no end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
_CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([\w-]+)", re.I)
#: Elements that don't end a word or a block.
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
              "time tt u var".split())
_START = "<start>"
#: What tells an element with main text from one without: titles, paragraphs, and fields to fill in.
_SIGNS = {"article": "article", "main": "title", "h1": "title", "h2": "subtitle", "h3": "subtitle", "p": "paragraph",
          "input": "field", "select": "field", "textarea": "field", "button": "field"}


def element(key: str) -> str:
    """A tag's name, with a slash before it if the tag ends its element."""
    return key.partition(".")[0]


def is_inline(key: str) -> bool:
    return element(key).removeprefix("/") in _INLINE


def _key(m: re.Match) -> str:
    """A tag's name, with a slash before an end tag's and its first class, id or role after it."""
    mark = _CLASS.search(m[3])
    return ("/" if m[0][1] == "/" else "") + m[2].lower() + (f".{mark[1].lower()}" if mark else "")


def _marked_aside(attributes: str) -> bool:
    """Whether an element's classes, ids and role name an advert, comments, a menu or the like."""
    marks = {re.split("[-_]", mark)[0] for found in _MARKS.findall(attributes) for mark in "".join(found).lower().split()}
    return bool(marks & _ASIDE_MARKS) and not marks & _MAIN_MARKS


class _Asides:
    """The elements without main text among a page's matches: where each starts, and where it ends.

    These are menus, forms, comments and the like, by their name or their marks,
    and elements inside an article whose words the weights know from outside.
    An element with a page's title is none, nor is a form with an article or with
    more paragraphs than fields, or a header with a heading. One without an end
    tag ends with its parent, or before the next article, title or paragraph.
    Beside an article with a title, or around which another stands, an article
    without one is a comment or a teaser.
    """

    def __init__(self, found: list[re.Match], words: dict[str, float]):
        self.spans: dict[int, int] = {}
        self.signs: dict[str, list[int]] = {sign: [] for sign in _SIGNS.values()}
        self.articles: list[tuple[int, int, bool]] = []
        opened: list[tuple[str, int, bool]] = []
        count: Counter = Counter()
        for i, m in enumerate(found):
            if not m[2]:
                continue
            name = m[2].lower()
            if m[0][1] != "/":
                if name in _SIGNS and not (name == "input" and "hidden" in m[3]):
                    self.signs[_SIGNS[name]].append(i)
                if name not in _VOID and not m[3].endswith("/"):
                    aside = name in _ASIDE or bool(m[3]) and name not in ("html", "body", "main") and (
                        _marked_aside(m[3]) or count["article"] > 0 and "." in (key := _key(m)) and words.get(key, 0) < 0)
                    opened.append((name, i, aside))
                    count[name] += 1
            elif count[name]:
                while opened[-1][0] != name:
                    count[opened[-1][0]] -= 1
                    self._close(*opened.pop(), i, False, count["article"] > 0)
                count[name] -= 1
                self._close(*opened.pop(), i + 1, True, count["article"] > 0)
        while opened:
            count[opened[-1][0]] -= 1
            self._close(*opened.pop(), len(found), False, count["article"] > 0)
        titled = {start for start, end, _ in self.articles if self._holds("title", start, end)}
        for start, end, nested in self.articles:
            if start not in titled and (titled or nested):
                self.spans[start] = end

    def _holds(self, sign: str, start: int, end: int) -> int:
        places = self.signs[sign]
        return bisect_left(places, end) - bisect_right(places, start)

    def _close(self, name: str, start: int, aside: bool, end: int, ended: bool, in_article: bool) -> None:
        if not aside:
            if name == "article":
                self.articles.append((start, end, in_article))
            return
        if not ended:
            for sign in ("article", "title", "paragraph"):
                k = bisect_right(self.signs[sign], start)
                end = min([end, *self.signs[sign][k:k + 1]])
        main = self._holds("title", start, end)
        if name == "form":
            main = main or self._holds("article", start, end) or (
                self._holds("paragraph", start, end) > self._holds("field", start, end))
        elif name == "header":
            main = main or self._holds("subtitle", start, end)
        if not main:
            self.spans[start] = end


def _pieces(page: str, words: dict[str, float] | None = None) -> Iterator[tuple[re.Match, int, str]]:
    """Each tag, stretch of words or element without main text: its first match, its end, and that element's name or ''."""
    found = list(_TOKEN.finditer(page))
    asides, i = _Asides(found, words or {}).spans, 0
    while i < len(found):
        m, end = found[i], asides.get(i, i + 1)
        yield m, found[end - 1].end(), (m[2] if i in asides else m[1] or "").lower()
        i = end


def tokens(page: str) -> Iterator[tuple[int, int, str, int]]:
    """Start, end, key and number of words (0: a tag) for each tag and each stretch of words between tags.

    Words of a stretch score alike, so a run never needs to part them. Scripts,
    menus, forms and comments are one tag each. Words after the end of a link or
    another inline element count as words of the block around it.
    """
    return _tokens(_pieces(page))


def _tokens(pieces: Iterable[tuple[re.Match, int, str]]) -> Iterator[tuple[int, int, str, int]]:
    context = block = _START
    for m, end, aside in pieces:
        text = m[0]
        if m[2] and not aside:
            key = _key(m)
            if not is_inline(key):
                block = key
            context = block if key[0] == "/" else key
            yield m.start(), end, key, 0
        elif text[0] == "<" and len(text) > 1:
            if aside:
                context = block = f"/{aside}"
            yield m.start(), end, f"<{aside or '!'}>", 0
        elif words := len(text.split()):
            yield m.start(), end, context, words


@dataclass(frozen=True)
class RunWeights:
    words: dict[str, float]
    tags: dict[str, float]

    def score(self, key: str, words: int) -> float:
        return words * self.words.get(key, 1.0) if words else self.tags.get(key, -1.0)


def best_run(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest sum; the first and longest of equal ones, (0, 0) if none is above 0."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += s
        if total > best or total == best > 0 and start == bounds[0]:
            best, bounds = total, (start, i + 1)
    return bounds


def whole_run(found: list[tuple[int, int, str, int]], a: int, b: int) -> tuple[int, int]:
    """The run widened to the article element around it, or without one to the ends of its first and last block."""
    edges = ("article", "/article")
    before = next((i for i in range(a, -1, -1) if not found[i][3] and element(found[i][2]) in edges), None)
    after = next((i for i in range(b - 1, len(found)) if not found[i][3] and element(found[i][2]) in edges), None)
    if before is not None and after is not None and element(found[before][2]) == "article" and element(found[after][2]) == "/article":
        return before, after + 1
    while a and (found[a - 1][3] or is_inline(found[a - 1][2])):
        a -= 1
    while b < len(found) and (found[b][3] or is_inline(found[b][2])):
        b += 1
    return a, b


def visible_text(part: str) -> str:
    """Text of a piece of markup: references decoded, white space and block ends turned into one space."""
    return _text(_pieces(part))


def _text(pieces: Iterable[tuple[re.Match, int, str]]) -> str:
    out = []
    for m, _, aside in pieces:
        if m[2] and not aside:
            out.append("" if m[2].lower() in _INLINE else " ")
        else:
            out.append(" " if aside or m[0][:2] in ("<!", "<?") else m[0])
    return " ".join(html.unescape("".join(out)).split())


def main_text(page: str | None, weights: RunWeights) -> str:
    """The page's main text; empty for null, empty or wordless pages."""
    if not page:
        return ""
    pieces = list(_pieces(page, weights.words))
    found = list(_tokens(pieces))
    a, b = best_run([weights.score(key, words) for _, _, key, words in found])
    if not b:
        return ""
    a, b = whole_run(found, a, b)
    return _text(p for p in pieces if found[a][0] <= p[0].start() < found[b - 1][1])


def fit_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> RunWeights:
    """Count weights on about ``sample_pages`` of the pages that have exactly one article element, or all of fewer.

    Without such pages every word scores 1 and every tag -1.
    """
    ship_library(pages.sparkSession)
    low = F.lower("html")
    marked = pages.select("page_id", "html").filter(
        (F.regexp_count(low, F.lit("<article[ >]")) == 1) & (F.regexp_count(low, F.lit("</article>")) == 1))
    sample = hashed_sample(marked, sample_pages, "page_id").select("html")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for page in frame["html"]:
                inside = False
                for _, _, key, words in tokens(page):
                    edge = not words and element(key) in ("article", "/article")
                    inside = inside and not edge
                    seen[key, words > 0, inside] += max(words, 1)
                    inside = inside or edge and key[0] != "/"
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["key", "word", "inside", "n"])

    rows = sample.mapInPandas(count, "key string, word boolean, inside boolean, n long").groupBy(
        "key", "word", "inside").agg(F.sum("n").alias("n")).toPandas()
    if rows.empty:
        return RunWeights({}, {})
    table = rows.pivot_table(index=["word", "key"], columns="inside", values="n", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=[False, True], fill_value=0)
    odds = np.log((table[True] + 0.01) / (table[False] + 0.01))
    scores = {True: {}, False: {}}
    for (word, key), value in odds.items():
        # a tag never speaks for content; a block's tag that only stands outside outweighs
        # any number of words, unless its element is left out as a whole
        wall = not table[True][word, key] and not is_inline(key) and key[0] != "<"
        scores[word][key] = float(value) if word else float(value) * 1000 if wall else min(float(value), -0.01)
    return RunWeights(scores[True], scores[False])


def extract_main_text(pages: DataFrame, weights: RunWeights) -> DataFrame:
    """Return page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Repeated rows give repeated results, no rows an empty table; other columns are ignored.
    """
    ship_library(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(page.as_py(), weights) for page in batch["html"]]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(text, pa.string()),
                                   pa.array(map(len, text), pa.int64())], ["page_id", "url", "text", "n_chars"])

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {ids}, url string, text string, n_chars long")
