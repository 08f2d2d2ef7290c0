"""Main text of web pages as the best-scoring stretch of words.

A page is a sequence of words and tags. Labelled pages tell how the elements around a word,
with their classes, ids and roles, speak for or against the article. Words score by that,
tags cost a little, and so the stretch with the highest sum runs from the start of the
article to its end. One linear scan finds it.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template head title svg math canvas iframe object select option textarea button audio video datalist".split())

#: Elements that speak against the article, before any page is seen; the others in ``TELLING`` speak for it.
SURROUNDING = frozenset("nav header footer aside form menu dialog".split())
TELLING = SURROUNDING | {"article", "main"}

#: Words in a class, id or role that do so, if the name says nothing else.
SURROUNDING_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar aside "
    "header masthead footer copyright comment comments discussion disqus respond reply replies cookie cookies consent notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended widget toolbar pagination "
    "pager search form complementary contentinfo dialog".split()
)

#: Words in such names that only say where or how something stands.
PLACES = frozenset("area bar block bottom box center column container global inner item items left links list main outer page panel post primary right secondary section site top wrap wrapper".split())

#: Bounds of a sign's log-odds. One against the article outweighs any for it.
AGAINST, FOR = -3.0, 2.0

#: Labelled words that a first assumption about a sign counts as much as.
ASSUMED_WORDS = 20

#: Words it takes to go on from an article into text outside articles, or back.
BORDER_WORDS = 25

#: Signs in a model, those around most words first; rarer ones keep their first assumption.
MAX_SIGNS = 100_000

#: Elements that start and end a block of text; others are part of a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.DOTALL
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


class Token(NamedTuple):
    """A run of text, or a tag when ``text`` is None.

    ``signs`` are the telling elements and the names around it, from the outside in; names
    start with a dot. ``block`` is the nearest block element, followed by ``a`` in a link.
    """

    text: str | None
    tag: str
    signs: tuple[str, ...]
    block: str


def _own_signs(tag: str, attributes: str, around: tuple[str, ...]) -> tuple[str, ...]:
    """What an element says about its content. The header of an article says nothing."""
    signs = [tag] if tag in TELLING else []
    if attributes and tag not in ("html", "body", "main"):
        signs += ["." + name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
    if "article" in around or "main" in around:
        signs = [s for s in signs if "header" not in s]
    return tuple(signs)


def tokens(page: str) -> Iterator[Token]:
    """Text runs and tags of a page in order; hidden content and comments are left out.

    Unclosed elements end with the element around them, as browsers have it.
    """
    open_: list[tuple[str, tuple[str, ...], str]] = [("", (), "")]
    at = 0
    while at < len(page):
        found = _MARKUP.search(page, at)
        end = found.start() if found else len(page)
        if end > at:
            yield Token(html.unescape(page[at:end]), "", *open_[-1][1:])
        if not found:
            return
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if any(t == tag for t, _, _ in open_):
                while open_.pop()[0] != tag:
                    pass
        elif tag in HIDDEN and not found[3].endswith("/"):
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            continue
        elif tag not in EMPTY and not found[3].endswith("/"):
            if tag in BLOCKS and open_[-1][0] == "p":
                open_.pop()
            _, around, block = open_[-1]
            block = tag if tag in BLOCKS else f"{block.removesuffix(' a')} a" if tag == "a" else block
            open_.append((tag, around + _own_signs(tag, found[3], around), block))
        yield Token(None, ("/" if found[1] else "") + tag, *open_[-1][1:])


def first_assumption(sign: str) -> float:
    """Log-odds of a sign that no labelled page shows."""
    if sign in TELLING:
        return AGAINST if sign in SURROUNDING else FOR
    if sign.startswith("."):
        words = {w for w in re.split(r"[^a-z]+", sign) if w}
        return AGAINST if words & SURROUNDING_NAMES and words <= SURROUNDING_NAMES | PLACES else 0.0
    return -0.5 if sign.endswith(" a") and sign != "block p a" else 0.5


def learn_weights(pages: DataFrame, column: str = "html") -> dict[str, float]:
    """Log-odds of lying in the article for words with each sign around them.

    Pages with exactly one article element are the labelled ones; all of them count. What
    stands inside an article but is assumed to be no part of it, such as an advert, labels
    nothing. Blocks count where no other sign than the article itself is around.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[tuple[str, ...], str], int] = {}
        inner: dict[str, int] = {}
        outer: dict[str, int] = {}
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for token in tokens(page):
                    if token.text is not None and (n := len(token.text.split())):
                        total[token[2:]] = total.get(token[2:], 0) + n
        for (signs, block), n in total.items():
            within = "article" in signs
            if within and any(first_assumption(s) < 0 for s in signs[signs.index("article") :]):
                continue
            side = inner if within else outer
            plain = {f"block {block}"} if {*signs} <= {"article", "main"} else set()
            for sign in {*signs} | plain:
                side[sign] = side.get(sign, 0) + n
        every = [*{**inner, **outer}]
        counts = [pa.array([side.get(s, 0) for s in every], pa.int64()) for side in (inner, outer)]
        yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *counts], names=["sign", "inner", "outer"])

    one_article = (F.regexp_count(column, F.lit("(?i)<article\\b")) == 1) & F.lower(column).contains("</article>")
    counts = pages.select(column).where(one_article).mapInArrow(counted, "sign string, inner bigint, outer bigint")
    by_sign = counts.groupBy("sign").agg(F.sum("inner").alias("inner"), F.sum("outer").alias("outer"))
    weights = {}
    for r in by_sign.orderBy(F.desc(F.col("inner") + F.col("outer")), "sign").limit(MAX_SIGNS).collect():
        assumed = ASSUMED_WORDS / (1 + math.exp(-first_assumption(r["sign"])))
        weights[r["sign"]] = math.log((r["inner"] + assumed) / (r["outer"] + ASSUMED_WORDS - assumed))
    return weights


class _Judge(dict):
    """(score of a word, whether it may be part of the article) by its signs and block."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def _weight(self, sign: str) -> float:
        return self.weights[sign] if sign in self.weights else first_assumption(sign)

    def __missing__(self, place: tuple[tuple[str, ...], str]) -> tuple[float, bool]:
        signs, block = place
        known = [self._weight(s) for s in signs]
        evidence = min(FOR, max(0.0, *known, 0.0)) + max(AGAINST, min(0.0, *known, 0.0))
        score = evidence + max(-1.0, min(1.0, self._weight(f"block {block}")))
        self[place] = found = (min(1.0, score), evidence >= 0)
        return found


def main_text(page: str | None, weights: dict[str, float] | _Judge) -> str:
    """Blocks of the best stretch, one to a line; empty if no stretch scores above zero.

    Parts inside the stretch whose signs speak against the article are left out.
    """
    if not page:
        return ""
    judge = weights if isinstance(weights, _Judge) else _Judge(weights)
    found = list(tokens(page))
    best, total, start, stretch, was_within = 0.0, 0.0, 0, (0, 0), None
    for i, token in enumerate(found):
        score = -0.01
        if token.text is not None and (words := len(token.text.split())):
            each, kept = judge[token[2:]]
            score = each * words if kept else -min(words, 5)
            within = "article" in token.signs
            if kept and within != was_within:
                total -= BORDER_WORDS
                was_within = within
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, stretch = total, (start, i + 1)
    blocks, line = [], []
    for token in [*found[slice(*stretch)], Token(None, "p", (), "")]:
        if token.text is not None:
            if judge[token[2:]][1]:
                line.append(token.text)
        elif token.tag == "br":
            line.append(" ")
        elif token.tag.lstrip("/") in BLOCKS:
            if block := _SPACE.sub(" ", "".join(line)).strip():
                blocks.append(block)
            line = []
    return "\n".join(blocks)


def extract(pages: DataFrame, weights: dict[str, float], column: str = "html", into: str = "text") -> DataFrame:
    """The pages with their main text in column ``into``; a null or empty page has an empty one.

    A column of that name is replaced; all other columns stay.
    """
    known = pages.sparkSession.sparkContext.broadcast(weights)
    rows = pages.withColumn(into, F.lit("")) if into != column else pages
    html_at, text_at = rows.columns.index(column), rows.columns.index(into)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(known.value)
        for batch in batches:
            columns = batch.columns
            columns[text_at] = pa.array([main_text(p, judge) for p in batch.column(html_at).to_pylist()], batch.schema.field(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return rows.mapInArrow(extracted, rows.schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found = extract(pages.select("page_id", "url", "html"), learn_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
