"""The main text of web pages as a maximum-scoring run of words.

Words score by the elements around them and every tag costs a little; the weights
come from labelled example pages. A linear scan finds the run of blocks with the best
total. Blocks in it that belong to other things (an advert between two paragraphs,
reader comments) are left out and count for nothing in the scan, since a long advert
must not cut an article in two. A class name speaks against a block only if it names
a thing: "has-sidebar" or "category-advertising" don't, and neither does "sidebar-layout"
around a whole article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.example_pages import labelled_pages

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<", re.IGNORECASE | re.DOTALL)
#: Elements whose content is no text of the page. Those of the first row run to the end of the page if nothing closes them.
RAW = frozenset("script style textarea title".split())
SKIPPED = RAW | frozenset("noscript template svg iframe select button object".split())
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Class names that start like this tell what a page has or is about, not what the element is.
MODIFIER = re.compile(r"(?<!\S)(?:has|no|with|without|is|not|category|tag)[-_]\S+", re.IGNORECASE)
#: Things that can hold articles of their own, such as single comments or links to other stories.
HOLDERS = frozenset(
    ".comment .comments .commentlist .discussion .disqus .recommended .related .replies .reply .respond .responses .teaser".split())
#: Elements that open an area of a page; text takes its meaning from those around it.
AREAS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
#: Elements that start a block of their own.
BLOCKS = AREAS | frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tbody td tfoot th thead tr".split())

#: Tags of a page's head, which has no text but its title and may lack an end tag. They part no text and cost nothing.
HEAD = frozenset("base head link meta".split())


class Block(NamedTuple):
    text: str
    n_words: int
    n_tags: int
    features: frozenset[str]


class Area:
    """An open element with the names it carries."""

    def __init__(self, tag: str, names: frozenset[str]):
        self.tag, self.names = tag, names

    def holds_article(self) -> None:
        self.names &= HOLDERS


def tokens(page: str) -> Iterator[re.Match]:
    """Tags and texts, without the elements that hold no text of the page."""
    at, unclosed = 0, set()
    while token := TOKEN.match(page, at):
        at, name = token.end(), (token[2] or "").lower()
        if name not in SKIPPED:
            yield token
        elif not token[1] and name not in unclosed and (name in RAW or not token[3].endswith("/")):
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            elif name in RAW:
                return
            else:
                unclosed.add(name)


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page with text, each with the tags since the last one and the areas around it."""
    has_article = re.search(r"<(?:article|main)\b", page, re.IGNORECASE) is not None
    areas: list[Area] = []
    pieces: list[str] = []
    found: list[tuple[list[str], int, bool, list[Area]]] = []
    tags = links = link_words = 0

    def end_block() -> None:
        nonlocal tags, link_words
        words = html.unescape("".join(pieces)).split()
        if words:
            found.append((words, tags, link_words >= len(words), areas.copy()))
            tags = 0
        pieces.clear()
        link_words = 0

    def features(only_links: bool, around: list[Area]) -> frozenset[str]:
        names = {area.tag for area in around}.union(*(area.names for area in around))
        if not names & {"article", "main"}:
            names |= {"outside"} if has_article else set()
            names |= {"linklist"} if only_links and names & {"ul", "ol"} else set()
        return frozenset(names)

    for token in tokens(page):
        name = token[2]
        if name is None:
            if token[0][0] != "<" or len(token[0]) == 1:
                pieces.append(token[0])
                link_words += len(token[0].split()) if links else 0
            continue
        name, closing = name.lower(), bool(token[1])
        if name in HEAD:
            continue
        tags += 1
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            pieces.append(" ")
        if name not in BLOCKS:
            continue
        end_block()
        if name in AREAS and closing:
            for at in range(len(areas) - 1, -1, -1):
                if areas[at].tag == name:
                    del areas[at:]
                    break
        elif name in AREAS:
            if name in ("article", "main"):  # no menu or page header holds an article: its end tag is missing
                left_open = [at for at, area in enumerate(areas) if area.tag in ("nav", "menu", "header", "footer")]
                del areas[min(left_open, default=len(areas)):]
                for area in areas:
                    area.holds_article()
            values = MODIFIER.sub("", " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(token[3])))
            areas.append(Area(name, frozenset("." + word.lower() for word in NAME.findall(values))))
    end_block()
    return [Block(" ".join(words), len(words), tags, features(only_links, around)) for words, tags, only_links, around in found]


class Weights(NamedTuple):
    features: dict[str, float]
    word: float
    tag: float

    def of(self, block: Block) -> float:
        """The score of each word of a block."""
        return self.word + sum(self.features.get(name, 0.0) for name in block.features)


def learned(pages: Iterable[tuple[str, str]], passes: int = 400, rate: float = 0.5, decay: float = 1e-4) -> Weights:
    """Fit word scores by logistic regression on ``(page, main text)`` pairs.

    A tag costs so little that the tags around a one-word paragraph never outweigh it.
    """
    blocks = [(block, block.text in main.split("\n")) for page, main in pages for block in page_blocks(page)]
    names = sorted({name for block, _ in blocks for name in block.features})
    rows = np.array([[name in block.features for name in names] + [True] for block, _ in blocks], float)
    wanted, weights = np.array([main for _, main in blocks], float), np.zeros(len(names) + 1)
    balance = np.where(wanted == 1, 0.5 / max(wanted.sum(), 1), 0.5 / max((1 - wanted).sum(), 1))
    for _ in range(passes):
        error = (1 / (1 + np.exp(-rows @ weights)) - wanted) * balance
        weights -= rate * len(names) * (rows.T @ error / np.maximum(rows.mean(axis=0) * 8, 1) + decay * weights)
    return Weights(dict(zip(names, weights[:-1].tolist(), strict=True)), float(weights[-1]), 0.002)


@cache
def default_weights() -> Weights:
    return learned(labelled_pages())


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the run with the highest total, found in one pass; (0, 0) if no score is positive."""
    best = total = 0.0
    start = first = end = 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, first, end = total, start, at + 1
    return first, end


def main_text(page: str | None, weights: Weights | None = None) -> str:
    """The main text of one page, its blocks joined by line feeds; empty if there is none.

    White space within a block, line breaks and no-break spaces included, becomes
    one space. Character references are decoded.
    """
    weights = weights or default_weights()
    blocks = [(block, weights.of(block)) for block in page_blocks(page or "")]
    first, end = best_region(word * block.n_words - weights.tag * block.n_tags if word > 0 else 0.0 for block, word in blocks)
    return "\n".join(block.text for block, word in blocks[first:end] if word > 0)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    A null page has an empty text, and repeated rows each have theirs.
    """
    weights = default_weights()
    extract = F.pandas_udf(lambda pages: pd.Series([main_text(page, weights) for page in pages], dtype=str), "string")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark, tables: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
