"""Main text of web pages by a tree-structured graphical model.

Every block element is a node that is either article or furniture. Its own
features say how likely each is, and potentials between parent and child say how
well their labels go together. Sum-product messages, up the tree and down again,
give each node's marginal; text of nodes that are more likely article is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.layouts import labelled_pages
from tillroll.llm.tables import read_table, spread

START = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*)|<[!?/]")
QUOTE_OR_END = re.compile("[\"'>]")
NAMED = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LETTERS = re.compile(r"[a-z]+")
# Elements whose content is not text of the page.
RAW = frozenset("script style noscript template textarea svg iframe select title".split())
# Elements inside a line of text; all others separate blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img input picture source video audio".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same kind.
REPEATED = frozenset("li dt dd tr td th option".split())
TAGS = "article main section div p h1 h2 h3 h4 h5 h6 nav header footer aside form ul ol li dl table tr td blockquote pre figure figcaption button details body html head".split()
# Words in class and id names that tell what an element is for.
HINTS = (
    "article content post entry story text main body blog news",
    "nav menu breadcrumb breadcrumbs pagination toolbar tabs",
    "header footer masthead copyright legal logo",
    "sidebar side aside widget rail",
    "ad ads advert advertisement banner promo sponsor sponsored",
    "cookie cookies consent notice alert popup modal overlay warning",
    "comment comments reply replies disqus discussion respond",
    "form search login signup subscribe newsletter",
    "share social related recommended more tags meta",
)
HINT = {word: i for i, words in enumerate(HINTS) for word in words.split()}


class Node:
    """A block element: its tag, parent, hints, and how much text and link
    text it holds directly."""

    __slots__ = ("chars", "hints", "linked", "main", "parent", "tag")

    def __init__(self, tag: str, parent: int, attributes: str = ""):
        self.tag, self.parent, self.chars, self.linked = tag, parent, 0, 0
        names = " ".join("".join(n) for n in NAMED.findall(attributes)).lower() if "=" in attributes else ""
        self.hints = {HINT[w] for w in LETTERS.findall(names) if w in HINT}
        self.main = "data-main" in attributes


class Markup:
    """Finds a page's comments and tags in time proportional to its length,
    also where tags and quotes are never closed."""

    def __init__(self, html: str):
        self.html, self.last = html, html.rfind(">")
        # How many characters may be read in vain for the ends of quotes.
        self.patience = 4 * len(html)

    def _tag_end(self, at: int) -> int:
        """Where a tag ends: at the first ``>`` outside quotes, or if its quotes do not close at the first."""
        place = at
        while self.patience > 0 and (found := QUOTE_OR_END.search(self.html, place)):
            if found[0] == ">":
                return found.start()
            place = self.html.find(found[0], found.end()) + 1
            if not place:
                self.patience -= len(self.html) - at
                break
        return self.html.find(">", at)

    def find(self, at: int) -> tuple[int, int, str, str, str] | None:
        """The next markup from ``at``: start, end, ``/`` for an end tag, the tag
        (empty for comments and declarations) and its attributes."""
        while found := START.search(self.html, at):
            start, at = found.span()
            if found[0] == "<!--":
                end = self.html.find("-->", at)
                return start, len(self.html) if end < 0 else end + 3, "", "", ""
            if start < self.last:
                end = self._tag_end(at) if found[2] else self.html.find(">", at)
                return start, end + 1, found[1] or "", (found[2] or "").lower(), self.html[at:end]
        return None


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its blocks of text as
    (node, text). Tags may be missing, crossed or unclosed."""
    nodes, open_, blocks = [Node("html", -1)], [0], []
    text: list[str] = []
    links, at = 0, 0
    markup, unclosed = Markup(html), Counter()

    def close_block() -> None:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append((open_[-1], joined))
            nodes[open_[-1]].chars += len(joined)

    def leave() -> str:
        tag = nodes[open_.pop()].tag
        unclosed[tag] -= 1
        return tag

    def shut(tag: str) -> None:
        if unclosed[tag]:
            close_block()
            while leave() != tag:
                pass

    while found := markup.find(at):
        start, end_at, end, tag, attributes = found
        piece = html[at:start]
        text.append(piece)
        if links:
            nodes[open_[-1]].linked += len(piece)
        at = end_at
        if not tag:
            continue
        if tag in RAW and not end:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag == "a":
            links = 0 if end else 1
        elif tag in ("br", "img"):
            text.append(" ")
        elif tag in INLINE or tag in RAW:
            continue
        elif end:
            shut(tag)
        else:
            close_block()
            if nodes[open_[-1]].tag == "p" or tag in REPEATED and nodes[open_[-1]].tag == tag:
                leave()
            if tag not in EMPTY:
                unclosed[tag] += 1
                nodes.append(Node(tag, open_[-1], attributes))
                open_.append(len(nodes) - 1)
    text.append(html[at:])
    close_block()
    return nodes, blocks


TAG_PLACE = {tag: i for i, tag in enumerate(TAGS)}
WIDTH = len(TAGS) + len(HINTS) + 5


def features(node: Node) -> list[int]:
    """The places of a node's features that are on."""
    on = [TAG_PLACE[node.tag]] if node.tag in TAG_PLACE else []
    on += [len(TAGS) + h for h in node.hints]
    size = len(TAGS) + len(HINTS)
    on.append(size + (0 if not node.chars else 1 if node.chars < 40 else 2 if node.chars < 150 else 3))
    if 2 * node.linked > node.chars:
        on.append(size + 4)
    return on


class Model:
    """Weights of the features, and the potentials between parent and child:
    ``pairs[p][c]`` for the labels p and c (1: article)."""

    def __init__(self, pages: list[str]):
        rows, labels, pairs, own = [], [], np.ones((2, 2)), np.ones(2)
        for page in pages:
            nodes, _ = parse(page)
            for node in nodes:
                rows.append(features(node))
                labels.append(node.main)
                own[int(node.main)] += 1
                if node.parent >= 0:
                    pairs[int(nodes[node.parent].main), int(node.main)] += 1
        x, y = np.zeros((len(rows), WIDTH + 1)), np.array(labels, float)
        x[:, WIDTH] = 1
        for i, on in enumerate(rows):
            x[i, on] = 1
        weights = np.zeros(WIDTH + 1)
        for _ in range(25):
            p = 1 / (1 + np.exp(-(x @ weights)))
            weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(WIDTH + 1), x.T @ (p - y) + weights)
        # The features' evidence alone: the share of article nodes is in the pairs.
        self.bias = float(weights[WIDTH] - np.log(own[1] / own[0]))
        self.weights = weights[:WIDTH].tolist()
        self.pairs = (pairs / pairs.sum(1, keepdims=True)).tolist()

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being article, given the whole page."""
        (t00, t01), (t10, t11) = self.pairs
        odds = [float(np.exp(min(30.0, max(-30.0, self.bias + sum(map(self.weights.__getitem__, features(n))))))) for n in nodes]
        odds[0] *= t01 / t00
        up = [1.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            up[i] = (t10 + t11 * odds[i]) / (t00 + t01 * odds[i])
            odds[nodes[i].parent] *= up[i]
        for i in range(1, len(nodes)):
            above = odds[nodes[i].parent] / up[i]
            odds[i] *= (t01 + t11 * above) / (t00 + t10 * above)
        return [o / (1 + o) for o in odds]


@cache
def trained() -> Model:
    """The model of the labelled layouts; trained once in a Python process."""
    return Model(labelled_pages())


def main_text(html: str | None, model: Model | None = None) -> str:
    """The article's blocks in page order, one a line, with character
    references decoded and white space inside a block made single spaces."""
    nodes, blocks = parse(html or "")
    sure = (model or trained()).marginals(nodes)
    return "\n".join(text for node, text in blocks if sure[node] >= 0.5)


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    A null or empty page gives an empty text. Repeated rows each give a row;
    other columns are ignored; an empty table gives no rows.
    """

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": [main_text(h) for h in part["html"]]})

    return spread(pages.select(F.col("page_id").cast("bigint"), "url", "html")).mapInPandas(batches, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extracted(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
