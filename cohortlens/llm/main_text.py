"""Main text of web pages by gradient-boosted trees over DOM nodes.

Each page becomes a tree of elements. Nodes with text are described by densities, attribute tokens, depth and siblings. Pages whose markup names
its parts (article, nav, a class "comments" ...) teach the trees; every such page is shown with and without these names, so
that pages without them are judged by structure. Decoding runs over the tree: what lies inside a rejected node is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlens.functions.shared import checkpointed

HIDDEN = frozenset("head script style noscript template iframe object svg annotation annotation-xml canvas select option button textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Words of tags, roles, ids and classes that name the article or something around it.
ARTICLE = frozenset("article main story articlebody".split())
AROUND = frozenset("nav navigation navbar menu breadcrumb breadcrumbs header masthead footer aside sidebar ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice alert popup modal form search login newsletter subscribe comment comments disqus reply replies related recommended share sharing social complementary contentinfo".split())
#: Reader comments are often articles of their own inside a list.
READERS = frozenset("comment comments disqus reply replies".split())
#: Words of attributes are hashed to so many features. The features behind STRUCTURE depend on names in the markup.
TOKENS, STRUCTURE = 16, 15


def _mark(tag: str, names: list[set[str]], mark: int) -> int:
    """1 in the article, -1 in something around it, 0 elsewhere; mark is that of the element above.

    In one name, words for surroundings win over those for the article, as in `article-share` and `main-navigation`. Only a header may
    belong to the article."""
    around = [name & AROUND - ({"header"} if mark > 0 or name & ARTICLE else set()) for name in names]
    if any(name & READERS for name in names):
        return -1
    if any(name & ARTICLE and not other for name, other in zip(names, around, strict=True)):
        return 1
    return -1 if any(around) else mark


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    depth: int
    mark: int
    hidden: bool
    tokens: frozenset[int]  # hashed words of its class, id and role
    text: list[tuple[int, str]] = field(default_factory=list)  # (number of the block, its text)
    children: list[int] = field(default_factory=list)


class _Page(HTMLParser):
    """Elements of a page, and its text in blocks that start and end with block elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.open = [Node("", -1, 0, 0, False, frozenset())], [0]
        self.pieces: list[str] = []
        self.blocks = self.linked = 0
        self.links: dict[int, int] = {}
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            at = next((n for n in reversed(self.open) if self.nodes[n].tag in BLOCK), 0)
            self.nodes[at].text.append((self.blocks, text))
            self.links[at] = self.links.get(at, 0) + self.linked
            self.blocks += 1
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag in BLOCK:
            self._end_block()
            self._close_implied(tag)
        if tag in VOID:
            return
        parent = self.nodes[self.open[-1]]
        names = [set(re.split(r"[^a-z]+", name)) for k, v in attrs if k in ("class", "id", "role") for name in (v or "").lower().split()]
        mark = _mark(tag, [{tag}, *names], parent.mark)
        tokens = frozenset(crc32(word.encode()) % TOKENS for name in names for word in name)
        unseen = any(k == "hidden" or k == "style" and re.search(r"display\s*:\s*none", v or "") for k, v in attrs)
        self.nodes.append(Node(tag, self.open[-1], parent.depth + 1, mark, parent.hidden or unseen or tag in HIDDEN, tokens))
        parent.children.append(len(self.nodes) - 1)
        self.open.append(len(self.nodes) - 1)

    def _close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, a new item the item before it."""
        ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}.get(tag, ()) + ("p",)
        for i in range(len(self.open) - 1, 0, -1):
            name = self.nodes[self.open[i]].tag
            if name in ends:
                del self.open[i:]
                return
            if name in BLOCK:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[i]].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        node = self.nodes[self.open[-1]]
        if not node.hidden:
            self.pieces.append(data)
            if any(self.nodes[n].tag == "a" for n in self.open[-4:]):
                self.linked += len(data)


def _describe(page: _Page) -> tuple[list[int], np.ndarray]:
    """Numbers of the nodes with text of their own, and their features; the last two are whether markup names the article or its surroundings."""
    nodes = page.nodes
    own = np.array([sum(len(t) for _, t in n.text) for n in nodes], float)
    links = np.array([page.links.get(i, 0) for i in range(len(nodes))], float)
    inside, tags, linked = own.copy(), np.ones(len(nodes)), links.copy()
    for i in range(len(nodes) - 1, 0, -1):
        inside[nodes[i].parent] += inside[i]
        tags[nodes[i].parent] += tags[i]
        linked[nodes[i].parent] += linked[i]
    rows, total = [n for n in range(len(nodes)) if nodes[n].text], max(1.0, inside[0])
    features = []
    for i in rows:
        node, up = nodes[i], max(0, nodes[i].parent)
        text = " ".join(t for _, t in node.text)
        kin = nodes[up].children
        features.append([
            own[i], inside[i] / tags[i], links[i] / max(1.0, own[i]), node.depth, i / len(nodes), text.count(" ") + 1, sum(map(text.count, ".,;:!?")) / max(1.0, own[i]),
            len(kin), inside[up] / max(1, len(kin)), inside[up] / tags[up], linked[up] / max(1.0, inside[up]), inside[up] / total,
            node.tag == "p", node.tag[:1] == "h" and node.tag[1:].isdigit(), node.tag == "li",
            *(token in node.tokens or token in nodes[up].tokens for token in range(TOKENS)), node.mark > 0, node.mark < 0,
        ])
    return rows, np.array(features, float).reshape(len(rows), STRUCTURE + TOKENS + 2)


def _tree(description: str) -> tuple:
    """A fitted tree, from its description, as nested (feature, threshold, left, right) and (value,)."""
    lines = [line.strip() for line in description.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]

    def read(at: int) -> tuple[tuple, int]:
        if lines[at].startswith("Predict"):
            return (float(lines[at].split(":")[1]),), at + 1
        feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", lines[at]).groups()
        left, at = read(at + 1)
        right, at = read(at + 1)
        return (int(feature), float(threshold), left, right), at

    return read(0)[0]


@dataclass(frozen=True)
class TextModel:
    """Boosted trees and their weights; without any, markup alone decides."""

    trees: list[tuple[float, tuple]]

    def margin(self, features: np.ndarray) -> np.ndarray:
        def value(tree: tuple, rows: np.ndarray) -> np.ndarray:
            if len(tree) == 1:
                return np.full(len(rows), tree[0])
            low = rows[:, tree[0]] <= tree[1]
            out = np.empty(len(rows))
            for side, part in ((low, tree[2]), (~low, tree[3])):
                if side.any():
                    out[side] = value(part, rows[side])
            return out

        if not self.trees:
            return np.where(features[:, -1] > 0, -1.0, 1.0)
        return sum(weight * value(tree, features) for weight, tree in self.trees)


def _decode(page: _Page, rows: list[int], margins: np.ndarray) -> str:
    """Blocks of the nodes that are worth keeping together with all above them, in page order."""
    worth = np.zeros(len(page.nodes))
    for i, margin in zip(rows, margins, strict=True):
        worth[i] = margin * sum(len(t) for _, t in page.nodes[i].text)
    for i in range(len(page.nodes) - 1, 0, -1):
        worth[page.nodes[i].parent] += max(0.0, worth[i])
    kept, blocks = [True] * len(page.nodes), []
    for i, node in enumerate(page.nodes):
        kept[i] = worth[i] > 0 and (i == 0 or kept[node.parent])
        if kept[i]:
            blocks += node.text
    return "\n".join(text for _, text in sorted(blocks))


def fit_main_text(pages: DataFrame, max_pages: int = 400) -> TextModel:
    """Trees fitted on at most about max_pages pages (url or page_id aside, only html counts), drawn by a hash of the html."""
    share = min(1.0, max_pages / max(1, pages.count()))
    drawn = pages.select("html").where("html is not null").where(F.pmod(F.xxhash64("html"), F.lit(1 << 53)) < int(share * (1 << 53)))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch["html"]:
                _, features = _describe(_Page(html))
                named = features[features[:, -2:].any(axis=1)]
                shown = np.vstack([named * np.r_[np.ones(STRUCTURE), np.full(TOKENS, words), names] for words, *names in ((1, 1, 1), (1, 0, 1), (0, 0, 0))])
                yield pd.DataFrame({"features": pd.Series(list(shown), dtype=object), "label": np.tile(named[:, -2], 3)})

    table = drawn.mapInPandas(rows, "features array<double>, label double").transform(checkpointed)
    if table.select("label").distinct().count() < 2:
        return TextModel([])
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, maxBins=64, seed=1).fit(table.select(array_to_vector("features").alias("features"), "label"))
    return TextModel([(weight, _tree(tree.toDebugString)) for weight, tree in zip(model.treeWeights, model.trees, strict=True)])


def main_text(html: Column, model: TextModel) -> Column:
    """The article of each page: its blocks in page order, joined by line feeds; empty for null or empty html."""

    @F.pandas_udf(StringType())
    def extracted(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            texts = []
            for value in batch:
                page = _Page(value or "")
                rows, features = _describe(page)
                texts.append(_decode(page, rows, model.margin(features)) if rows else "")
            yield pd.Series(texts, dtype=object)

    return extracted(html)
