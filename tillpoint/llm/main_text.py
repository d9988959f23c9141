"""The main text of web pages: boosted trees over DOM nodes, decoded as a hierarchy.

Every block element, and every run of text between block borders, is a node.
The trees give the probability that a node holds main text, from its tag, the
words of its class, id and role, the text, links and punctuation below it, its
depth and its place among its siblings.  Decoding then picks the likeliest labels
for the whole page under one rule: nothing below a dropped node is kept.
"""

from __future__ import annotations

import html
import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.llm import boosting, page_samples

TRAINING_PAGES = 800
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)|([^<]+|<)", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME = re.compile(r"[a-z]+", re.I)

# Kinds of elements, one feature each; all of them are blocks.
KINDS = [
    {"article", "main"},
    {"nav", "menu", "footer", "aside", "header", "form", "dialog", "fieldset", "button", "label"},
    {"h1", "h2", "h3", "h4", "h5", "h6"},
    {"p", "pre", "blockquote", "figure", "figcaption", "address"},
    {"ul", "ol", "li", "dl", "dt", "dd"},
    {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"},
    {"html", "body", "div", "section", "center", "details", "summary", "hr"},
]
KIND = {tag: kind for kind, tags in enumerate(KINDS) for tag in tags}
TEXT_KIND = len(KINDS)
EMPTY = {"hr"}
# An element whose end tag may be left out ends where one of these starts.
ENDED_BY = {"p": set(KIND) - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
# Words of class, id and role names that speak for or against main text.
CONTENT_WORDS = {"content", "article", "body", "post", "entry", "main", "story", "text"}
OTHER_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "consent",
    "cookie", "copyright", "discussion", "disclaimer", "footer", "header", "legal", "login", "masthead",
    "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "recommended",
    "related", "search", "share", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget",
}


class Page:
    """The nodes of a page in document order."""

    def __init__(self, source: str) -> None:
        self.parent, self.kind, self.end, self.depth = [-1], [KIND["html"]], [0], [0]
        self.content, self.other = [0], [0]
        self.place, self.children = [0], [0]
        self.text: dict[int, str] = {}
        self.linked: dict[int, int] = {}
        self._open: list[tuple[str, int]] = [("", 0)]
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        for match in TOKEN.finditer(source):
            raw, closing, tag, attributes, text = match.groups()
            if text is not None:
                self._pieces.append(text)
                if self._in_link:
                    self._linked += len(text)
            elif tag:
                self._tag(tag.lower(), bool(closing), attributes)
        self._close_to(0)

    def _add(self, kind: int, content: int, other: int) -> int:
        above = self._open[-1][1]
        node = len(self.parent)
        self.parent.append(above)
        self.kind.append(kind)
        self.end.append(node + 1)
        self.depth.append(len(self._open))
        self.content.append(content)
        self.other.append(other)
        self.place.append(self.children[above])
        self.children[above] += 1
        self.children.append(0)
        return node

    def _flush(self) -> None:
        """Turn the text since the last block border into a node."""
        if self._pieces:
            text = " ".join(html.unescape("".join(self._pieces)).split())
            if text:
                node = self._add(TEXT_KIND, 0, 0)
                self.text[node], self.linked[node] = text, self._linked
            self._pieces, self._linked = [], 0

    def _close_to(self, level: int) -> None:
        self._flush()
        for _, node in self._open[level:]:
            self.end[node] = len(self.parent)
        del self._open[level:]

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not closing
        elif tag == "br":
            self._pieces.append(" ")
        elif tag not in KIND:
            return
        elif closing:
            level = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag), None)
            self._flush() if level is None else self._close_to(level)
        else:
            self._flush()
            self._in_link = False
            while tag in ENDED_BY.get(self._open[-1][0], ()):
                self._close_to(len(self._open) - 1)
            names = {word.lower() for values in ATTRIBUTE.findall(attributes)
                     for word in NAME.findall("".join(values))} if attributes else set()
            node = self._add(KIND[tag], len(names & CONTENT_WORDS), len(names & OTHER_WORDS))
            if tag not in EMPTY:
                self._open.append((tag, node))

    def features(self) -> np.ndarray:
        """A row of features for each node."""
        n = len(self.parent)
        parent = np.maximum(np.array(self.parent), 0)
        end, kind = np.array(self.end), np.array(self.kind)
        start = np.arange(n)

        def below(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            return total[end] - total[start]

        own, links, stops = np.zeros(n), np.zeros(n), np.zeros(n)
        for node, text in self.text.items():
            own[node], links[node] = len(text), min(self.linked[node], len(text))
            stops[node] = text.count(",") + text.count(".")
        chars, linked = below(own), below(links)
        ratio = linked / np.maximum(chars, 1)
        content, other = np.array(self.content), np.array(self.other)
        above = np.zeros((n, 2))
        for node in range(1, n):
            up = self.parent[node]
            above[node, 0] = above[up, 0] + (content[up] > 0 or kind[up] == 0)
            above[node, 1] = above[up, 1] + (other[up] > 0 or kind[up] == 1)
        before = np.concatenate([[0], np.cumsum(own)])[start]
        page = max(chars[0], 1)
        return np.column_stack([
            *[kind == k for k in range(TEXT_KIND + 1)], kind[parent] == 2, kind[parent] == 3,
            content, other, above, np.log1p(chars), ratio, chars / (end - start),
            below(stops) / np.maximum(chars, 1), self.depth, self.place,
            np.array(self.children)[parent], self.children, before / page, chars / page,
            ratio[parent], np.log1p(chars[parent]),
        ]).astype(np.float64)

    def kept_text(self, probability: np.ndarray) -> str:
        """The text of the likeliest labels in which a kept node has no dropped one above."""
        keep = np.log(np.clip(probability, 1e-6, 1))
        drop = np.log(np.clip(1 - probability, 1e-6, 1))
        total = np.concatenate([[0], np.cumsum(drop)])
        dropped = total[np.array(self.end)] - total[:-1]
        best = keep.tolist()
        for node in range(len(best) - 1, 0, -1):
            best[self.parent[node]] += max(best[node], dropped[node])
        kept = [True] * len(best)
        for node in range(1, len(best)):
            kept[node] = kept[self.parent[node]] and best[node] > dropped[node]
        return " ".join(text for node, text in self.text.items() if kept[node])


def train(pages: int = TRAINING_PAGES, first_seed: int = 0) -> boosting.Boosted:
    """Fit the trees to invented pages; a node is main if main text is below it."""
    rows, labels = [], []
    for seed in range(first_seed, first_seed + pages):
        page = Page(page_samples.page(seed))
        marked = np.zeros(len(page.parent) + 1, np.int64)
        for node, text in page.text.items():
            marked[node + 1] = page_samples.MARK in text
        total = np.cumsum(marked)
        rows.append(page.features())
        labels.append(total[np.array(page.end)] > total[:-1])
    return boosting.fit(np.concatenate(rows), np.concatenate(labels).astype(float))


@cache
def trained() -> boosting.Boosted:
    """The classifier, fitted once in each process; the pages and the fit are seeded."""
    return train()


def extract(pages: list[str], model: boosting.Boosted) -> list[str]:
    """The main text of each page."""
    parsed = [Page(page) for page in pages]
    if not parsed:
        return []
    rows = [page.features() for page in parsed]
    probability = model.probability(np.concatenate(rows))
    ends = np.cumsum([len(r) for r in rows])[:-1]
    return [page.kept_text(p) for page, p in zip(parsed, np.split(probability, ends), strict=True)]


def main_text(source: Column, model: boosting.Boosted | None = None) -> Column:
    """The main text of each page's HTML.

    White space inside a block becomes one space, and blocks are joined by one.
    A null, an empty page or one without main text gives an empty string.
    """
    model = model or trained()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        pages = pages.fillna("").tolist()
        return pd.Series([text for first in range(0, len(pages), 256)
                          for text in extract(pages[first:first + 256], model)], dtype=object)

    return extracted(source)
