"""Main text of web pages, found by boosted trees over the page's nodes.

Each node is scored by what it holds (text, links, punctuation), by the words in its
and its ancestors' class names and ids, and by its place among its siblings. The
scores are decoded from the top down as one decision: a node can only be kept if its
parent is, and among all such choices the one with the largest total is taken.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.boosting import BoostedTrees, fit_trees
from tablesmith.llm.dom import Page, parse, words_of
from tablesmith.llm.layouts import MARK, example_pages

EXAMPLES = 2500
LEAST_SEEN = 10  # elements that a word must name in the examples before it says anything
COPYRIGHT = re.compile("©|&copy;|&#169;|&#xa9;", re.I)
PAGES_AT_ONCE = 500


@dataclass(frozen=True)
class Extractor:
    """What the words of element names, classes and ids say about a node, and the trees."""

    words: dict[str, float]
    trees: BoostedTrees

    def text(self, pages: list[str]) -> list[str]:
        """Main text of every page: blocks in page order, an empty line between them."""
        parsed = [parse(p) for p in pages]
        scores = self.trees.score(np.concatenate([features(p, self.words) for p in parsed])).tolist() if parsed else []
        found, at = [], 0
        for page in parsed:
            kept = decode(page.parent, scores[at:at + len(page.parent)])
            at += len(page.parent)
            blocks = (" ".join(html.unescape(page.text[i]).split()) for i in kept if page.name[i] == "#text")
            found.append("\n\n".join(b for b in blocks if b))
        return found


def _node_words(page: Page, node: int) -> list[str]:
    return [f"<{page.name[node]}>", *words_of(page.marks[node])]


def features(page: Page, words: dict[str, float]) -> np.ndarray:
    """A row for each node."""
    size = len(page.parent)
    parent, end, at = np.maximum(page.parent, 0), np.array(page.end), np.arange(size)
    low, high, above_low, above_high = (np.zeros(size) for _ in range(4))
    known: dict[tuple[str, str], tuple[float, float]] = {}
    for node in range(1, size):
        up = page.parent[node]
        above_low[node], above_high[node] = min(above_low[up], low[up]), max(above_high[up], high[up])
        if page.name[node] != "#text":
            key = (page.name[node], page.marks[node])
            if key not in known:
                said = [words.get(w, 0.0) for w in _node_words(page, node)]
                known[key] = (min(0.0, *said), max(0.0, *said))
            low[node], high[node] = known[key]
    own = np.array([[len(t), n, t.count(" "), t.count(".") + t.count(","), t != "", COPYRIGHT.search(t) is not None] for t, n in zip(page.text, page.linked)], float)
    sums = np.vstack((np.zeros(6), own.cumsum(axis=0)))
    chars, links, spaces, stops, runs, rights = (sums[end] - sums[at]).T
    siblings = np.bincount(parent[1:], minlength=size)[parent]
    alike = Counter(zip(page.parent, page.name, page.marks))
    twins = [alike[key] if key[2] else 0 for key in zip(page.parent, page.name, page.marks)]
    before = np.zeros(size)
    last: dict[int, int] = {}
    for node, up in enumerate(page.parent):
        before[node] = chars[last[up]] if up in last else -1
        last[up] = node
    some = np.maximum(chars, 1)
    return np.column_stack((
        low, high, above_low, above_high, np.log1p(chars), chars / max(1, chars[0]), links / some, stops / some, spaces / some,
        chars / np.maximum(1, end - at), chars / np.maximum(1, runs), page.depth, siblings, np.log1p(chars[parent]), (links / some)[parent],
        np.log1p(np.maximum(before, 0)), sums[at, 0] / max(1, chars[0]), end - at,
        rights, twins, np.log1p(chars[0] - sums[end, 0])))


def decode(parent: list[int], scores: list[float]) -> list[int]:
    """Nodes to keep: the choice with the largest total in which every kept node's parent is kept."""
    total = scores[:]
    for node in range(len(parent) - 1, 0, -1):
        if total[node] > 0:
            total[parent[node]] += total[node]
    kept = [True] + [False] * (len(parent) - 1)
    for node in range(1, len(parent)):
        kept[node] = kept[parent[node]] and total[node] > 0
    return [i for i, k in enumerate(kept) if k]


def _labels(page: Page) -> np.ndarray:
    marked = np.concatenate(([0], np.cumsum([MARK in t for t in page.text])))
    return (marked[np.array(page.end)] > marked[:-1]).astype(float)


@cache
def learned_extractor(examples: int = EXAMPLES) -> Extractor:
    """Learn from ``examples`` composed pages, first what words say, then the trees; the same every time."""
    pages = [parse(p) for p in example_pages(examples)]
    labels = [_labels(p) for p in pages]
    seen, main = Counter(), Counter()
    for page, label in zip(pages, labels):
        for node, name in enumerate(page.name):
            if name not in ("#text", "#page"):
                own = set(_node_words(page, node))
                seen.update(own)
                main.update(own if label[node] else ())
    words = {w: math.log((main[w] + 1) / (n - main[w] + 1)) for w, n in seen.items() if n >= LEAST_SEEN}
    rows = np.concatenate([features(p, words) for p in pages])
    return Extractor(words, fit_trees(rows, np.concatenate(labels), trees=160, levels=5))


def extract_main_text(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``; null html: empty).

    Returns ``page_id``, ``url``, ``text`` (empty where a page has none) and ``n_chars``, its
    length in code points. Repeated rows give repeated results, rows without an id are
    kept, and other columns are ignored.
    """
    extractor = extractor or learned_extractor()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(at, PAGES_AT_ONCE)
                texts = extractor.text([p or "" for p in batch.column("html").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
