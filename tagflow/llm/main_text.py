"""Main text of web pages by gradient-boosted trees over the elements of a page.

Trees judge each element by the density of text, links and tags in its
subtree, by its tag and attribute words, its depth and its place among its
siblings. Single verdicts can contradict each other, so a page is decoded as
a whole: going down the tree, an element is outside, main text, or cut out of
main text, and what was cut stays out. The best consistent choice wins.

The trees are grown on made-up pages, the same ones every time, when a
process first needs them. Scripts, styles, markup and comments never count as
text. Null and empty pages have an empty text.
"""

from __future__ import annotations

import functools
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tagflow.llm import tables
from tagflow.llm.page_layouts import made_up_page
from tagflow.llm.page_tree import Page, joined_blocks, read_page

TRAINING_PAGES = 1200
TREES, DEPTH, RATE = 40, 4, 0.3
MOST_TOKENS = 90
EDGES = 12
#: Log odds it takes to cut an element out of the main text: most of what stands in an article belongs to it.
CUT_COST = 4.5


def measures(page: Page) -> np.ndarray:
    """One row of numbers per element: subtree density, depth, and how it stands among its siblings."""
    n = len(page.tags)
    parent = np.array(page.parents)
    chars, links, stops, pieces, seen = (np.zeros(n) for _ in range(5))
    before, anchor = 0, [False] * n
    depth = [0] * n
    for i in range(1, n):
        depth[i] = depth[page.parents[i]] + 1
        anchor[i] = anchor[page.parents[i]] or page.tags[i] == "a"
    first = {}
    for _, i, text in page.texts:
        size = len(text) - text.count(" ")
        first.setdefault(i, before)
        before += size
        chars[i] += size
        pieces[i] += size > 0
        stops[i] += text.count(".") + text.count(",")
        if anchor[i]:
            links[i] += size
    for i, at in first.items():
        seen[i] = at
    count = np.ones(n)
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        for total in (chars, links, stops, pieces, count):
            total[p] += total[i]
    order, siblings = np.zeros(n), np.bincount(parent[1:], minlength=n) if n > 1 else np.zeros(1)
    last: dict[int, int] = {}
    for i in range(1, n):
        order[i] = last[page.parents[i]] = last.get(page.parents[i], 0) + 1
    up = np.maximum(parent, 0)
    whole = max(1.0, chars[0])
    return np.stack([np.array(depth), np.log1p(chars), links / (chars + 1), stops / (chars + 1), chars / (count + 1), chars / (pieces + 1), chars / whole,
                     chars / (chars[up] + 1), order / (siblings[up] + 1), siblings[up], siblings[:n], np.log1p(count), links[up] / (chars[up] + 1),
                     seen / whole], axis=1)


def names(page: Page) -> list[list[str]]:
    """Tag and attribute words of each element, and those of its parent."""
    own = [[f"<{t}>", *words] for t, words in zip(page.tags, page.tokens)]
    return [a + [f"in {w}" for w in own[p]] if p > 0 else a for a, p in zip(own, page.parents)]


class ElementTrees:
    """Boosted trees for a yes-or-no label on yes-or-no features."""

    def __init__(self, pages: list[Page], labels: list[np.ndarray]):
        numbers = np.concatenate([measures(p) for p in pages])
        self.edges = np.quantile(numbers, np.linspace(0, 1, EDGES + 2)[1:-1], axis=0)
        common = Counter(w for p in pages for element in names(p) for w in element)
        self.words = {w: i for i, (w, _) in enumerate(common.most_common(2 * MOST_TOKENS))}
        x, y = self.answers(pages, numbers), np.concatenate(labels).astype(np.float32)
        self.trees: list[tuple[np.ndarray, np.ndarray]] = []
        score = np.zeros(len(y), dtype=np.float32)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            tree = self.grow(x, y - p, np.maximum(p * (1 - p), 1e-4))
            self.trees.append(tree)
            score += self.leaves(x, tree)

    def answers(self, pages: list[Page], numbers: np.ndarray) -> np.ndarray:
        at, row = [], 0
        for page in pages:
            for element in names(page):
                at.extend((row, self.words[w]) for w in element if w in self.words)
                row += 1
        has = np.zeros((row, len(self.words)), dtype=np.float32)
        if at:
            has[tuple(np.array(at).T)] = 1
        return np.concatenate([(numbers[:, None, :] > self.edges).reshape(row, -1).astype(np.float32), has], axis=1)

    @staticmethod
    def grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Questions of a full tree, node i's answers at 2i+1 and 2i+2, and the values of its leaves."""
        questions, place = np.zeros(2 ** DEPTH - 1, dtype=np.int64), np.zeros(len(x), dtype=np.int64)
        gain = lambda g, h: g * g / (h + 1.0)
        for node in range(len(questions)):
            here = place == node
            g, h = np.where(here, slope, 0), np.where(here, curve, 0)
            yes_g, yes_h = g @ x, h @ x
            questions[node] = np.argmax(gain(yes_g, yes_h) + gain(g.sum() - yes_g, h.sum() - yes_h))
            place[here] = 2 * node + 1 + (x[here, questions[node]] > 0)
        leaf = place - len(questions)
        values = RATE * np.bincount(leaf, slope, 2 ** DEPTH) / (np.bincount(leaf, curve, 2 ** DEPTH) + 1.0)
        return questions, values.astype(np.float32)

    @staticmethod
    def leaves(x: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        questions, values = tree
        place, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for _ in range(DEPTH):
            place = 2 * place + 1 + (x[rows, questions[place]] > 0)
        return values[place - len(questions)]

    def scores(self, pages: list[Page]) -> list[np.ndarray]:
        """Log odds of being main text, for each element of each page."""
        x = self.answers(pages, np.concatenate([measures(p) for p in pages]))
        total = sum(self.leaves(x, tree) for tree in self.trees)
        return np.split(total, np.cumsum([len(p.tags) for p in pages])[:-1])


def marked(page: Page) -> np.ndarray:
    """Labels of a made-up page: an element takes the mark of its nearest marked ancestor."""
    label = [0]
    for i in range(1, len(page.tags)):
        label.append(int(page.marks[i]) if page.marks[i] else label[page.parents[i]])
    return np.array(label)


@functools.lru_cache(maxsize=1)
def trained_trees() -> ElementTrees:
    pages = [read_page(made_up_page(seed)) for seed in range(TRAINING_PAGES)]
    return ElementTrees(pages, [marked(p) for p in pages])


def chosen(page: Page, score: np.ndarray) -> list[bool]:
    """Whether each element is main text in the best consistent choice for the page."""
    n = len(page.tags)
    outside, main, cut = [0.0] * n, score.tolist(), [0.0] * n
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        outside[p] += max(outside[i], main[i])
        main[p] += max(main[i], cut[i] - CUT_COST)
    out = [False] * n
    state = ["outside"] * n
    for i in range(1, n):
        above = state[page.parents[i]]
        if above == "outside":
            state[i] = "main" if main[i] > outside[i] else "outside"
        elif above == "main":
            state[i] = "main" if main[i] > cut[i] - CUT_COST else "cut"
        else:
            state[i] = "cut"
        out[i] = state[i] == "main"
    return out


def main_texts(sources: list[str | None], trees: ElementTrees) -> list[str]:
    pages = [read_page(s) for s in sources]
    if not pages:
        return []
    texts = []
    for page, score in zip(pages, trees.scores(pages)):
        keep = chosen(page, score)
        texts.append(joined_blocks([(block, text) for block, i, text in page.texts if keep[i]]))
    return texts


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    trees = spark.sparkContext.broadcast(trained_trees())

    def extract(batches):
        for batch in batches:
            for at in range(0, len(batch), 100):
                some = batch.iloc[at:at + 100]
                texts = main_texts(some["html"].tolist(), trees.value)
                yield pd.DataFrame({"page_id": some["page_id"].to_numpy(), "url": some["url"].to_numpy(), "text": texts, "n_chars": [len(t) for t in texts]})

    return tables.map_frames(tables.pages(spark, data_dir).select("page_id", "url", "html"), extract, "page_id long, url string, text string, n_chars long")
