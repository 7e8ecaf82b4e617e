"""A small gradient-boosted tree classifier.

Every level of a tree asks one question of all rows, so a tree is a list of
questions and a table of answers, and whole batches are scored at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    columns: np.ndarray     # (trees, levels): column asked about
    bounds: np.ndarray      # (trees, levels): is it larger than this?
    values: np.ndarray      # (trees, 2 ** levels)
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of every row."""
        total = np.full(len(rows), self.start)
        by_column = np.ascontiguousarray(rows.T)
        for columns, bounds, values in zip(self.columns, self.bounds, self.values):
            leaf = np.zeros(len(rows), np.int64)
            for column, bound in zip(columns, bounds):
                leaf = 2 * leaf + (by_column[column] > bound)
            total += values[leaf]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, levels: int = 4,
              rate: float = 0.2, bins: int = 32, least: float = 5.0) -> BoostedTrees:
    """Fit to 0/1 ``labels`` by logistic loss; ``least`` damps answers that rest on few rows."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)])
    share = labels.mean()
    start = float(np.log(share / (1 - share)))
    score = np.full(len(rows), start)
    asked, bounds, values = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        leaf, questions = np.zeros(len(rows), np.int64), []
        for level in range(levels):
            best = (-1.0, 0, 0)
            for column, places in enumerate(binned):
                if not len(edges[column]):
                    continue
                cell = leaf * bins + places
                g = np.bincount(cell, slope, bins << level).reshape(-1, bins).cumsum(axis=1)
                h = np.bincount(cell, weight, bins << level).reshape(-1, bins).cumsum(axis=1)
                gain = (g ** 2 / (h + least) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + least)).sum(axis=0)[:len(edges[column])]
                if gain.max() > best[0]:
                    best = (gain.max(), column, int(gain.argmax()))
            _, column, place = best
            questions.append((column, edges[column][place]))
            leaf = 2 * leaf + (binned[column] > place)
        answer = rate * np.bincount(leaf, slope, 1 << levels) / (np.bincount(leaf, weight, 1 << levels) + least)
        score += answer[leaf]
        asked.append([c for c, _ in questions])
        bounds.append([b for _, b in questions])
        values.append(answer)
    return BoostedTrees(np.array(asked), np.array(bounds), np.array(values), start)
