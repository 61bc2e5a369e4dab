"""Quality rules learned as gradient-boosted trees over text statistics.

The trees are flattened into arrays of nodes, so a batch of texts walks all of them in a few numpy
steps. Chosen statistics are monotonic: more symbols or more repetition never raises a verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from cellar.llm.batches import map_texts
from cellar.llm.samples import sample_texts
from cellar.llm.text_stats import COUNTS, RATES, measure

# Statistics of which a higher value must never make a text look better.
FALLING = ("symbol_rate", "dup_line_rate", "repeat_rate", "same_word_rate", "exclaim_rate", "capital_rate")


@dataclass
class Forest:
    """Boosted trees as node arrays, a row for each tree; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Log-odds that each row of statistics belongs to a good text."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(stats), len(trees)), int)
        for _ in range(self.depth):
            x = np.take_along_axis(stats, self.feature[trees, node], 1)
            goes_left = x <= self.threshold[trees, node]
            node = np.where(goes_left, self.left[trees, node], self.right[trees, node])
        return self.base + self.value[trees, node].sum(1)


def _best_split(bins, slope, curve, rows, directions, low, high, least, shrink):
    """The split of one node with the largest gain that keeps leaf values in order and in bounds."""
    best = (1e-6, None)
    total, weight = slope[rows].sum(), curve[rows].sum()
    for column, direction in enumerate(directions):
        found = bins[rows, column]
        n = int(bins[:, column].max()) + 1
        g = np.cumsum(np.bincount(found, slope[rows], n))[:-1]
        h = np.cumsum(np.bincount(found, curve[rows], n))[:-1]
        k = np.cumsum(np.bincount(found, minlength=n))[:-1]
        if not len(g):
            continue
        a = np.clip(-g / (h + shrink), low, high)
        b = np.clip(-(total - g) / (weight - h + shrink), low, high)
        gain = -(g * a + (h + shrink) * a**2 / 2) - ((total - g) * b + (weight - h + shrink) * b**2 / 2)
        whole = np.clip(-total / (weight + shrink), low, high)
        gain += total * whole + (weight + shrink) * whole**2 / 2
        allowed = (k >= least) & (len(rows) - k >= least) & (direction * (b - a) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        if gain.max() > best[0]:
            at = int(gain.argmax())
            best = (float(gain[at]), (column, at, float(a[at]), float(b[at])))
    return best[1]


def fit_forest(
    stats: np.ndarray,
    good: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    least: int = 5,
    shrink: float = 1.0,
    falling: tuple[str, ...] = FALLING,
) -> Forest:
    """Boost trees on statistics (columns RATES) and 0/1 labels with logistic loss."""
    good = np.asarray(good, float)
    if not len(good):
        raise ValueError("no labelled texts to learn from")
    directions = [-1 if name in falling else 0 for name in RATES]
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in stats.T]
    binned = np.stack([np.searchsorted(e, x) for e, x in zip(edges, stats.T)], 1)
    share = np.clip(good.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    size = 2 ** (depth + 1) - 1
    shape = (trees, size)
    feature, threshold, value = np.zeros(shape, int), np.zeros(shape), np.zeros(shape)
    left = np.tile(np.arange(size), (trees, 1))
    right = left.copy()
    total = np.full(len(good), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - good, chance * (1 - chance)
        root = -slope.sum() / (curve.sum() + shrink)
        open_nodes, free = [(0, np.arange(len(good)), -np.inf, np.inf, root, 0)], 1
        while open_nodes:
            node, rows, low, high, mean, level = open_nodes.pop()
            split = level < depth and _best_split(
                binned, slope, curve, rows, directions, low, high, least, shrink
            )
            if not split:
                value[tree, node] = rate * mean
                total[rows] += rate * mean
                continue
            column, at, a, b = split
            feature[tree, node], threshold[tree, node] = column, edges[column][at]
            left[tree, node], right[tree, node] = free, free + 1
            middle = (a + b) / 2
            bounds = {0: [(low, high)] * 2, -1: [(middle, high), (low, middle)]}[directions[column]]
            goes_left = binned[rows, column] <= at
            open_nodes.append((free, rows[goes_left], *bounds[0], a, level + 1))
            open_nodes.append((free + 1, rows[~goes_left], *bounds[1], b, level + 1))
            free += 2
    return Forest(feature, threshold, left, right, value, base, depth)


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> Forest:
    """Fit on the texts of at most ``rows`` labelled ids (doc_id, quality).

    Without any documents the forest has no splits and judges by the base rules alone.
    """
    if docs.isEmpty():
        leaf = np.zeros((1, 1), int)
        return Forest(leaf, leaf * 0.0, leaf, leaf, leaf * 0.0, base=0.0, depth=0)
    known = labels.where("quality is not null").select("doc_id", "quality")
    sample = sample_texts(docs, known, rows)
    graded = sample.select(F.col("quality").alias("doc_id"), "text")

    def rates(texts: list) -> list:
        return [[measure(text)[len(COUNTS) :] for text in texts]]

    found = map_texts(graded, rates, "rates array<double>", "binary").toPandas()
    stats = np.array(found["rates"].tolist(), float).reshape(-1, len(RATES))
    order = np.lexsort([*stats.T, found["doc_id"]])
    return fit_forest(stats[order], found["doc_id"].to_numpy()[order] == 1)


def apply_rules(
    docs: DataFrame, forest: Forest, least_words: int = 10, most_repeated: int = 20, threshold: float = 0.0
) -> DataFrame:
    """Verdict on every whole text: doc_id, the counted statistics, base_failed, score and kept.

    A text fails the base rules if it has fewer than ``least_words`` words, or if more than
    ``most_repeated`` percent of them lie in five-word runs that recur. Others are kept if the
    forest's log-odds reach ``threshold``. Null texts count as empty and fail. Repeated rows get repeated verdicts, and
    an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def convert(texts: list) -> list:
        stats = np.array([measure(text) for text in texts])
        counts = stats[:, : len(COUNTS)].astype(np.int64)
        failed = (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeated * counts[:, 0])
        score = shared.value.score(stats[:, len(COUNTS) :])
        return [*counts.T.copy(), failed, score, ~failed & (score >= threshold)]

    counts = ", ".join(f"{name} long" for name in COUNTS)
    columns = f"{counts}, base_failed boolean, score double, kept boolean"
    return map_texts(docs, convert, columns, "binary")
