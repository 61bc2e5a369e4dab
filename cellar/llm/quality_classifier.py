"""Quality classifier learned from trusted good texts and unlabelled ones.

No bad example is needed. Unlabelled texts are a mixture of good and bad, so the risk on bad texts
is the risk on unlabelled texts minus the share that good texts cause. That difference is kept from
falling below zero, which would only reward overfitting. The share of good texts, the class prior,
is estimated from the same two samples.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from cellar.llm.batches import map_texts
from cellar.llm.samples import sample_texts
from cellar.llm.text_stats import COUNTS, RATES, measure


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Additive model over binned text statistics."""

    edges: list[np.ndarray]
    weights: list[np.ndarray]
    bias: float
    prior: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability that each row of statistics belongs to a good text."""
        total = np.full(len(stats), self.bias)
        for column, (edges, weights) in enumerate(zip(self.edges, self.weights)):
            total += weights[np.searchsorted(edges, stats[:, column], "right")]
        return _sigmoid(total)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, least: int = 100) -> float:
    """Share of good texts among unlabelled ones, from the scores of held-out texts of both kinds.

    Above a score that bad texts hardly reach, unlabelled texts are as frequent as good ones times
    the share. The smallest ratio over all such thresholds, with an allowance for chance where few
    good texts lie above, bounds the share.
    """
    thresholds = np.sort(good)[:: max(1, len(good) // 200)]
    above = 1 - np.searchsorted(np.sort(good), thresholds) / len(good)
    rate = 1 - np.searchsorted(np.sort(unlabelled), thresholds) / len(unlabelled)
    usable = above * len(good) >= min(least, len(good) // 2)
    slack = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    bound = (rate + slack) / np.maximum(above, 1e-9)
    best = int(np.argmin(np.where(usable, bound, np.inf)))
    return float(np.clip(rate[best] / above[best], 0.05, 0.98))


def _descend(good, unlabelled, prior, columns, steps, penalty, rate):
    """Minimise the non-negative risk over one-hot bins by gradient descent with momentum (Adam)."""
    weights = np.zeros(columns + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def push(bins: np.ndarray, slope: np.ndarray) -> np.ndarray:
        flat = np.bincount(bins.ravel(), np.repeat(slope, bins.shape[1]), columns)
        return np.append(flat, slope.sum()) / len(bins)

    for step in range(1, steps + 1):
        p = _sigmoid(weights[good].sum(1) + weights[-1])
        u = _sigmoid(weights[unlabelled].sum(1) + weights[-1])
        bad_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        bad_slope = push(unlabelled, u) - prior * push(good, p)
        slope = prior * push(good, p - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_quality(
    good: np.ndarray,
    unlabelled: np.ndarray,
    bins: int = 12,
    steps: int = 1_000,
    penalty: float = 1e-5,
    rate: float = 0.1,
) -> QualityModel:
    """Fit on the statistics of good and of unlabelled texts, one text a row."""
    if not len(good) or not len(unlabelled):
        raise ValueError("both good and unlabelled texts are needed")
    shares = np.linspace(0, 1, bins + 1)[1:-1]
    both = [np.append(g, u) for g, u in zip(good.T, unlabelled.T)]
    edges = [np.unique(np.quantile(b, [0.01, 0.03, *shares, 0.97, 0.99])) for b in both]
    starts = np.cumsum([0, *(len(e) + 1 for e in edges)])

    def binned(stats: np.ndarray) -> np.ndarray:
        columns = zip(edges, starts, stats.T)
        return np.stack([at + np.searchsorted(e, x, "right") for e, at, x in columns], 1)

    g, u = binned(good), binned(unlabelled)
    first = _descend(g[::2], u[::2], 0.5, starts[-1], steps, penalty, rate)
    held = [first[x[1::2] if len(x) > 1 else x].sum(1) for x in (g, u)]
    prior = estimate_prior(*held)
    weights = _descend(g, u, prior, starts[-1], steps, penalty, rate)
    return QualityModel(edges, np.split(weights[:-1], starts[1:-1]), float(weights[-1]), prior)


def text_rates(docs: DataFrame) -> np.ndarray:
    """Statistics of a bounded number of texts, measured by the tasks and gathered as one array."""

    def rates(texts: list) -> list:
        return [[measure(text)[len(COUNTS) :] for text in texts]]

    found = map_texts(docs, rates, "rates array<double>", "binary").toArrow()["rates"]
    return np.array(found.to_pylist(), float).reshape(-1, len(RATES))


def learn_quality(
    docs: DataFrame, good: DataFrame, unlabelled: DataFrame, rows: int = 10_000
) -> QualityModel:
    """Fit on the texts of at most ``rows`` trusted good ids and as many unlabelled ids.

    Without any documents there is nothing to tell apart, and the model scores every text 0.5.
    """
    if docs.isEmpty():
        return QualityModel([], [], 0.0, 0.5)
    return fit_quality(*(text_rates(sample_texts(docs, ids, rows)) for ids in (good, unlabelled)))


def quality_score(model: QualityModel) -> Callable[[str], Column]:
    """A column function that scores whole texts from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        stats = np.array([measure(text)[len(COUNTS) :] for text in texts]).reshape(-1, len(RATES))
        return pd.Series(model.score(stats))

    return lambda text: score(F.col(text).cast("binary"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: doc_id, score from 0 to 1.

    Null and empty texts have all statistics 0 and get the score that the model gives to these.
    Repeated rows get repeated results, and an empty table an empty one.
    """
    return docs.select("doc_id", quality_score(model)("text").alias("score"))
