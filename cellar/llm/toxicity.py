"""Toxicity classifier trained by weak supervision.

Many weak voters look at a text: each lexicon voter knows one word or word beginning, each pattern voter
one habit of spelling, and one speaks for texts without any such word. A generative label model learns
from their votes alone how often each fires on toxic and on clean texts, and how far voters repeat each
other, and so gives every text a posterior chance of being toxic. A linear classifier over the words and
word beginnings of the lexicon is then trained on these posteriors, and scores texts on its own.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cellar.llm.batches import map_texts
from cellar.llm.samples import sample_texts

BEGINNINGS = (4, 5, 6)
_LETTERS = re.compile(r"[^\W\d_]+")

# Spelling habits of abusive posts, each the pattern of one voter.
PATTERNS = {
    "shouted word": r"\b[A-Z]{4,}!",
    "masked letters": r"\b[A-Za-z][*#@$]{2,}[A-Za-z]?\b",
    "repeated marks": r"[!?]{3,}",
    "spaced-out word": r"\b(?:[A-Za-z][.\-]){3,}[A-Za-z]\b",
    "stretched letters": r"([A-Za-z])\1{3,}",
}


def _units(piece: str) -> tuple[str, ...]:
    """Words in a piece of text without white space, and their beginnings (marked by a hyphen)."""
    words = _LETTERS.findall(piece)
    return tuple({u for w in words for u in (w, *(w[:n] + "-" for n in BEGINNINGS if len(w) > n))})


def text_units(text: str) -> set[str]:
    """Every word and word beginning of a text, in lower case."""
    return set().union(*map(_units, set(text.lower().split())))


def mine_lexicon(
    texts: list[str], toxic: np.ndarray, size: int, least: int = 3, precision: float = 0.7
) -> list[str]:
    """The units that speak most clearly for a toxic text, the clearest first.

    A unit must occur in ``least`` toxic texts, and these must be ``precision`` of all its texts. Only
    counts are held, and for clean texts only those of units that toxic texts have.
    """
    inside, outside = Counter(), Counter()
    for text, label in zip(texts, toxic):
        if label:
            inside.update(text_units(text))
    inside = Counter({u: n for u, n in inside.items() if n >= least})
    for text, label in zip(texts, toxic):
        if not label:
            outside.update(text_units(text) & inside.keys())
    bad, clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))

    def weight(unit: str) -> float:
        p, q = inside[unit] / bad, (outside[unit] + 0.5) / clean
        return p * np.log(p / q)

    telling = [u for u, n in inside.items() if n >= precision * (n + outside[u] + 1)]
    return sorted(telling, key=lambda u: (-weight(u), u))[:size]


def label_posteriors(
    votes: np.ndarray, start: np.ndarray, missed: float = 0.02, rounds: int = 15
) -> np.ndarray:
    """Posterior chance of a toxic text from a matrix of votes (texts by voters, 1 where one fires).

    A silent voter abstains.
    Expectation maximisation over the voters' firing rates on toxic and clean texts. After each
    round the correlations of what the rates leave unexplained are measured, and a voter's evidence
    is divided by the number of voters that it in effect repeats. The last voter speaks for clean
    texts; ``missed`` is the share of toxic texts on which it is wrong, given since a model without
    labels cannot tell toxic texts without any telling word from clean ones.
    """
    chance = start.astype(float)
    for _ in range(rounds):
        toxic, clean = chance.sum(), (1 - chance).sum()
        fired_toxic, fired_clean = chance @ votes, (1 - chance) @ votes
        rest = votes - np.outer(chance, fired_toxic / (toxic + 1e-9))
        rest -= np.outer(1 - chance, fired_clean / (clean + 1e-9))
        spread = np.sqrt((rest**2).sum(0)) + 1e-3
        repeats = np.maximum(1, (((rest.T @ rest) / np.outer(spread, spread)) ** 2).sum(1))
        evidence = np.log((fired_toxic + 0.1) / (toxic + 1) / ((fired_clean + 0.1) / (clean + 1)))
        evidence[-1] = np.log(missed * (clean + 1) / (fired_clean[-1] + 0.1)) * repeats[-1]
        prior = (toxic + 0.1) / (clean + 0.1)
        odds = np.log(prior) + votes @ (evidence / repeats)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


@dataclass
class ToxicityModel:
    """Linear weights of words and word beginnings; each counts once a text."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str, known: dict[str, tuple[str, ...]]) -> float:
        """Probability that a text is toxic. ``known`` remembers which units of a piece have weight."""
        pieces = set(text.lower().split())
        for piece in pieces.difference(known):
            known[piece] = tuple(u for u in _units(piece) if u in self.weights)
        units = set().union(*filter(None, map(known.__getitem__, pieces)))
        total = self.bias + sum(self.weights[u] for u in sorted(units))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _fit_linear(rows, columns, width, target, steps=300, penalty=1e-4, rate=0.05):
    """Logistic regression on soft labels by gradient descent with momentum (Adam)."""
    weights = np.zeros(width + 1)
    weights[-1] = -2.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        total = np.bincount(rows, weights[columns], len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - target
        slope = np.append(np.bincount(columns, error[rows], width), error.sum()) / len(target)
        slope[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity(
    texts: list[str], toxic: np.ndarray, voters: int = 500, features: int = 2_000
) -> ToxicityModel:
    """Fit on labelled texts. The labels only pick the lexicon; training uses the posteriors."""
    toxic = np.asarray(toxic, bool)
    if not toxic.any():
        return ToxicityModel({}, -5.0)
    names = mine_lexicon(texts, toxic, features)
    units = [text_units(t) & set(names) for t in texts]
    patterns = [re.compile(p) for p in PATTERNS.values()]
    found = np.array([[u in there for u in names[:voters]] for there in units], float)
    habits = np.array([[bool(p.search(t)) for p in patterns] for t in texts], float)
    votes = np.column_stack([found, habits, ~found.any(1)])
    posterior = label_posteriors(votes, found.any(1))
    column = {u: i for i, u in enumerate(names)}
    hits = [(row, column[u]) for row, found in enumerate(units) for u in found if u in column]
    rows, columns = np.array(hits, int).reshape(-1, 2).T
    weights, bias = _fit_linear(rows, columns, len(names), posterior)
    return ToxicityModel({u: float(w) for u, w in zip(names, weights) if abs(w) > 1e-3}, bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6_000) -> ToxicityModel:
    """Fit on the texts of at most ``rows`` labelled ids (doc_id, toxic)."""
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    found = sample_texts(docs, labels, rows).toPandas().sort_values(["doc_id", "text"])
    return fit_toxicity(found["text"].tolist(), found["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, cached_words: int = 400_000) -> DataFrame:
    """Score every whole text: doc_id, score from 0 to 1.

    Null and empty texts get the score of a text without any known word. Repeated rows get repeated
    results. ``cached_words`` bounds the memory for words already looked up.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[str, tuple[str, ...]] = {}

    def convert(texts: list) -> list:
        if len(known) > cached_words:
            known.clear()
        return [[shared.value.score(text or "", known) for text in texts]]

    return map_texts(docs, convert, "score double")
