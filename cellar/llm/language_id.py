"""Language identification by averaged subword embeddings and a linear softmax.

Subwords are runs of two to four bytes inside a word, its edges included, hashed into a fixed
number of rows. A text is the average of its subwords' embeddings. Both layers are trained by
stochastic gradient descent. Since they are linear, scoring folds them into one table that holds
each subword's share in every language's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from cellar.llm.batches import map_texts
from cellar.llm.samples import sample_texts

UNKNOWN = "und"
LENGTHS = (2, 3, 4)

_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_SPACED = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def subwords(text: str, buckets: int) -> np.ndarray:
    """Row numbers of all subwords of a text, repeats included."""
    raw = f" {text.lower()} ".encode("utf-8", "replace").translate(_SPACED)
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    found = []
    for length in LENGTHS:
        n = len(data) - length + 1
        if n <= 0:
            continue
        code, inside = data[:n], np.ones(n, bool)
        for i in range(1, length):
            code = code << np.uint32(8) | data[i : i + n]
            if i < length - 1:
                inside &= data[i : i + n] != 32
        mixed = (code ^ np.uint32(length)) * np.uint32(0x9E3779B1)
        found.append(((mixed ^ (mixed >> np.uint32(15))) % np.uint32(buckets))[inside])
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` holds a row of language scores for each subword; ``sharpness`` calibrates them."""

    languages: list[str]
    table: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def scores(self, text: str) -> np.ndarray:
        rows = subwords(text, len(self.table))
        return self.table[rows].mean(0) if len(rows) else np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its calibrated probability; ``und`` for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        chances = _softmax(self.scores(text) * self.sharpness)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_language(
    texts: list[str],
    languages: list[str],
    buckets: int = 1 << 16,
    width: int = 16,
    epochs: int = 5,
    rate: float = 4.0,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train on nine tenths of the texts; calibrate on the rest.

    The calibration picks the sharpness of the softmax with the least log loss, then the lowest
    probability from which ``precision`` of the predictions are right, below which a caller may
    reject a prediction.
    """
    pairs = [(t, lang) for t, lang in zip(texts, languages) if has_letter(t)]
    if not pairs:
        raise ValueError("no labelled text with a letter to learn from")
    names = sorted({lang for _, lang in pairs})
    random = np.random.default_rng(seed)
    embeddings = random.uniform(-1 / width, 1 / width, (buckets, width))
    output = random.normal(0, 1 / width, (width, len(names)))
    bags = []
    for text, language in pairs:
        rows, counts = np.unique(subwords(text, buckets), return_counts=True)
        bags.append((rows, (counts / counts.sum())[:, None], names.index(language)))
    held = bags[::10] if len(bags) >= 50 else bags
    train = [b for i, b in enumerate(bags) if i % 10 or len(bags) < 50]
    steps, done = epochs * len(train), 0
    for _ in range(epochs):
        for i in random.permutation(len(train)):
            rows, share, right = train[i]
            hidden = (embeddings[rows] * share).sum(0)
            error = _softmax(hidden @ output)
            error[right] -= 1
            step = rate * (1 - done / steps)
            back = output @ error
            output -= step * 0.1 * np.outer(hidden, error)
            embeddings[rows] -= step * np.sqrt(share) * back
            done += 1
    table = embeddings @ output
    scores = np.array([(table[rows] * share).sum(0) for rows, share, _ in held])
    right = np.array([b[2] for b in held])
    loss = {s: -np.log(_softmax(scores * s)[np.arange(len(right)), right] + 1e-9).mean() for s in 2.0 ** np.arange(-3, 4)}
    sharpness = min(loss, key=loss.get)
    chances = _softmax(scores * sharpness)
    order = np.argsort(-chances.max(1))
    good = np.cumsum((chances.argmax(1) == right)[order]) / np.arange(1, len(right) + 1)
    reached = np.flatnonzero(good >= precision)
    threshold = float(chances.max(1)[order][reached[-1]]) if len(reached) else 1.0
    return LanguageModel(names, table.astype(np.float32), float(sharpness), threshold)


def learn_language(docs: DataFrame, rows: int = 6_000) -> LanguageModel:
    """Fit on at most ``rows`` of the documents whose ``lang`` is known.

    Without any documents the model knows no language and calls every text ``und``.
    """
    if docs.isEmpty():
        return LanguageModel([], np.zeros((1, 0), np.float32))
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = sample_texts(docs, known.select("doc_id", "lang"), rows).toPandas()
    found = found.sort_values(["doc_id", "text"])
    return fit_language(found["text"].tolist(), found["lang"].tolist())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score, rejected.

    ``lang_pred`` is ``und`` with score 0 for null, empty and letterless texts. ``rejected`` marks
    predictions less certain than the model's calibrated bound. Repeated rows get repeated results, and an empty table an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(texts: list) -> list:
        found = [shared.value.predict(text) for text in texts]
        bound = shared.value.reject_below
        return [[f[0] for f in found], [f[1] for f in found], [f[1] < bound for f in found]]

    return map_texts(docs, convert, "lang_pred string, score double, rejected boolean")
