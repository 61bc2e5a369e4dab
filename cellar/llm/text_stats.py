"""Statistics of a text that tell prose from junk, counted over the whole text."""

from __future__ import annotations

import numpy as np

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATES = [
    "log_words",
    "symbol_rate",
    "dup_line_rate",
    "repeat_rate",
    "same_word_rate",
    "distinct_rate",
    "capital_rate",
    "exclaim_rate",
    "digit_rate",
    "punctuation_rate",
    "word_length",
    "words_a_line",
]
WINDOW = 5

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 1], np.uint64)


def windows(hashes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(29))) * _MIX[i % 4] + hashes[i : i + n]
    return total


def repeated_words(hashes: np.ndarray, size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    found = windows(hashes, size)
    order = np.sort(found)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(found, twice))
    return int(np.minimum(np.diff(starts, append=starts[-1] + size), size).sum())


def measure(text: bytes | None) -> list[float]:
    """COUNTS, then RATES, of a text in UTF-8. Null counts as empty; every figure is then 0."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * (len(COUNTS) + len(RATES))

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    chars = len(b"".join(words).decode("utf-8", "replace"))
    symbols, repeats = count(b"#*$%&|<>"), repeated_words(hashes)
    dup_lines = len(lines) - len(set(lines))
    return [
        n,
        chars,
        symbols,
        dup_lines,
        repeats,
        np.log(n),
        symbols / n,
        dup_lines / len(lines),
        repeats / n,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n,
        len(set(words)) / n**0.8,
        count(_CAPITALS) / chars,
        count(b"!") / n,
        count(b"0123456789") / chars,
        count(b".,;:?'\"()-") / n,
        chars / n,
        n / len(lines),
    ]
