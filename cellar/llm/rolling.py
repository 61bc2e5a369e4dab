"""Hashes of words and of every run of consecutive words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit codes over all their bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive hashes, from one running sum."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64)
    room = 1 << n.bit_length()
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(BASE, room)[:n], dtype=np.uint64))
    return mix((sums[size:] - sums[:-size]) * _powers(INVERSE, room)[: n - size + 1])
