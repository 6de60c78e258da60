"""Word shingles as 64-bit hashes, and min-max signatures of their sets."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(7)


def _odd(*shape: int) -> np.ndarray:
    return _rng.integers(0, 1 << 63, shape, np.uint64) * np.uint64(2) + np.uint64(1)


_BYTES = _odd(256)
_BYTES[[32, *range(9, 14)]] = 0  # white space separates words and is no part of them
_ORDER = _odd(64)
_BASE = _odd(1)[0]
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(size: int) -> np.ndarray:
    """The first powers of the base, kept for the next call."""
    global _powers
    while len(_powers) < size:
        _powers = np.concatenate([_powers, _powers * _powers[-1] * _BASE])
    return _powers[:size]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word; words are runs without ASCII white space, A-Z in lower case."""
    values = _BYTES[np.frombuffer((text or "").encode().lower(), np.uint8)]
    inside = np.zeros(len(values) + 1, bool)
    np.not_equal(values, 0, out=inside[1:])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(values)))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[starts[0]:] * powers(int(lengths.max()))[place], starts - starts[0]))


def shingle_sequence(text: str | None, words: int) -> np.ndarray:
    """The shingles of ``words`` words in their order; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    many = len(hashes) - size + 1
    total = np.full(many, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + many] * _ORDER[k]
    return mix(total)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text in ascending order."""
    return np.unique(shingle_sequence(text, words))


class MinMaxHash:
    """The smallest and the largest hash of a set under each of ``size`` permutations.

    Both agree between two sets with the probability of their Jaccard similarity, so ``size``
    permutations give a signature of twice as many values.
    """

    def __init__(self, size: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = (rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1))[:, None]

    def signature(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        most = np.zeros(len(self.factors), np.uint64)
        for k in range(0, len(hashes), 8192):
            turned = hashes[k:k + 8192] * self.factors
            np.minimum(least, turned.min(axis=1), out=least)
            np.maximum(most, turned.max(axis=1), out=most)
        return least, most


def band_keys(least: np.ndarray, most: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` values; a band holds values of different permutations."""
    return mix((np.concatenate([least, most]).reshape(-1, rows) * _ORDER[:rows]).sum(axis=1, dtype=np.uint64))
