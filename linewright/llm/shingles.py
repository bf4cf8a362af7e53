"""Hashing the words and word shingles of many texts at once.

Words are runs of anything but space, tab, LF, VT, FF and CR, with A-Z in lower case.
They are hashed from the texts' UTF-8 bytes with array operations, so a text costs a
few nanoseconds per byte and no Python object per word.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_607)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (an invertible finaliser)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order; equal words have equal hashes."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    # The sum of each byte's value times a power of the base for its place in the word.
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    place = np.arange(len(raw)) - np.repeat(np.concatenate([[0], starts]), np.diff(starts, prepend=0, append=len(raw)))
    terms = _BYTE_VALUE[_LOWER[raw]] * powers[np.minimum(place, len(powers) - 1)]
    terms[~inside[1:-1]] = 0
    return mix(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of the ``width``-word shingles of ``text``.

    A text of fewer words has one shingle, all of them; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    used = min(width, len(words))
    total = np.full(len(words) - used + 1, used, np.uint64)
    for i in range(used):
        total = mix(total * _BASE + words[i : len(words) - used + 1 + i])
    return np.unique(total)


class MinHash:
    """Minima of ``bands * rows`` universal hash functions over a set, and their bands."""

    def __init__(self, bands: int, rows: int, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self._a = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
        self._b = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32)
        self._keys = random.integers(0, 2**63, rows, dtype=np.uint64) | np.uint64(1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of each function over a set that isn't empty."""
        low = np.full(len(self._a), 2**32 - 1, np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(values), 2048):
            np.minimum(low, (self._a * values[start : start + 2048] + self._b).min(axis=1), out=low)
        return low

    def band_hashes(self, minima: np.ndarray) -> np.ndarray:
        """One 64-bit hash per band of ``rows`` minima; it covers the band's number."""
        grouped = mix(minima.reshape(self.bands, self.rows).astype(np.uint64) + np.uint64(1)) * self._keys
        return mix(grouped.sum(axis=1, dtype=np.uint64) + mix(np.arange(1, self.bands + 1, dtype=np.uint64)))
