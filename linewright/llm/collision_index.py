"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on ``projections`` random lines, and each line keeps its
values as one sorted array.  A query opens a window around its own value on every
line.  A row that lies in enough windows at once is a candidate and is verified by its
true distance.  Virtual rehashing widens all windows by a common factor, reusing the
same arrays, until the query's ``k`` nearest verified rows lie within the radius that
the windows stand for.  A row within that radius has been in enough windows with
probability ``1 - miss`` at least, so it is rarely overlooked.

There is no limit on candidates: at the widest windows every row is verified.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.llm.vectors import best_rows, search_blocks, usable


def collision_threshold(projections: int, half_width: float, miss: float) -> int:
    """The most windows that a row at the radius is in with probability ``1 - miss``.

    Windows reach ``half_width`` radii to either side; the difference of two projected
    rows at distance r is normal with standard deviation r.
    """
    p = 2 * NormalDist().cdf(half_width) - 1
    below, count = 0.0, 0
    while count < projections:
        below += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if below > miss:
            break
        count += 1
    return count


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    projections: int = 48,
    half_width: float = 1.0,
    widen: float = 1.25,
    miss: float = 0.03,
    seed: int = 11,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the ``k`` nearest rows found.

    ``score`` is the Euclidean distance of the original vectors in double precision.
    Vectors that are null, all zero, or hold null or non-finite components take no
    part.  See ``search_blocks`` for repeated ids and ties.
    """
    threshold = collision_threshold(projections, half_width, miss)

    def search(ids, rows, query_ids, queries):
        lines = np.random.default_rng(seed).standard_normal((rows.shape[1], projections))
        index = _SortedLines(rows @ lines)
        start = index.first_radius(k) / half_width
        radius, at, found, scored = start, [], [], []
        for q, (query, centre) in enumerate(zip(queries, queries @ lines)):
            distances = np.full(len(ids), np.inf)
            verified = ids == query_ids[q]
            seen = np.zeros(len(ids), np.int64)
            opened = None
            while True:
                opened, counted, whole = index.widen(centre, radius * half_width, opened)
                seen += counted
                fresh = np.flatnonzero((seen >= threshold) & ~verified)
                distances[fresh] = np.sqrt(((rows[fresh] - query) ** 2).sum(axis=1))
                verified[fresh] = True
                if whole or np.count_nonzero(distances <= radius) >= k:
                    break
                radius *= widen
            candidates = np.flatnonzero(np.isfinite(distances))
            best = candidates[best_rows(distances[candidates], k)]
            at.append(np.full(len(best), q))
            found.append(best)
            scored.append(distances[best])
            # The next query starts near the radius that this one needed.
            radius = max(start, distances[best].max(initial=0.0) / widen)
        return np.concatenate(at), np.concatenate(found), np.concatenate(scored)

    nonzero = F.exists("embedding", lambda x: x != 0)
    return search_blocks(
        vectors.filter(usable(F.col("embedding")) & nonzero), is_query, search, k, nearest_first=True, score_type="double"
    )


class _SortedLines:
    """The sorted projections of one block's rows, all lines in one array, far apart."""

    def __init__(self, values: np.ndarray) -> None:
        self.rows, lines = values.shape
        self.low, self.high = values.min(axis=0), values.max(axis=0)
        self.order = np.argsort(values, axis=0).T.ravel()
        self.first = np.arange(lines) * self.rows
        # Values are kept as shares of their line's range, moved by 4 from line to line.
        self.range = np.maximum(self.high - self.low, 1e-300)
        self.values = (np.sort(self._shares(values), axis=0) + 4.0 * np.arange(lines)).T.ravel()

    def _shares(self, values: np.ndarray) -> np.ndarray:
        return np.clip((values - self.low) / self.range, -1.0, 2.0)

    def first_radius(self, k: int) -> float:
        """Half the width of a typical line that holds about ``k`` rows."""
        return max(float(np.median(self.range)) * k / (2 * self.rows), 1e-300)

    def widen(self, centre: np.ndarray, reach: float, opened):
        """Open windows of ``reach`` around ``centre``: their ends, rows newly inside, and if all are."""
        moved = 4.0 * np.arange(len(centre))
        # A hair wider than asked, so that rounding never leaves out an equal value.
        left = np.searchsorted(self.values, self._shares(centre - reach) + moved - 1e-9)
        right = np.searchsorted(self.values, self._shares(centre + reach) + moved + 1e-9, side="right")
        if opened is None:
            wings = [self.order[a:b] for a, b in zip(left, right)]
        else:
            wings = [self.order[a:b] for a, b in zip(left, opened[0])] + [self.order[a:b] for a, b in zip(opened[1], right)]
        whole = bool((left <= self.first).all() and (right >= self.first + self.rows).all())
        return (left, right), np.bincount(np.concatenate(wings), minlength=self.rows), whole
