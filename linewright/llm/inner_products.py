"""Exact top-k inner products by exhaustive term-at-a-time accumulation.

A vector's components become integer weights and each dimension a term.  A block of
rows keeps one postings list per term: the rows where the weight is not zero, and the
weights.  A query goes through its own terms one after another and adds its weight
times the posted ones into a dense array with a score for every row of the block.
Partition selection then takes the best rows, and the blocks' winners are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.llm.vectors import best_rows, search_blocks, usable


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the ``k`` rows of highest inner product.

    Weights are ``floor(scale * x)`` in double precision and scores exact 64-bit
    integers.  Vectors that are null or hold null or non-finite components take no
    part; all-zero ones do, with score 0.  See ``search_blocks`` for repeated ids and ties.
    """

    def search(ids, rows, query_ids, queries):
        postings = []
        for weights in np.floor(rows * scale).astype(np.int64).T:
            posted = np.flatnonzero(weights)
            # A term of most rows posts all of them: adding zeros is cheaper than picking rows.
            every = 2 * len(posted) > len(weights)
            postings.append((slice(None), weights.copy()) if every else (posted, weights[posted]))
        at, found, scored = [], [], []
        for q, query in enumerate(np.floor(queries * scale).astype(np.int64)):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(query):
                posted, weights = postings[term]
                scores[posted] += query[term] * weights
            others = np.flatnonzero(ids != query_ids[q])
            best = others[best_rows(-scores[others], k)]
            at.append(np.full(len(best), q))
            found.append(best)
            scored.append(scores[best])
        return np.concatenate(at), np.concatenate(found), np.concatenate(scored)

    return search_blocks(
        vectors.filter(usable(F.col("embedding"))), is_query, search, k, nearest_first=False, score_type="long"
    )
