"""Searching vectors block by block: every query meets every block of rows once.

Rows are dealt into blocks and queries into groups of bounded size; each pair of a
block and a group is one task's work, so memory stays bounded at any scale.  A task
returns each query's best rows of its block, and a ranked merge keeps the best overall.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.session import ship_package
from linewright.llm.storage import stored

BLOCK_ROWS = 8192
GROUP_QUERIES = 2048

#: Takes row ids, row vectors, query ids and query vectors (float64, one row each, ids
#: ascending); returns query positions, row positions and scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def search_blocks(
    vectors: DataFrame, is_query: Column, search: Search, k: int, nearest_first: bool, score_type: str
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``k`` rows for each query of ``vec_id, embedding``.

    Queries are the rows for which ``is_query`` holds; a row never matches its own id.
    Ties go to the smaller id.  Only vectors of equal length are compared.  Rows that
    repeat an id count once, with the smallest of their vectors; rows without id take
    no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(
        vectors.filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")),
        "vectors",
    ).withColumn("length", F.size("embedding"))
    counts = rows.select(F.count("*"), F.count_if(is_query)).first()
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-counts[0] // BLOCK_ROWS))
    groups = max(1, -(-counts[1] // GROUP_QUERIES))

    def cell(own: str, n_own: int, other: str, n_other: int) -> list[Column]:
        return [
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
        ]

    keys = ["length", "block", "group"]
    in_blocks = rows.select("vec_id", "embedding", "length", *cell("block", blocks, "group", groups))
    in_groups = rows.filter(is_query).select("vec_id", "embedding", "length", *cell("group", groups, "block", blocks))

    def run(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if block.empty or group.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block, group = block.sort_values("vec_id"), group.sort_values("vec_id")
        ids, queries = block["vec_id"].to_numpy(), group["vec_id"].to_numpy()
        q, row, score = search(ids, np.stack(block["embedding"]), queries, np.stack(group["embedding"]))
        return pd.DataFrame({"query_id": queries[q], "vec_id": ids[row], "score": score})

    found = in_blocks.groupBy(*keys).cogroup(in_groups.groupBy(*keys)).applyInPandas(
        run, f"query_id long, vec_id long, score {score_type}"
    )
    best = F.col("score").asc() if nearest_first else F.col("score").desc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores; among equal ones the first positions."""
    if len(scores) > k:
        last = np.partition(scores, k - 1)[k - 1]
        within = np.flatnonzero(scores < last)
        scores_at = np.flatnonzero(scores == last)[: k - len(within)]
        return np.concatenate([within, scores_at])
    return np.arange(len(scores))
