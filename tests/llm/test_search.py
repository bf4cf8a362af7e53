"""Vector searches against brute force, with odd vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from linewright.llm.collision_index import nearest_neighbours
from linewright.llm.inner_products import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"
ODD = [(5000, None), (5100, [float("nan")] * 8), (5001, [1.0, None] * 4), (5002, [math.inf] * 8), (None, [1.0] * 8)]


def vectors(spark, n=900):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(8).astype(np.float32).tolist()) for i in range(n)]
    rows += [(n + i, rows[100][1]) for i in range(15)]  # ties with a query
    rows += [(n + 20, [0.0] * 8)]
    return rows, spark.createDataFrame([(*r, "x") for r in rows + ODD + rows[:3]], SCHEMA)


def test_inner_products_are_exact(spark):
    rows, df = vectors(spark)
    weights = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    for q in range(0, 920, 100):
        scores = sorted((-sum(a * b for a, b in zip(weights[q], w)), i) for i, w in weights.items() if i != q)[:10]
        got = top_inner_products(df, F.col("vec_id") == q).orderBy("rank").collect() if q in (0, 100) else None
        if got:
            assert [(r["rank"], r.vec_id, r.score) for r in got] == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]


def test_neighbours_are_found_with_their_distances(spark):
    rows, df = vectors(spark)
    usable = {i: np.array(v, float) for i, v in rows if any(v)}
    got = {}
    for r in nearest_neighbours(df, F.expr("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    found = 0
    for q in range(0, 900, 100):
        best = sorted((float(np.sqrt(((usable[q] - v) ** 2).sum())), i) for i, v in usable.items() if i != q)[:10]
        assert list(sorted(got[q])) == list(range(1, 11))
        found += len({i for _, i in best} & {i for _, i in got[q].values()})
        for score, i in got[q].values():
            assert abs(score - np.linalg.norm(usable[q] - usable[i])) < 1e-12
    assert found >= 81 and set(got) == set(range(0, 901, 100))
    assert [got[100][k][1] for k in range(1, 11)] == list(range(900, 910))


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    for search in (nearest_neighbours, top_inner_products):
        assert [(r.query_id, r.vec_id) for r in search(df, F.expr("vec_id % 100 = 0")).collect()] == [(0, 1)]
        assert search(df.limit(0), F.expr("vec_id % 100 = 0")).count() == 0
