"""Approximate queries against exact counts: the stated error bounds must hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from line_helpers import data_dir
from linewright.operators import sketches
from linewright.plans import line_jobs


def test_distinct_estimates_within_two_percent(spark):
    folder = data_dir("sf0.01")
    exact_words = line_jobs.word_count(spark, folder).count()
    est = line_jobs.approx_distinct_words(spark, folder).first().est_distinct
    assert abs(est - exact_words) <= 0.02 * exact_words
    prices = line_jobs.tagged_records(spark, folder).where(~F.col("is_name"))
    exact_ids = prices.select("id").distinct().count()
    est = line_jobs.approx_distinct_price_ids(spark, folder).first().est_distinct
    assert abs(est - exact_ids) <= 0.02 * exact_ids


@pytest.mark.parametrize("n", [0, 1, 7, 1000, 40000, 250000])
def test_distinct_estimate_against_exact_counts(spark, n):
    # Every value appears three times, plus null rows that must not count.
    values = spark.range(3 * n).select(F.concat(F.lit("w"), (F.col("id") % max(n, 1)).cast("string")).alias("v"))
    nulls = spark.range(5).select(F.lit(None).cast("string").alias("v"))
    est = sketches.approx_distinct(values.unionByName(nulls), "v").first().est_distinct
    assert abs(est - n) <= 0.02 * n


def test_distinct_estimate_of_an_empty_input_is_zero(spark):
    empty = spark.range(0).select(F.col("id").cast("string").alias("v"))
    assert sketches.approx_distinct(empty, "v").first().est_distinct == 0.0


def test_count_min_never_undercounts(spark):
    folder = data_dir("sf0.01")
    pairs = line_jobs.parse_pairs(spark, folder)
    n = pairs.count()
    exact = {r.key: r.cnt for r in pairs.groupBy("key").agg(F.count("*").alias("cnt")).collect()}
    est = {r.key: r.est_cnt for r in line_jobs.approx_pair_key_counts(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(est[k] >= exact[k] for k in exact)
    close = sum(est[k] <= exact[k] + 0.001 * n for k in exact)
    assert close >= 0.99 * len(exact)


def test_heavy_hitters_bounds(spark):
    folder = data_dir("sf0.01")
    counts = {r.word: r.cnt for r in line_jobs.word_count(spark, folder).collect()}
    n = sum(counts.values())
    e = 0.001 * n
    got = {r.word: r.est_cnt for r in line_jobs.approx_top_words(spark, folder).collect()}
    assert len(got) == min(100, len(counts))
    assert all(abs(got[w] - counts[w]) <= e for w in got)
    ck = sorted(counts.values(), reverse=True)[99]
    assert all(w in got for w, c in counts.items() if c > ck + 2 * e)
    assert not any(w in got for w, c in counts.items() if c < ck - 2 * e)


def test_equally_frequent_words_fill_the_list(spark):
    df = spark.range(40_000).select(F.concat(F.lit("w"), "id").alias("word"))
    top = sketches.heavy_hitters(df, "word", 100).collect()
    assert len({r.word for r in top}) == 100 and all(abs(r.est_cnt - 1) <= 40 for r in top)
