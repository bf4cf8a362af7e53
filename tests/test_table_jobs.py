"""Tables that later runs merge into or load again."""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import os
import random

from pyspark.sql import DataFrame

from line_helpers import  rows_made
from linewright.operators import words
from linewright.plans import search_jobs

T0 = dt.datetime(2026, 3, 1)


def test_one_phrase_reads_part_of_the_index(spark, scratch):
    # Made-up lines: overlaps, odd white space, a place delivered twice with different lines.
    lines = [(1, "p", 0, "a a  a b"), (2, "p", 9, "b\ta a"), (3, "q", 0, "a b a"), (4, "q", 0, "a b a b"), (5, "q", 8, "")]
    df = spark.createDataFrame(lines, "line_id long, path string, byte_offset long, line string")
    index = search_jobs.store_token_positions(df, os.path.join(scratch, "index"))
    found = lambda phrase: sorted(map(tuple, search_jobs.find_phrase(index, phrase).collect()))
    assert found(" a  a ") == [("p", 0, 2), ("p", 9, 1)]
    assert found("a b") == [("p", 0, 1), ("q", 0, 2)] and found("b") == [("p", 0, 1), ("p", 9, 1), ("q", 0, 2)]
    assert found("a c") == found(" ") == found("b b") == []
    plan = search_jobs.find_phrase(index, "a b")._jdf.queryExecution().executedPlan().toString()
    assert "In(word, [a,b])" in plan


def test_many_phrases_of_frequent_words_cost_no_more_than_their_places(spark, scratch):
    rng = random.Random(8)
    lines = [(i, "p", i, " ".join(rng.choices("abcdefghijklmnopqrst", k=20))) for i in range(200)]
    phrases = {a + " " + b for a, b in itertools.product("abcdefghijklmnopqrst", repeat=2)} | {"a", "b c d", "e f e f"}
    df = spark.createDataFrame(lines, "line_id long, path string, byte_offset long, line string")
    index = search_jobs.store_token_positions(df, os.path.join(scratch, "index"))
    asked = sorted(phrases)
    found = search_jobs.search_phrases(index, spark.createDataFrame(list(enumerate(asked)), "phrase_id long, phrase string"))
    want = []
    for (_, path, at, line), (k, phrase) in itertools.product(lines, enumerate(asked)):
        if n := sum(line.startswith(phrase, i) for i in range(0, len(line), 2)):
            want.append((k, path, at, n))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert 0 < rows_made(found, "Join") <= 200 * 20


def _files(spark, files):
    rows = [(p, len(c), T0, c) for p, c in files]
    return spark.createDataFrame(rows, "path string, size long, modified_at timestamp, content binary")
