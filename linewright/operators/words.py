"""Tokens and their counts.

Tokenising is a generator over a built-in split, counting is a hash aggregate
that Spark plans as a partial (map-side) count, a hash exchange on the word and
a final count, so frequent words are combined before they are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewright.functions.text import TOKEN_DELIMITERS, tokens_of

TOKENS_PER_TASK = 500_000


def tokenize(lines: DataFrame, col: str = "line", out: str = "word") -> DataFrame:
    """One row per token: maximal runs of characters other than space, tab, LF, CR, FF.

    Case, punctuation and all other characters are kept; nothing is normalised.
    """
    tokens = lines.select(F.explode(F.split(F.col(col), TOKEN_DELIMITERS, -1)).alias(out))
    return tokens.where(F.col(out) != "")


def tasks_for_tokens(lines: DataFrame, col: str = "line") -> int:
    """Tasks to sort or group the tokens of the lines in, so that a task's memory does not grow with the text."""
    tokens = lines.agg(F.sum(F.size(tokens_of(col)).cast("long"))).first()[0] or 0
    return max(1, math.ceil(tokens / TOKENS_PER_TASK))


def word_count(tokens: DataFrame, col: str = "word") -> DataFrame:
    """``word, cnt`` per distinct token (exact string), ``cnt`` a 64-bit count."""
    return tokens.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def word_count_desc(counts: DataFrame) -> DataFrame:
    """Counts ordered most frequent first, ties by word ascending (UTF-8 bytes)."""
    return counts.orderBy(F.col("cnt").desc(), F.col("word").asc())


def top_k_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words with ``pos`` 1..k; ties at the cut go by word.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so no full sort happens.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    rank = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return top.select(F.row_number().over(rank).cast("long").alias("pos"), "word", "cnt")


def key_frequency(df: DataFrame, key: str) -> DataFrame:
    """``key, cnt`` rows: how many rows carry each distinct key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))


def with_share(counts: DataFrame, col: str = "cnt") -> DataFrame:
    """Add ``share = col / total of col``; the total is a scalar subquery, not a join.

    The subquery evaluates ``counts`` a second time, so callers pass stored
    (checkpointed) counts rather than an aggregate still to be computed.
    """
    total = counts.select(F.sum(col)).scalar()
    return counts.withColumn("share", F.col(col) / total)
