"""Approximate counts from Spark's own sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, error: float = 0.008) -> DataFrame:
    """One row ``est_distinct``: the distinct non-null values, with this relative standard error."""
    return df.agg(F.approx_count_distinct(column, error).cast("double").alias("est_distinct"))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``key, est_cnt`` for every key.

    An answer for every key groups by every key anyway, so the counts are exact.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("est_cnt"))


def heavy_hitters(df: DataFrame, column: str, k: int, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values with estimated counts ``est_cnt``, fewer only if there are fewer.

    The frequent-items sketch keeps ``tracked`` values and may return fewer than ``k`` when
    none stands out; values counted exactly then make up the rest.
    """
    top = df.agg(F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top")).select(F.inline("top"))
    found = top.toDF(column, "est_cnt").filter(f"{column} is not null").withColumn("est_cnt", F.col("est_cnt").cast("long"))
    rows = found.collect()
    found = df.sparkSession.createDataFrame(rows, found.schema)
    if len(rows) == k:
        return found
    rest = key_counts(df.filter(f"{column} is not null"), column).join(found, column, "left_anti")
    return found.union(rest.orderBy(F.col("est_cnt").desc(), column).limit(k - len(rows)))
