"""Sharding by rendezvous hashing: each record goes to the shard that scores highest for its key.

A shard's score for a key depends on nothing but the key, the shard's number and its
weight.  Adding a shard therefore moves only the records for which the new shard
wins, about one in ``shards + 1``, and no record changes between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.llm.storage import stored


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key`` among shards of these weights.

    Each shard draws an exponential waiting time with its weight as the rate, from a
    hash of key and shard number; the shortest wins, so a shard's share of the keys
    is its share of the weights.  Null is a key like any other.
    """
    text = F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit("null"))

    def wait(shard: int, weight: float) -> Column:
        unit = (F.pmod(F.xxhash64(text, F.lit(shard)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.ln(unit) / float(weight)).alias("wait"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[wait(i, w) for i, w in enumerate(weights)])).getField("shard")


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * 16, next_weight: float = 1.0) -> DataFrame:
    """The shard and slot of each document of ``doc_id, text``.

    Returns one row per input row: ``doc_id, size, text_crc32, law, shard, slot,
    grown_shard``.  ``size`` is the text's UTF-8 bytes plus one; ``slot`` numbers a
    shard's rows from 0 without gaps; ``grown_shard`` is the shard once another of
    weight ``next_weight`` is added.  ``law`` is ``key``: only the id and the weights decide.

    A null text has size 1 and a null checksum.  Rows without id share one shard,
    repeated ids too.  Equal rows take neighbouring slots.  Other columns are ignored.
    """
    key = F.col("doc_id")
    text = F.col("text").cast("binary")
    assigned = stored(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            rendezvous(key, weights).alias("shard"),
            rendezvous(key, [*weights, next_weight]).alias("grown_shard"),
        ),
        "shards",
    )
    # Slots are numbered within small groups of a shard and moved by the groups before.
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = assigned.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(groups)).cast("int")
    )
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = grouped.groupBy("shard", "group").count().select(
        "shard", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("shard", "group").orderBy("doc_id", "text_crc32", "size")
    # One row per shard and group, so the broadcast side has a fixed size.
    return (
        grouped.withColumn("row", F.row_number().over(within))
        .join(F.broadcast(first), ["shard", "group"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("first") + F.col("row") - 1).alias("slot"), "grown_shard",
        )
    )
