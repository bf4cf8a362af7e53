"""Mixing sources to target weights with a hypergeometric splitting tree.

Each source gets a share of all words by weight, at most ``most`` times its own
words; what a capped source leaves over goes to the others by weight.  A source is
cut into blocks of about ``block_rows`` documents.  The mix takes every block as
often as the target holds the whole source, and once more for as many blocks, in a
permuted order, as fill the rest.  In the last, partly taken block single documents
fill the rest, largest first.

The taken blocks are dealt to the output shards by a binary tree of quotas.  Its root has
the number of blocks taken from each source.  Every node halves its blocks by a draw
without replacement: how many of each source go left follows the multivariate
hypergeometric law, so each shard gets the mix's proportions.  Then the shards take their
quotas of each source's blocks in a permuted order, and no two take the same.  Inside a
shard the documents are ordered by a seeded hash.

Everything is built-in DataFrame functions.  Windows without a partition run only on
the table of sources, and the tree has a row per node with a number per source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"

#: A draw further than this many standard deviations from its mean is never made.
FARTHEST = 12.0


def source_targets(sized: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source, source_rank, source_rows, source_size, target`` per source of ``source, size`` rows.

    Sources in code point order, null last, take the weights in turn.  The targets
    share all words by weight; none exceeds ``most`` times its source's words.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (
        sized.groupBy("source")
        .agg(F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
        .withColumn("source_rank", rank)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_rank") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
    )
    # Sources reach their limit in the order of limit over weight.  The level of the
    # others once the first k are capped is highest at the right k.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_rank")
    capped = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("level", (F.sum("source_size").over(everything) - capped) / open_weight)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_rank", "source_rows", "source_size", "target")
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    most: int = 3,
    shards: int = 16,
    block_rows: int = 1000,
    seed: int = 17,
) -> DataFrame:
    """What the mix takes of each document of ``doc_id, text, source``.

    Returns one row per input row: ``doc_id, size, source_size, target, taken,
    shards``; ``size`` counts the words (runs of anything but space, tab, LF, VT,
    FF and CR), ``taken`` is the size times the copies in the mix, and ``shards``
    has the output shard of each copy.

    A null or empty text has size 0.  Null sources form one source.  Rows that share
    ``doc_id``, source and size are taken or left together.  Other columns are
    ignored.  An empty table gives an empty plan.  The same rows, parameters and seed
    give the same plan, however they are partitioned.  ``shards`` is a power of two.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    targets = stored(source_targets(sized, weights, most), "mix-targets")

    blocks_of_source = F.ceil(F.col("source_rows") / block_rows)
    placed = (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "size", "source_rank", "source_size", "target",
                F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), blocks_of_source).alias("block"))
    )
    # A source is taken whole `whole` times; `room` is what a block then finds left
    # of the quota, after the blocks before it in permuted order.
    quota = F.round("target").cast("long")
    measured = (
        placed.groupBy("source_rank", "block", "source_size", "target")
        .agg(F.sum("size").alias("words"))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0).cast("int"))
    )
    measured = stored(measured.withColumn("order", F.xxhash64(F.lit(seed + 1), "source_rank", "block")), "mix-block-sizes")
    blocks = (
        _with_total_before(measured, "words", "before", ["block"])
        .withColumn("room", quota - F.col("whole") * F.col("source_size") - F.col("before"))
        .withColumn("part", F.col("room") > 0)
        .withColumn("cut", F.col("part") & (F.col("room") < F.col("words")))
        .select("source_rank", "block", "whole", "room", "part", "cut")
    )
    blocks = stored(blocks, "mix-blocks")
    key = ["source_rank", "block"]
    blocks = blocks.join(_picked(placed, blocks), key, "left").join(_dealt(blocks, shards, seed), key, "left")

    again = F.col("part") & (~F.col("cut") | F.array_contains("picked", F.struct("doc_id", "size")))
    return (
        placed.join(blocks, key)
        .withColumn("copies", F.col("whole") + F.coalesce(again, F.lit(False)).cast("int"))
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            F.slice(F.coalesce("shards", F.array().cast("array<int>")), 1, F.col("copies")).alias("shards"),
        )
    )


def _picked(placed: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each partly taken block, the documents that fill its room, largest first."""
    units = (
        placed.join(blocks.filter("cut").select("source_rank", "block", "room"), ["source_rank", "block"])
        .groupBy("source_rank", "block", "room", "doc_id", "size")
        .agg((F.count("*") * F.col("size")).alias("words"))
        .groupBy("source_rank", "block", "room")
        .agg(F.sort_array(F.collect_list(F.struct("words", "doc_id", "size")), asc=False).alias("units"))
    )
    start = F.struct(F.col("room").alias("room"), F.array().cast("array<struct<doc_id:bigint,size:bigint>>").alias("picked"))
    fill = F.aggregate(
        "units", start,
        lambda got, unit: F.when(
            unit.words <= got.room,
            F.struct((got.room - unit.words).alias("room"),
                     F.array_append(got.picked, F.struct(unit.doc_id.alias("doc_id"), unit["size"].alias("size"))).alias("picked")),
        ).otherwise(got),
    )
    return units.select("source_rank", "block", fill.picked.alias("picked"))


def _with_total_before(rows: DataFrame, value: str, name: str, ties: Sequence[str]) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows of the same source before it, by ``order`` and ``ties``.

    ``order`` is a hash.  Its leading bits cut each source into 256 runs that are summed apart,
    so no task has all rows of a source.
    """
    runs = rows.withColumn("run", F.shiftright("order", 56))
    earlier = Window.partitionBy("source_rank").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    first = runs.groupBy("source_rank", "run").agg(F.sum(value).alias("sum")).select(
        "source_rank", "run", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("source_rank", "run").orderBy("order", *ties)
    return (
        runs.withColumn(name, F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value))
        .join(first, ["source_rank", "run"])
        .withColumn(name, F.col(name) + F.col("first"))
        .drop("run", "first")
    )


def hypergeometric(chance: Column, wanted: Column, others: Column, draws: Column) -> Column:
    """How many of ``draws`` items, taken without replacement, are among the ``wanted`` ones.

    ``chance``, from 0 to 1, is the point of the distribution that is returned.  The
    probabilities follow from one another by ratios, so only their sum is needed.
    """
    total = wanted + others
    mean = draws * (wanted / F.greatest(total, F.lit(1)))
    deviation = F.sqrt(mean * others / F.greatest(total, F.lit(1)) * (total - draws) / F.greatest(total - 1, F.lit(1)))
    least = F.greatest(F.lit(0), draws - others, F.floor(mean - FARTHEST * deviation - 1)).cast("long")
    most = F.least(wanted, draws, F.ceil(mean + FARTHEST * deviation + 1)).cast("long")
    counts = F.sequence(least, most)

    def following(weight: Column, n: Column) -> Column:
        """The weight of n + 1, given that of n."""
        return weight * ((wanted - n) * 1.0) * (draws - n) / ((n + 1) * 1.0 * F.greatest(others - draws + n + 1, F.lit(1)))

    summed = F.aggregate(
        counts,
        F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum")),
        lambda so_far, n: F.struct(
            following(so_far.weight, n).alias("weight"), (so_far["sum"] + so_far.weight).alias("sum")
        ),
        lambda so_far: so_far["sum"],
    )
    return F.aggregate(
        counts,
        F.struct(F.lit(1.0).alias("weight"), (chance * summed).alias("left"), least.alias("n")),
        lambda so_far, n: F.struct(
            following(so_far.weight, n).alias("weight"),
            (so_far.left - so_far.weight).alias("left"),
            F.when(so_far.left > 0, n).otherwise(so_far.n).alias("n"),
        ),
        lambda so_far: so_far.n,
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``source_rank, ends``: the quotas of ``source_rank, quota`` recursively split among the shards.

    ``ends`` has, for each shard in turn, the sum of the source's quotas up to that shard's.
    """
    node = quotas.agg(F.sort_array(F.collect_list(F.struct("source_rank", "quota"))).alias("quotas")).withColumn("node", F.lit(0))
    for level in range(int(math.log2(shards))):
        # Sources draw in turn: of the places on the left and the blocks that the ones before left over.
        everything = F.aggregate("quotas", F.lit(0).cast("long"), lambda sum, q: sum + q.quota)
        node = node.withColumn("total", everything)
        start = F.struct(
            F.col("total").alias("blocks"), F.ceil(F.col("total") / 2).cast("long").alias("places"),
            F.array().cast("array<bigint>").alias("left"),
        )

        def draw(so_far: Column, q: Column) -> Column:
            chance = (F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "node", q.source_rank), F.lit(1 << 52)) + 0.5) / float(1 << 52)
            # An array of one element gives the draw a name, so that it is made once.
            drawn = F.transform(
                F.array(hypergeometric(chance, q.quota, so_far.blocks - q.quota, so_far.places)),
                lambda n: F.struct(
                    (so_far.blocks - q.quota).alias("blocks"), (so_far.places - n).alias("places"),
                    F.array_append(so_far.left, n).alias("left"),
                ),
            )
            return F.element_at(drawn, 1)

        node = node.withColumn("left", F.aggregate("quotas", start, draw, lambda so_far: so_far.left))
        halves = [
            F.zip_with("quotas", "left", lambda q, n: F.struct(q.source_rank.alias("source_rank"), n.alias("quota"))),
            F.zip_with("quotas", "left", lambda q, n: F.struct(q.source_rank.alias("source_rank"), (q.quota - n).alias("quota"))),
        ]
        node = node.select("node", F.posexplode(F.array(*halves)).alias("side", "quotas")).select(
            (F.col("node") * 2 + F.col("side")).alias("node"), "quotas"
        )
    up_to = Window.partitionBy("source_rank").orderBy("node")
    return (
        node.select("node", F.inline("quotas"))
        .withColumn("end", F.sum("quota").over(up_to))
        .groupBy("source_rank")
        .agg(F.sort_array(F.collect_list("end")).alias("ends"))
    )


def _dealt(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """The output shards of each block's copies."""
    times = F.col("whole") + F.col("part").cast("int")
    quotas = blocks.groupBy("source_rank").agg(F.sum(times).alias("quota"))
    taken = (
        blocks.filter(times > 0)
        .select("source_rank", "block", F.explode(F.sequence(F.lit(1), times)).alias("copy"))
        .withColumns({"order": F.xxhash64(F.lit(seed), "source_rank", "block", "copy"), "one": F.lit(1)})
    )
    return (
        _with_total_before(taken, "one", "place", ["block", "copy"])
        .join(stored(split_quotas(quotas, shards, seed), "mix-quotas"), "source_rank")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("place"))))
        .groupBy("source_rank", "block")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("copy", "shard"))), lambda t: t.shard).alias("shards"))
    )


def mix_sources(docs: DataFrame, seed: int = 17, shard_column: str | None = "mix_shard", **parameters) -> DataFrame:
    """The mixed documents themselves: every row of ``docs`` once per copy taken.

    Returns the columns of ``docs``, then the output shard as ``shard_column`` unless that
    is None.  Each shard's rows lie together, in a seeded random order.  The other
    parameters, and how odd rows are treated, are those of ``plan_mix``.
    """
    plan = plan_mix(docs, seed=seed, **parameters).select("doc_id", "size", "shards").filter(F.size("shards") > 0).distinct()
    # The row is one column, so that its names never clash with the plan's.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    size = F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0))
    copies = (
        rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (size == F.col("size")))
        .select("row", F.explode("shards").alias("shard"))
        # A shard is written by several tasks, each with a random part of it.
        .repartition("shard", F.pmod(F.xxhash64(F.lit(seed), "row.doc_id"), F.lit(16)))
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 2), "row.doc_id"))
    )
    return copies.select("row.*", *([F.col("shard").alias(shard_column)] if shard_column else []))
