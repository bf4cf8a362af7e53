"""Connected components of a distributed graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest one, or to itself if that is smaller."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("low"))
    moved = down.join(smallest, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(smallest.select("u", F.col("low").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``u, v``; a component is its smallest node.

    Both steps only replace edges within a component and never add any, so the graph
    shrinks towards one star per component, in a number of rounds that grows with the
    logarithm of the node count.  Each round's edges are stored.  Edges from a node to
    itself and repeated edges are ignored; an empty graph gives an empty table.
    """
    state = None
    edges = stored(edges.filter("u != v").select("u", "v").distinct(), "edges")
    while True:
        edges = stored(_small_star(_large_star(edges)).distinct(), "edges")
        found = edges.select(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state:
            break
        state = found
    smallest = edges.groupBy("v").count().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(smallest)
