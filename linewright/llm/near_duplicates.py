"""Near-duplicate documents by MinHash banding, confirmed on full shingle sets.

1. Every text becomes a set of word shingles, and the set a signature of many universal
   hash minima.  Documents with equal sets form a class, which its smallest id stands for.
2. Signatures are cut into bands.  Classes that agree in a band are candidates; linking
   each to the band's smallest one, instead of to each other, connects the candidates.
3. Each connected group of candidates is compared in blocks of bounded size.  A pair whose
   signatures agree well enough is confirmed on the full sets.  Pairs already connected
   are skipped, so a block returns at most one link per document, however large the group.
4. The confirmed links' connected components are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.session import ship_package
from linewright.llm.components import connected_components
from linewright.llm.shingles import MinHash, mix, shingle_set
from linewright.llm.storage import stored

BANDS, ROWS = 50, 6
#: A block of candidates has about this many documents and shingles at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_key, bands`` per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(BANDS, ROWS)
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                # Two independent sums over the set identify it.
                sums = [int(mix(shingles ^ np.uint64(seed)).sum(dtype=np.uint64)) for seed in (1, 2)]
                keys.append(b"".join(s.to_bytes(8, "big") for s in sums))
                bands.append(minhash.band_hashes(minhash.minima(shingles)).view(np.int64) if len(shingles) else [])
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), *columns],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands"],
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"
    )


def _confirm(sets: list[np.ndarray], blocks: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect all of ``sets`` that similar pairs connect: at most one fewer than sets.

    With two blocks, only pairs across them are compared.
    """
    minhash = MinHash(BANDS, ROWS)
    minima = np.stack([minhash.minima(s) for s in sets])
    first, second = (np.flatnonzero(blocks == b) for b in (blocks.min(), blocks.max()))
    # Five standard deviations of the estimate below the threshold.
    least = similarity - 5 * (similarity * (1 - similarity) / minima.shape[1]) ** 0.5
    pairs, agreement = [], []
    for i in first:
        others = second if blocks.min() != blocks.max() else second[second > i]
        share = (minima[others] == minima[i]).mean(axis=1)
        near = share >= least
        pairs += [(i, j) for j in others[near]]
        agreement += share[near].tolist()
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for at in np.argsort(agreement)[::-1]:
        i, j = pairs[at]
        if find(i) != find(j):
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common >= similarity * (len(sets[i]) + len(sets[j]) - common):
                root[find(i)] = find(j)
                links.append((i, j))
    return links


def near_duplicates(docs: DataFrame, similarity: float = 0.75, width: int = 5) -> DataFrame:
    """The group of near-duplicates of each document of ``doc_id, text``.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.  Two
    documents are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of ``similarity`` or more; ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the document with that id.

    A text with fewer words is one shingle.  Null texts and texts without words have no
    shingles and are linked with nothing.  Rows without id are kept and in no component.
    Rows that repeat an id share its component and are all marked.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    signatures = stored(_signatures(docs, width), "signatures")
    classes = stored(
        signatures.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key", "n_shingles")
        .agg(F.min(F.struct("doc_id", "text_key", "bands")).alias("first"))
        .select("set_key", "n_shingles", "first.*"),
        "shingle-sets",
    )

    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(
        banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).filter("n > 1"), "shared-bands"
    )
    candidates = connected_components(
        banded.join(shared, "band").select(F.col("doc_id").alias("u"), F.col("low").alias("v"))
    )
    links = stored(_links(docs, classes, candidates, similarity, width), "links")
    groups = connected_components(links)

    component = F.coalesce("component", F.col("doc_id"))
    components = stored(
        classes.select("set_key", "doc_id")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("set_key", component.alias("component_id")),
        "components",
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", F.col("doc_id")))
    return (
        signatures.select("doc_id", "n_shingles", "set_key")
        .join(components, "set_key", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, **parameters) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, all columns as they are.

    Rows without id are all kept; of rows that repeat a kept id, one is.
    """
    kept = near_duplicates(docs, **parameters).filter("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.filter("doc_id is null"))


def _links(docs: DataFrame, classes: DataFrame, candidates: DataFrame, similarity: float, width: int) -> DataFrame:
    """Confirmed links ``u, v`` that connect each group of candidates as all its links would."""
    members = classes.select("doc_id", "text_key", "n_shingles").join(
        candidates.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    members = stored(members, "candidates")
    sized = stored(members.groupBy("component").agg(blocks.alias("blocks")), "candidate-groups")
    own, other = F.col("own"), F.col("other")
    texts = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        .join(members.join(sized, "component"), ["doc_id", "text_key"])
        .groupBy("doc_id", "text_key", "component", "blocks")
        .agg(F.min("text").alias("text"))
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "text", "component", "own", F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))
    )

    def run(cell: pa.Table) -> pa.Table:
        ids = cell.column("doc_id").to_numpy()
        sets = [shingle_set(t.as_py(), width) for t in cell.column("text")]
        links = _confirm(sets, cell.column("own").to_numpy(), similarity) if len(ids) > 1 else []
        at = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"u": pa.array(ids[at[:, 0]], pa.int64()), "v": pa.array(ids[at[:, 1]], pa.int64())})

    return texts.groupBy("component", "a", "b").applyInArrow(run, "u long, v long")
