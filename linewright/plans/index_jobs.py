"""Building block indexes for lzop files, so that later jobs can split them.

The index of ``<file>.lzo`` is ``<file>.lzo.index``: the offset of every block,
8 bytes each.  An index job lists the store, keeps the ``.lzo`` files outside
``_temporary`` folders whose index is missing or empty, walks each one from
block header to block header inside a Spark task and publishes its index whole
(temporary name, then rename).  Tasks are independent and idempotent, so a
lost executor or a rerun after a stop only repeats work for files still
pending; a non-empty index is never overwritten.

Indexes are written under ``index_root`` mirroring the store's paths
(``<index_root><path>.index``); with ``index_root=""`` they go beside the data
files.  Indexes already in the store and indexes under ``index_root`` both
count.
"""

from __future__ import annotations

import itertools
import logging
import os
import re
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.formats import files as fsx
from linewright.formats import lzop
from linewright.session import new_output_dir, ship_package
from linewright.sources import store
from linewright.sources.files import list_tree
from linewright.sources.tables import store_listing

log = logging.getLogger(__name__)

STATUS_SCHEMA = "path string, status string, n_blocks int, written boolean"


class IndexRunFailed(RuntimeError):
    """Raised after a run in which at least one file could not be indexed."""


def index_path(index_root: str, path: str) -> str:
    return f"{index_root.rstrip('/')}{path}.index" if index_root else f"{path}.index"


def written_indexes(spark: SparkSession, index_root: str) -> DataFrame:
    """Indexes already published under ``index_root``: ``path`` (the data file), ``index_size``."""
    empty = spark.createDataFrame([], "path string, index_size long")
    if not index_root:
        return empty
    fs, root = fsx.resolve(index_root)
    if not fsx.exists(fs, root):
        return empty
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.lzo.index")
        .load(index_root)
        .select("path", "length")
    )
    return listed.select(data_file(F.col("path"), root).alias("path"), F.col("length").alias("index_size"))


def data_file(index: Column, root: str) -> Column:
    """The data file of an index listed under ``root``, a path without scheme and host."""
    path = F.regexp_replace(index, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return F.regexp_replace(F.regexp_replace(path, "^" + re.escape(root.rstrip("/")), ""), "[.]index$", "")


def pending_walks(files: DataFrame, index_root: str) -> DataFrame:
    """Block walks of the candidates: ``.lzo`` outside ``_temporary`` with no non-empty index anywhere.

    Files whose bytes are in the listing are walked where they are scanned, and only
    their offsets are joined with the indexes; files listed by path are joined first,
    so that only pending ones are opened.
    """
    in_store = store.index_files(files).select(F.col("data_path").alias("path"), "index_size")
    indexed = in_store.unionByName(written_indexes(files.sparkSession, index_root)).where(
        F.col("index_size") > 0
    ).select("path")
    lzo = store.lzop_data_files(files)
    held = store.walk_lzop(lzo.where(F.col("content").isNotNull())).join(indexed, "path", "left_anti")
    by_path = lzo.where(F.col("content").isNull()).select("path").join(indexed, "path", "left_anti")
    opened = store.walk_lzop(by_path.withColumn("content", F.lit(None).cast("binary")))
    return held.unionByName(opened)


def publish_indexes(walks: DataFrame, index_root: str, started: float) -> DataFrame:
    """Publish an index for each walked file with a listed block; one status row per file."""
    return walks.select("path", "index_status", "offsets").mapInArrow(
        _publish_task(index_root, started), STATUS_SCHEMA
    )


def _publish_task(index_root: str, started: float):
    schema = pa.schema(
        [("path", pa.string()), ("status", pa.string()), ("n_blocks", pa.int32()), ("written", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for walk in batch.to_pylist():
                path, status, offsets = walk["path"], walk["index_status"], walk["offsets"]
                written = False
                # A file with no listed block gets no index and stays pending.
                if status in (lzop.INDEXED, lzop.TRUNCATED_FILE) and offsets:
                    fs, target = fsx.resolve(index_path(index_root, path))
                    published = fsx.publish(fs, target, lzop.index_bytes(offsets))
                    # A retried task finds the index that an earlier attempt of
                    # this run published; that counts as written too.
                    written = published or fsx.modified_at(fs, target) >= started
                n_blocks = None if status == lzop.FAILED else len(offsets)
                rows.append({"path": path, "status": status, "n_blocks": n_blocks, "written": written})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


@dataclass
class IndexRun:
    statuses: DataFrame
    failed: int
    written: int


def index_files(files: DataFrame, index_root: str, out_dir: str, fail_on_error: bool = False) -> IndexRun:
    """Index every pending file once; store and return one status row per candidate.

    ``files`` has ``path`` and either ``content`` (the bytes) or null content,
    in which case tasks open the file by path and seek between block headers.
    The run is eager: indexes are published and statuses stored before this
    returns.  With ``fail_on_error`` an :class:`IndexRunFailed` is raised after
    all files are done if any file failed.
    """
    spark = files.sparkSession
    ship_package(spark)
    statuses = publish_indexes(pending_walks(files, index_root), index_root, time.time())
    statuses.write.mode("errorifexists").parquet(out_dir)
    stored = spark.read.parquet(out_dir)
    summary = {r["status"]: (r["n"], r["w"]) for r in stored.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("written").cast("int")).alias("w")).collect()}
    failed = summary.get(lzop.FAILED, (0, 0))[0]
    written = sum(w or 0 for _, w in summary.values())
    if failed:
        log.warning("index run failed: %d file(s) could not be indexed", failed)
        if fail_on_error:
            raise IndexRunFailed(f"{failed} file(s) could not be indexed")
    return IndexRun(stored, failed, written)


def lzo_index_job(
    spark: SparkSession, tables_dir: str, index_root: str | None = None, fail_on_error: bool = False
) -> DataFrame:
    """Index the store's unindexed lzop files; ``path, status, n_blocks`` per candidate.

    With ``fail_on_error`` the job fails, after all files are done, if any file failed.
    """
    root = index_root if index_root is not None else new_output_dir(spark, "lzo-indexes")
    run = index_files(store_listing(spark, tables_dir), root, new_output_dir(spark, "index-run"), fail_on_error)
    return run.statuses.select("path", "status", "n_blocks")


def index_lzop_folder_job(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """Index every lzop file of a folder tree, each index beside its file; ``path, status, n_blocks``.

    Files of zero bytes and names beginning with ``_`` or ``.`` are candidates like any
    other; only ``_temporary`` folders are skipped.  A second run takes only the files
    for which the first wrote no index.
    """
    run = index_files(list_tree(spark, root), "", new_output_dir(spark, "index-run"), fail_on_error)
    return run.statuses.select("path", "status", "n_blocks")


def resume_stopped_index_run(
    spark: SparkSession, tables_dir: str, index_root: str | None = None
) -> DataFrame:
    """Rerun the index job over a store holding leftovers of a stopped run.

    The store's ``.lzo.index.tmp`` leftovers are laid down in the index folder
    first, as a stopped run leaves them; the rerun replaces each leftover it
    meets, never touches a non-empty index, and reports the candidates exactly
    as an uninterrupted run does.
    """
    root = index_root if index_root is not None else new_output_dir(spark, "lzo-indexes")
    files = store_listing(spark, tables_dir)
    ship_package(spark)
    leftovers = files.where(
        F.col("path").endswith(".lzo.index.tmp") & ~store.in_temporary()
    ).select("path", "content")

    def lay_down(batches):
        from linewright.formats import files as fsx_task

        fs, _ = fsx_task.resolve(root)
        for batch in batches:
            cols = batch.to_pydict()
            for path, content in zip(cols["path"], cols["content"]):
                target = f"{root.rstrip('/')}{path}"
                fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(target) as out:
                    out.write(content)
            yield pa.RecordBatch.from_pydict({"n": [len(cols["path"])]})

    leftovers.mapInArrow(lay_down, "n long").collect()
    run = index_files(files, root, new_output_dir(spark, "index-run"))
    return run.statuses.select("path", "status", "n_blocks")


def index_until_complete(
    spark: SparkSession, tables_dir: str, index_root: str | None = None
) -> DataFrame:
    """Repeat the index job until a round writes no new index.

    Returns one row per first-round candidate: ``path``, ``status`` and
    ``n_blocks`` from the last round that saw it, and ``round``, the round in
    which its index was written (null if never).  Empty and failed files stay
    pending without keeping the loop alive.
    """
    root = index_root if index_root is not None else new_output_dir(spark, "lzo-indexes")
    files = store_listing(spark, tables_dir)
    base = new_output_dir(spark, "index-rounds")
    rounds = []
    for n in itertools.count(1):
        run = index_files(files, root, os.path.join(base, f"round={n}"))
        rounds.append(run.statuses.withColumn("round", F.lit(n)))
        if run.written == 0:
            break
    every = rounds[0]
    for r in rounds[1:]:
        every = every.unionByName(r)
    first = rounds[0].select("path")
    from pyspark.sql import Window

    latest = Window.partitionBy("path").orderBy(F.col("round").desc())
    last_seen = every.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
    written_in = every.where("written").groupBy("path").agg(F.min("round").alias("written_round"))
    return (
        first.join(last_seen, "path")
        .join(written_in, "path", "left")
        .select("path", "status", "n_blocks", F.col("written_round").cast("int").alias("round"))
    )
