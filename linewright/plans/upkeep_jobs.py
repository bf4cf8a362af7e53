"""Keeping a file store in order: wrong indexes, many small files, and an audit that is out of date.

Every job stores its result as a new version beside the earlier ones (see
:mod:`linewright.sinks.versions`), so a stop halfway changes nothing and the store's own
files stay as they are.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewright.formats import lzop
from linewright.session import codec_options, new_output_dir, ship_package
from linewright.sinks import compressed, versions
from linewright.sources import store
from linewright.sources.files import list_tree
from linewright.sources.tables import load_table, store_listing

# Wrong indexes ------------------------------------------------------------------------


def _listed_offsets() -> Column:
    """The blocks of a walked file that an index lists: none if its header is unreadable."""
    return F.when(F.col("header_status") == lzop.OK, F.col("offsets")).otherwise(F.array().cast("array<bigint>"))


def _write_indexes(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from linewright.formats import files as fsx

        fs, folder = fsx.resolve(root)
        for batch in batches:
            for path, offsets in zip(batch.column("path").to_pylist(), batch.column("offsets").to_pylist()):
                if offsets:
                    fsx.publish(fs, f"{folder}{path}.index", lzop.index_bytes(offsets), overwrite=True)
            yield batch.drop_columns(["offsets"])

    return run


def indexes_in_force(files: DataFrame, index_root: str) -> DataFrame:
    """``path, index_size, index_md5`` of the indexes outside ``_temporary`` folders.

    These are the newest version under ``index_root``, or before any repair those of the store.
    """
    done = versions.complete_versions(os.path.join(index_root, "repairs"))
    if done:
        root = os.path.join(index_root, "indexes", os.path.basename(done[-1][1]))
        reader = files.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true")
        below = F.substring_index("path", f"/{os.path.basename(root)}", -1)
        held = reader.schema("path string, modificationTime timestamp, length long, content binary").load(root)
        files = held.select(below.alias("path"), F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"), "content")
    found = store.index_files(files.where(~store.in_temporary()))
    return found.select(F.col("data_path").alias("path"), "index_size", F.md5("index_content").alias("index_md5"))


def repair_stale_indexes(files: DataFrame, index_root: str) -> DataFrame:
    """Write a whole new set of indexes in which every one matches its file.

    Returns ``path, n_blocks, action`` for each file whose index was wrong: ``rebuilt``, or
    ``removed`` where the file has no block that an index could list.  Right indexes are
    carried over; files with an empty index or none get none, as that is an index run's work.

    The set goes to ``<index_root>/indexes/version=...``, at the paths of the files, and
    counts once it is complete.  A later run starts from it, and finds nothing to repair.
    """
    ship_package(files.sparkSession)
    done = versions.complete_versions(os.path.join(index_root, "repairs"))
    # Only offsets and digests are joined, never the files' contents.
    walks = store.walk_lzop(store.lzop_data_files(files)).select("path", _listed_offsets().alias("offsets"))
    indexed = walks.join(indexes_in_force(files, index_root).where("index_size > 0"), "path")
    is_right = (F.size("offsets") > 0) & (F.col("index_md5") == F.md5(store.index_content("offsets")))
    action = F.when(~is_right, F.when(F.size("offsets") > 0, "rebuilt").otherwise("removed"))
    checked = indexed.select("path", F.size("offsets").alias("n_blocks"), action.alias("action"), "offsets")
    target = versions.new_version(os.path.join(index_root, "repairs"), done[-1][0] + 1 if done else 1)
    root = os.path.join(index_root, "indexes", os.path.basename(target))
    # The folder exists even if no file has an index.
    written = checked.mapInArrow(_write_indexes(root), "path string, n_blocks int, action string")
    written.write.parquet(target)
    return files.sparkSession.read.parquet(target).where("action IS NOT NULL")


def repair_stale_indexes_job(spark: SparkSession, tables_dir: str, index_root: str | None = None) -> DataFrame:
    """Replace the store's lzop indexes that do not match their file; one row per wrong index."""
    return repair_stale_indexes(store_listing(spark, tables_dir), index_root or new_output_dir(spark, "repaired-indexes"))


def _mend_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from linewright.formats import files as fsx

    schema = pa.schema([("path", pa.string()), ("n_blocks", pa.int32()), ("action", pa.string())])
    for batch in batches:
        rows = []
        for path in batch.column("path").to_pylist():
            with fsx.SeekableFile(path) as f:
                walk = lzop.walk_blocks(f)
            offsets = walk.offsets if walk.header.status == lzop.OK else []
            index = lzop.index_bytes(offsets)
            if fsx.read_bytes(f"{path}.index") != index:
                fs, target = fsx.resolve(f"{path}.index")
                fsx.publish(fs, target, index, overwrite=True)
                rows.append({"path": path, "n_blocks": len(offsets), "action": "rebuilt" if offsets else "emptied"})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def repair_folder_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Replace the wrong indexes beside the lzop files below ``root``, each whole and by a rename.

    Returns ``path, n_blocks, action``.  An index of a file without blocks is ``emptied``,
    which readers and index runs take for a missing one; no file is ever deleted.
    """
    ship_package(spark)
    listed = list_tree(spark, root)
    indexed = store.index_files(listed).where("index_size > 0").select(F.col("data_path").alias("path"))
    due = store.lzop_data_files(listed).select("path").join(indexed, "path", "left_semi")
    out = new_output_dir(spark, "index-repair")
    due.mapInArrow(_mend_in_place, "path string, n_blocks int, action string").write.parquet(out)
    return spark.read.parquet(out)


# Small files --------------------------------------------------------------------------

#: Text in an lzop file that holds a folder's merged lines, at least.
TARGET_BYTES = 128 * 1024 * 1024


def pack_files(sizes: DataFrame, target_bytes: int) -> DataFrame:
    """Deal the files of each folder to bundles: ``path, folder, bundle``.

    ``sizes`` has ``path, bytes``.  All but one bundle of a folder hold ``target_bytes`` or
    more.  A file of that size is a bundle by itself; the smaller ones are cut where their
    running total passes a multiple of twice the target, so that what one bundle gains at
    its edge leaves the next one enough.

    Running totals are taken inside ranges of paths first and then over the ranges, so a
    folder of any number of files is spread over many tasks.
    """
    folder = F.regexp_extract("path", "^(.*)/", 1)
    named = sizes.select("path", "bytes", folder.alias("folder"), (F.col("bytes") >= target_bytes).alias("is_large"))
    small = named.where("NOT is_large").repartitionByRange("folder", "path").withColumn("_range", F.spark_partition_id())
    # Stored, so that both passes see the same ranges.
    small = small.checkpoint()
    by_range = small.groupBy("folder", "_range").agg(F.sum("bytes").alias("_bytes"))
    before = F.sum("_bytes").over(Window.partitionBy("folder").orderBy("_range")) - F.col("_bytes")
    within = F.sum("bytes").over(Window.partitionBy("folder", "_range").orderBy("path")) - F.col("bytes")
    placed = small.withColumn("_within", within).join(by_range.withColumn("_before", before), ["folder", "_range"])
    number = F.floor((F.col("_before") + F.col("_within")) / (2 * target_bytes)).cast("string")
    large = named.where("is_large").select("path", "folder", F.md5("path").alias("bundle"))
    return placed.select("path", "folder", number.alias("bundle")).unionByName(large)


def compact_folders(files: DataFrame, out_dir: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge the text files of each folder into large lzop files with an index each.

    ``files`` may be some of the store's folders.  What is written for a folder replaces what
    earlier runs wrote for it (see :func:`compacted_lines`).  Files that cannot be read are
    listed under ``<out_dir>/unreadable``.
    """
    spark = files.sparkSession
    done = versions.complete_versions(os.path.join(out_dir, "folders"))
    load = max(time.time_ns(), done[-1][0] + 1 if done else 0)

    def part(name: str) -> str:
        return os.path.join(out_dir, name, f"load={load}")

    data = store.mixed_data_files(files)
    store.decode_lines(data).write.parquet(part("decoded"))
    decoded = spark.read.parquet(part("decoded"))
    store.faults_only(decoded).write.parquet(part("unreadable"))
    lines = store.lines_only(decoded)
    sizes = lines.groupBy("path").agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    bundled = lines.join(pack_files(sizes, target_bytes), "path").select(
        # Folder names of the output begin alike, so that an empty one stays a name.
        F.concat(F.lit("in:"), "folder").alias("folder"), "bundle", F.col("line").alias("value")
    )
    writer = bundled.repartition("folder", "bundle").write.partitionBy("folder", "bundle").options(**codec_options())
    writer.option("compression", compressed.LZOP_CODEC).text(part("lines"))
    compressed.index_lzop_folder(spark, part("lines"))
    # Written last: the load counts once its folders are listed.
    covered = data.select(F.regexp_extract("path", "^(.*)/", 1).alias("folder"), F.lit(load).alias("load")).distinct()
    covered.write.parquet(versions.new_version(os.path.join(out_dir, "folders"), load))


def compacted_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``folder, line`` of every folder's newest merged files."""
    listed = [path for _, path in versions.complete_versions(os.path.join(out_dir, "folders"))]
    newest = spark.read.parquet(*listed).groupBy("folder").agg(F.max("load").alias("load"))
    reader = spark.read.options(**codec_options()).option("pathGlobFilter", f"*{compressed.LZOP_SUFFIX}")
    text = reader.schema("value string, load long, folder string, bundle string").text(os.path.join(out_dir, "lines"))
    lines = text.select(F.expr("substring(folder, 4)").alias("folder"), "load", F.col("value").alias("line"))
    return lines.join(newest, ["folder", "load"], "left_semi").select("folder", "line")


def compact_store_folders_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Merge the many small text files of each store folder into few large indexed lzop files."""
    out = out_dir or new_output_dir(spark, "compacted")
    compact_folders(store_listing(spark, tables_dir), out, target_bytes)
    return compacted_lines(spark, out)


# Audit --------------------------------------------------------------------------------

_AUDIT = "path string, size long, modified_at timestamp, status string, n_blocks int, raw_bytes long, change string"


def refresh_audit(files: DataFrame, audit_dir: str) -> DataFrame:
    """Bring the stored audit of lzop files up to date with a listing; return it.

    ``change`` is ``new`` or ``changed`` (another size or time of change) for files opened by
    this run and ``kept`` for the others, whose results stand.  Files no longer listed drop
    out.  The first run opens every file.
    """
    spark = files.sparkSession
    done = versions.complete_versions(audit_dir)
    last = spark.read.parquet(done[-1][1]) if done else spark.createDataFrame([], _AUDIT)
    listed = files.where(F.col("path").endswith(".lzo")).select("path", "size", "modified_at")
    before = last.select("path", F.struct("size", "modified_at").alias("_before"), "status", "n_blocks", "raw_bytes")
    is_same = F.col("_before").eqNullSafe(F.struct("size", "modified_at"))
    change = F.when(F.col("_before").isNull(), "new").when(is_same, "kept").otherwise("changed")
    compared = listed.join(before, "path", "left").withColumn("change", change).drop("_before")
    due = compared.where("change <> 'kept'").drop("status", "n_blocks", "raw_bytes")
    opened = store.verify_lzop(files.join(due.select("path"), "path", "left_semi"))
    target = versions.new_version(audit_dir, done[-1][0] + 1 if done else 1)
    compared.where("change = 'kept'").unionByName(due.join(opened, "path")).write.parquet(target)
    return spark.read.parquet(target)


def refresh_audit_job(spark: SparkSession, tables_dir: str, audit_dir: str | None = None) -> DataFrame:
    """The audit of the store after later changes (table ``changed_files``), opening only what changed.

    Without an audit in ``audit_dir`` the store as it was before the changes is audited first.
    """
    audit = audit_dir or new_output_dir(spark, "lzop-audit")
    files = store_listing(spark, tables_dir)
    if not versions.complete_versions(audit):
        refresh_audit(files, audit)
    later = load_table(spark, tables_dir, "changed_files").select(*files.columns)
    current = files.join(later.select("path"), "path", "left_anti").unionByName(later)
    return refresh_audit(current, audit).select("path", "status", "n_blocks", "raw_bytes", "change")
