"""Jobs over a raw file store: reading, listing, auditing and ranking its contents.

The store is the ``store_files`` table of ``tables_dir``: one row per file with
its bytes.  Readers that must also report unreadable files decode the store
once into a stored table of lines and faults, then return the lines and write
the faults beside them, so no file is decoded twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.formats import lzop
from linewright.operators import ordering, records, words
from linewright.session import new_output_dir
from linewright.sources import files as folder_files
from linewright.sources import lzop_splits, store
from linewright.sources.tables import store_listing


def _stored_decode(decoded: DataFrame, out_dir: str, fault_name: str) -> DataFrame:
    """Write decoded ``path, line, fault`` rows once; write the faults; return the lines."""
    spark = decoded.sparkSession
    table = os.path.join(out_dir, "decoded")
    decoded.write.mode("errorifexists").parquet(table)
    stored = spark.read.parquet(table)
    store.faults_only(stored).write.mode("errorifexists").parquet(os.path.join(out_dir, fault_name))
    return store.lines_only(stored)


def read_plain_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the store's plain ``.txt`` files, whatever their line-end style."""
    return store.read_plain_lines(store_listing(spark, tables_dir))


def read_gzip_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the store's gzip files, all members; cut or corrupt files listed as unreadable."""
    decoded = store.read_gzip(store_listing(spark, tables_dir))
    return _stored_decode(decoded, out_dir or new_output_dir(spark, "gzip-lines"), "unreadable")


def read_lzop_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of every lzop file that verifies in full; the others are listed with their fault."""
    decoded = store.read_lzop(store_listing(spark, tables_dir))
    return _stored_decode(decoded, out_dir or new_output_dir(spark, "lzop-lines"), "unreadable")


def read_lzop_truncated(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of lzop files, cut files read up to their last whole block; other faults listed."""
    decoded = store.read_lzop(store_listing(spark, tables_dir), truncated_ok=True)
    return _stored_decode(decoded, out_dir or new_output_dir(spark, "lzop-truncated"), "faulty")


def read_mixed_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every data file, decoded by name; index files and markers skipped."""
    return store.read_mixed(store_listing(spark, tables_dir), ignore_non_lzo=False)


def lzop_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block of every lzop file, from block headers alone."""
    return store.lzop_blocks(store_listing(spark, tables_dir))


def verify_lzop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksum audit of every lzop file: first fault, verified blocks and raw bytes."""
    return store.verify_lzop(store_listing(spark, tables_dir))


def find_unindexed_files(files: DataFrame) -> DataFrame:
    """``.lzo`` files outside ``_temporary`` without a non-empty ``.index``: ``path, length``."""
    indexed = store.index_files(files).where(F.col("index_size") > 0).select(
        F.col("data_path").alias("path")
    )
    lzo = store.lzop_data_files(files).select("path", F.col("size").alias("length"))
    return lzo.join(indexed, "path", "left_anti")


def find_unindexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lzop files whose index is missing or empty."""
    return find_unindexed_files(store_listing(spark, tables_dir))


def lzop_block_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lzop file: blocks, raw and stored bytes, size and size over raw bytes."""
    return block_stats_of(store_listing(spark, tables_dir))


def block_stats_of(files: DataFrame) -> DataFrame:
    """:func:`lzop_block_stats` over a store listing."""
    per_file = store.lzop_blocks(files).groupBy("path").agg(
        F.count(F.lit(1)).cast("int").alias("n_blocks"),
        F.sum("raw_len").alias("raw_bytes"),
        F.sum("stored_len").alias("stored_bytes"),
    )
    sizes = files.select("path", "size")
    return per_file.join(sizes, "path").select(
        "path", "n_blocks", "raw_bytes", "stored_bytes", "size",
        (F.col("size") / F.col("raw_bytes")).alias("ratio"),
    )


def lzop_audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File counts and bytes of the store's lzop files per verification status and index state."""
    return audit_summary_of(store_listing(spark, tables_dir))


def audit_summary_of(files: DataFrame) -> DataFrame:
    """:func:`lzop_audit_summary` over a store listing."""
    audit = store.verify_lzop(files)
    sizes = files.where(F.col("path").endswith(".lzo")).select("path", "size")
    idx = store.index_files(files).select(F.col("data_path").alias("path"), "index_size")
    joined = audit.join(sizes, "path").join(idx, "path", "left")
    state = (
        F.when(F.col("index_size").isNull(), "none")
        .when(F.col("index_size") == 0, "empty")
        .otherwise("present")
    )
    return joined.groupBy("status", state.alias("index_state")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.sum("raw_bytes").alias("raw_bytes"),
    )


def check_index_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty lzop index against its file's blocks: ``match``, ``stale`` or ``malformed``."""
    return index_freshness_of(store_listing(spark, tables_dir))


def index_freshness_of(files: DataFrame) -> DataFrame:
    """:func:`check_index_freshness` over a store listing."""
    lzo = files.where(F.col("path").endswith(".lzo"))
    # Blocks as lzop_blocks lists them: none for unreadable headers or for
    # files under _temporary folders.
    listed = (F.col("header_status") == lzop.OK) & ~store.in_temporary()
    offsets = F.when(listed, F.col("offsets")).otherwise(F.array().cast("array<bigint>"))
    walks = store.walk_lzop(lzo).select("path", offsets.alias("offsets"))
    # Only digests of the indexes and the walked offsets meet in the joins.
    indexes = store.index_files(files).where(F.col("index_size") > 0).select(
        F.col("data_path").alias("path"), "index_size", "index_modified_at",
        F.md5("index_content").alias("index_md5"),
    )
    joined = walks.join(indexes, "path").join(lzo.select("path", "modified_at"), "path")
    state = (
        F.when(F.col("index_size") % 8 != 0, "malformed")
        .when(F.col("index_md5") == F.md5(store.index_content("offsets")), "match")
        .otherwise("stale")
    )
    return joined.select(
        "path",
        F.floor(F.col("index_size") / 8).cast("long").alias("entries"),
        F.size("offsets").cast("int").alias("blocks"),
        state.alias("state"),
        (F.col("index_modified_at") < F.col("modified_at")).alias("index_older"),
    )


def store_text_lines(files: DataFrame) -> DataFrame:
    """Lines of every readable ``.txt``, ``.gz`` and ``.lzo`` file outside ``_temporary``."""
    text = files.where(~store.in_temporary() & F.col("path").rlike("[.](txt|gz|lzo)\\z"))
    return store.lines_only(store.decode_lines(text))


def store_order_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs held in all readable store text files, key descending then value ascending."""
    pairs = records.parse_pairs(store_text_lines(store_listing(spark, tables_dir)))
    ranked = ordering.with_positions(ordering.order_pairs(pairs))
    return ranked.select("pos", "key", "value")


def lzop_word_count_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over the text of all readable lzop files, most frequent first."""
    lines = store.lines_only(store.read_lzop(store_listing(spark, tables_dir)))
    counts = words.word_count(words.tokenize(lines))
    ranked = ordering.with_positions(words.word_count_desc(counts))
    return ranked.select("pos", "word", "cnt")


def read_lzop_indexed(
    spark: SparkSession,
    tables_dir: str,
    split_bytes: int = 65536,
    out_dir: str | None = None,
) -> DataFrame:
    """Lines of indexed lzop files, each file read in parallel block-aligned splits.

    Split reads are stored once; files with any fault (found while planning or
    by a split's checksum check) give no rows and are listed under
    ``<out_dir>/faulty``.
    """
    out = out_dir or new_output_dir(spark, "lzop-indexed")
    decoded = lzop_splits.read_lzop_indexed(store_listing(spark, tables_dir), split_bytes)
    table = os.path.join(out, "decoded")
    decoded.write.mode("errorifexists").parquet(table)
    stored = spark.read.parquet(table)
    lzop_splits.file_faults(stored).write.mode("errorifexists").parquet(os.path.join(out, "faulty"))
    return lzop_splits.sound_lines(stored)


def read_lzop_folder(
    spark: SparkSession, root: str, split_bytes: int = 262144, out_dir: str | None = None
) -> DataFrame:
    """``path, line`` of every readable lzop file below ``root``, each line once.

    Large files with a right index are read in parallel splits, the others whole, so
    indexes change the speed and never the lines.  ``_temporary`` folders and names that
    begin with ``_`` or ``.`` are skipped.  Unreadable files are listed under
    ``<out_dir>/faulty``, wrong indexes under ``<out_dir>/stale_indexes``.
    """
    out = out_dir or new_output_dir(spark, "lzop-folder")
    listed = folder_files.list_tree(spark, root).where(F.col("path").rlike(r"/[^/_.][^/]*[.]lzo\z"))
    table = os.path.join(out, "decoded")
    folder_files.read_listed_lzop(listed, split_bytes, whole_if_stale=True).write.parquet(table)
    stored = spark.read.parquet(table)
    is_stale = F.col("fault").eqNullSafe("stale_index")
    stored.where(is_stale).select("path").write.parquet(os.path.join(out, "stale_indexes"))
    decoded = stored.where(~is_stale)
    lzop_splits.file_faults(decoded).write.parquet(os.path.join(out, "faulty"))
    return lzop_splits.sound_lines(decoded)


def lzop_split_plan(
    spark: SparkSession, tables_dir: str, split_bytes: int = 65536
) -> DataFrame:
    """The block-aligned splits planned for each readable indexed lzop file.

    ``path, split_no, raw_bytes, shipped_bytes``: the raw bytes of the split's
    own blocks and the bytes its task receives (its blocks, the blocks that
    finish its last line, and the header), to audit parallelism and copying.
    """
    plan = lzop_splits.plan_splits(store_listing(spark, tables_dir), split_bytes)
    return plan.where(F.col("fault").isNull()).select(
        "path",
        "split_no",
        F.col("split_raw_bytes").alias("raw_bytes"),
        "shipped_bytes",
    )
