"""Jobs that rewrite data in another container: gzip to lzop, cut lzop files to
sound ones, and word counts through an LZO-compressed SequenceFile.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.operators import ordering, words
from linewright.plans.line_jobs import word_count
from linewright.plans.store_jobs import _stored_decode
from linewright.session import new_output_dir, ship_package
from linewright.sinks import compressed
from linewright.sinks.text import write_tsv
from linewright.sources import store
from linewright.sources.files import read_gzip_files
from linewright.sources.tables import store_listing


def _readable_gzip_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    decoded = store.read_gzip(store_listing(spark, tables_dir))
    return _stored_decode(decoded, os.path.join(out_dir, "gzip"), "unreadable")


def gzip_to_lzop_upload_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompress every readable gzip text file of the store as lzop text.

    Unreadable gzip files are listed under ``<out_dir>/gzip/unreadable``; the
    lzop files go to ``<out_dir>/lzop``.  Returns the lines read back from the
    written lzop files.
    """
    out = out_dir or new_output_dir(spark, "gzip-to-lzop")
    lines = _readable_gzip_lines(spark, tables_dir, out)
    target = os.path.join(out, "lzop")
    compressed.write_lzop(lines, target)
    return compressed.read_codec_text(spark, target, compressed.LZOP_SUFFIX).select("line")


def gzip_to_indexed_lzop(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompress readable gzip text as lzop files with an index beside each.

    Returns ``path, n_blocks, n_lines`` per written file: index entries and
    lines read back from it.
    """
    out = out_dir or new_output_dir(spark, "gzip-to-indexed-lzop")
    lines = _readable_gzip_lines(spark, tables_dir, out)
    target = os.path.join(out, "lzop")
    indexed = compressed.write_lzop_indexed(lines, target)
    counts = (
        compressed.read_codec_text(spark, target, compressed.LZOP_SUFFIX)
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return indexed.join(counts, "path", "left").select(
        "path", "n_blocks", F.coalesce("n_lines", F.lit(0)).alias("n_lines")
    )


def _recover_task(out_root: str):
    schema = pa.schema([("path", pa.string()), ("n_lines", pa.int64()), ("raw_bytes", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from linewright.formats import files as fsx
        from linewright.formats import lzop
        from linewright.formats.lines import split_lines

        fs, root = fsx.resolve(out_root)
        for batch in batches:
            cols = batch.to_pydict()
            out = {"path": [], "n_lines": [], "raw_bytes": []}
            for path, content in zip(cols["path"], cols["content"]):
                v = lzop.verify(content, keep_blocks=True)
                if v.status != lzop.TRUNCATED or not v.header_ok:
                    continue
                text = b"".join(v.blocks)
                data, offsets = lzop.stored_file(text)
                target = f"{root.rstrip('/')}{path}"
                fsx.publish(fs, target, data, overwrite=True)
                if offsets:
                    fsx.publish(fs, target + ".index", lzop.index_bytes(offsets), overwrite=True)
                out["path"].append(path)
                out["n_lines"].append(len(split_lines(text)))
                out["raw_bytes"].append(v.raw_bytes)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def recover_truncated_lzop(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite each cut lzop file as a sound, indexed file holding its whole blocks' text.

    The new file (and its index) is written under ``out_dir`` at the source's
    path; sources are never touched.  Returns ``path, n_lines, raw_bytes`` per
    source file, computed eagerly.
    """
    out = out_dir or new_output_dir(spark, "recovered-lzop")
    ship_package(spark)
    files = store.lzop_data_files(store_listing(spark, tables_dir)).select("path", "content")
    result = files.mapInArrow(_recover_task(out), "path string, n_lines bigint, raw_bytes bigint")
    table = os.path.join(out, "_recovered")
    result.write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


def sequence_file_roundtrip(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Word counts stored as an LZO block-compressed SequenceFile of (int, text), read back."""
    out = out_dir or new_output_dir(spark, "word-count-seq")
    pairs = word_count(spark, tables_dir).select(
        F.col("cnt").cast("int").alias("key"), F.col("word").alias("value")
    )
    compressed.write_sequence_file(pairs, out, "key", "value")
    return compressed.read_sequence_file(spark, out, "key int, value string")


def word_count_via_sequence_file(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Two-stage word count: counts stored as a SequenceFile, then ranked and written as text.

    Stage one fails the job before stage two starts, so a failed count leaves
    no ranked output.
    """
    out = out_dir or new_output_dir(spark, "word-count-two-stage")
    stored = sequence_file_roundtrip(spark, tables_dir, os.path.join(out, "counts"))
    counts = stored.select(F.col("value").alias("word"), F.col("key").cast("long").alias("cnt"))
    ranked = ordering.with_positions(words.word_count_desc(counts))
    write_tsv(ranked, os.path.join(out, "ranked"), ["word", "cnt"])
    return ranked.select("pos", "word", "cnt")


def transcode_gzip_to_lzop(
    spark: SparkSession, src: str, dst: str, index: bool = False
) -> DataFrame | None:
    """Recompress the gzip text files under ``src`` as lzop files in ``dst``.

    Every line is kept (file boundaries and line-end style are not); nothing is
    added.  With ``index`` an index is written beside each lzop file and the
    per-file ``path, status, n_blocks`` rows are returned.
    """
    lines = read_gzip_files(spark, src)
    if index:
        return compressed.write_lzop_indexed(lines, dst)
    compressed.write_lzop(lines, dst)
    return None
