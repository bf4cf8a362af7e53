"""Readers for text files in folders: plain, gzip, lzop and LZO block streams.

Line splitting, gzip and LZO decoding run in the JVM through Spark's text
source and the LZO codecs bundled with Spark, passed as per-read options.  A
non-indexed compressed file is one split; indexed lzop files are read in
parallel splits by :func:`read_lzop_indexed_files`.

:func:`list_files` turns folders into a store listing (``path, size,
modified_at`` and a null ``content``) that every store operator in
:mod:`linewright.sources.store` and the index jobs accept.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.session import codec_options, new_output_dir, scratch_root, ship_package


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def list_files(spark: SparkSession, roots: str | Sequence[str], glob: str | None = None) -> DataFrame:
    """Every file under ``roots``, recursively, without reading contents.

    Spark's listing skips names starting with ``_`` or ``.`` (so ``_SUCCESS``
    markers and ``_temporary`` folders) and empty files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listed = reader.load(_as_list(roots))
    return listed.select(
        "path",
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
        F.lit(None).cast("binary").alias("content"),
    )


def _list_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow.fs import FileSelector, FileType

    from linewright.formats import files as fsx

    schema = pa.schema([("path", pa.string()), ("size", pa.int64()),
                        ("modified_at", pa.timestamp("us", tz="UTC")), ("is_folder", pa.bool_())])
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            fs, local = fsx.resolve(folder)
            rows = [
                {"path": f"{folder.rstrip('/')}/{info.base_name}", "size": info.size,
                 "modified_at": info.mtime, "is_folder": info.type == FileType.Directory}
                for info in fs.get_file_info(FileSelector(local))
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` like :func:`list_files`, hidden and empty ones included.

    Only folders named ``_temporary`` are left out.  Tasks list the folders, one level of
    the tree after the other, so no listing passes through the driver.
    """
    ship_package(spark)
    out = new_output_dir(spark, "listing")
    folders = spark.createDataFrame([(root,)], "path string")
    for depth in itertools.count():
        level = f"{out}/depth={depth}"
        listed = folders.mapInArrow(_list_task, "path string, size long, modified_at timestamp, is_folder boolean")
        listed.write.parquet(level)
        folders = spark.read.parquet(level).where("is_folder AND NOT endswith(path, '/_temporary')").select("path")
        if folders.isEmpty():
            break
    files = spark.read.parquet(out).where("NOT is_folder")
    return files.select("path", "size", "modified_at", F.lit(None).cast("binary").alias("content"))


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], recursive: bool = True, offsets: bool = False
) -> DataFrame:
    """Lines of text files and folders: ``path, line``, and ``offset`` on request.

    LF, CR and CRLF end a line.  ``offsets=True`` adds each line's byte offset
    in its file through Hadoop's text input format, a slower path that moves
    the rows through Python once; ``path`` is then the path given, which for a
    folder is the folder.
    """
    if not offsets:
        return (
            spark.read.option("recursiveFileLookup", str(recursive).lower())
            .text(_as_list(paths))
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
        )
    sc = spark.sparkContext
    out = None
    for p in _as_list(paths):
        rdd = sc.newAPIHadoopFile(
            p,
            "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
            "org.apache.hadoop.io.LongWritable",
            "org.apache.hadoop.io.Text",
            conf={"mapreduce.input.fileinputformat.input.dir.recursive": str(recursive).lower()},
        )
        df = spark.createDataFrame(rdd, "offset long, line string").select(
            F.lit(p).alias("path"), "offset", "line"
        )
        out = df if out is None else out.unionByName(df)
    return out


def read_gzip_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of ``.gz`` files, in parallel across files (one file is not splittable)."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
        .text(_as_list(paths))
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )


def read_lzop_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of ``.lzo`` files, one split per file; index files are never read as data."""
    return (
        spark.read.options(**codec_options())
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.lzo")
        .text(_as_list(paths))
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )


def read_mixed_files(
    spark: SparkSession, roots: str | Sequence[str], ignore_non_lzo: bool = True
) -> DataFrame:
    """Lines of a folder mixing lzop, gzip and plain files, each decoded by its suffix.

    Index files (``.index``, ``.index.tmp``) are never returned; with
    ``ignore_non_lzo`` only ``.lzo`` files are read.  The listing stays with
    Spark's file source: index files (8 bytes per block) are dropped by name
    after the scan rather than by collecting a path list on the driver.
    """
    reader = spark.read.options(**codec_options()).option("recursiveFileLookup", "true")
    if ignore_non_lzo:
        reader = reader.option("pathGlobFilter", "*.lzo")
    name = F.col("_metadata.file_name")
    return (
        reader.text(_as_list(roots))
        .where(~name.endswith(".index") & ~name.endswith(".index.tmp"))
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )


# Indexed lzop files on a file system ------------------------------------------


def _plan_files_task(split_bytes: int, whole_if_stale: bool):
    schema = pa.schema(
        [("path", pa.string()), ("start_offset", pa.int64()), ("first", pa.bool_()),
         ("split_raw_bytes", pa.int64()), ("own_blocks", pa.int32()), ("fault", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from linewright.formats import files as fsx
        from linewright.formats import lzop
        from linewright.sources.lzop_splits import aligned_splits, file_fault

        for batch in batches:
            out = {f.name: [] for f in schema}

            def emit(*values):
                for f, v in zip(schema, values):
                    out[f.name].append(v)

            for path, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                fs, local = fsx.resolve(path)
                offsets = None
                if (fsx.size_of(fs, local + ".index") or 0) > 0:
                    offsets = lzop.parse_index(fsx.read_bytes(path + ".index"))
                with fsx.SeekableFile(path) as f:
                    walk = lzop.walk_blocks(f)
                fault = file_fault(walk)
                if fault is None and offsets is not None and offsets != walk.offsets:
                    fault = "stale_index"
                    if whole_if_stale:
                        emit(path, None, None, None, None, fault)
                        fault = offsets = None
                if fault is not None:
                    emit(path, None, None, None, None, fault)
                elif offsets is None:
                    # No index: the whole file is one split, read to its end.
                    emit(path, walk.header.end, True, 1 << 62, len(walk.offsets), None)
                else:
                    for first, end in aligned_splits(offsets, size, split_bytes):
                        emit(path, offsets[first], first == 0, sum(walk.raw_lens[first:end]),
                             end - first, None)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def _read_files_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from linewright.formats import files as fsx
    from linewright.formats import lzop
    from linewright.sources.lzop_splits import split_lines

    schema = pa.schema([("path", pa.string()), ("line", pa.string()), ("fault", pa.string())])
    for batch in batches:
        cols = batch.to_pydict()
        for path, start, first, limit, own in zip(
            cols["path"], cols["start_offset"], cols["first"], cols["split_raw_bytes"], cols["own_blocks"]
        ):
            with fsx.SeekableFile(path) as f:
                try:
                    got, fault = split_lines(f, start, first, limit, own), None
                except ValueError:
                    got, fault = [None], lzop.BAD_BLOCK_CHECKSUM
            yield pa.RecordBatch.from_pydict(
                {"path": [path] * len(got), "line": got, "fault": [fault] * len(got)}, schema=schema
            )


def read_lzop_indexed_files(
    spark: SparkSession, roots: str | Sequence[str], split_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """``path, line, fault`` rows of the ``.lzo`` files under ``roots``, read in splits.

    Indexed files are read in block-aligned splits: each task opens its file,
    seeks to its first block, checks its own blocks' checksums and reads on
    only as far as its last line needs.  A file without an index is one split.
    Faults (header, cut, oversized block, stale index, block checksum) come as
    rows with a null line; ``linewright.sources.lzop_splits.sound_lines`` keeps
    the lines of files without any.
    """
    return read_listed_lzop(list_files(spark, roots, glob="*.lzo"), split_bytes)


def read_listed_lzop(files: DataFrame, split_bytes: int, whole_if_stale: bool = False) -> DataFrame:
    """:func:`read_lzop_indexed_files` for the files that a listing names.

    With ``whole_if_stale`` a file whose index is wrong is read as one split; its
    ``stale_index`` row is there all the same.
    """
    spark = files.sparkSession
    ship_package(spark)
    scratch_root(spark)
    plan = files.select("path", "size").mapInArrow(
        _plan_files_task(split_bytes, whole_if_stale),
        "path string, start_offset bigint, first boolean, split_raw_bytes bigint, "
        "own_blocks int, fault string",
    ).checkpoint(eager=True)
    planned = plan.where(F.col("fault").isNotNull()).select(
        "path", F.lit(None).cast("string").alias("line"), "fault"
    )
    splits = plan.where(F.col("fault").isNull())
    n = int(splits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = splits.repartition(n, "path", "start_offset").mapInArrow(
        _read_files_task, "path string, line string, fault string"
    )
    return planned.unionByName(read)
