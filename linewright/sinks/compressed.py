"""Writing text as lzop (with block indexes), as headerless LZO block streams,
and typed pairs as LZO-compressed SequenceFiles.

Compression runs in the JVM through the pure-Java LZO codecs bundled with
Spark, passed as per-write options, so no native library or session setup is
needed.  Indexes for written lzop files are built by walking the committed
files' block headers in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.session import LZO_CODEC, LZOP_CODEC, codec_options, scratch_root, ship_package

LZOP_SUFFIX = ".lzo"
LZO_DEFLATE_SUFFIX = ".lzo_deflate"


def write_lzop(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write one text line per row as lzop files (``part-*.lzo``); fails if ``path`` exists.

    Blocks hold at most 245,693 raw bytes; a block that does not shrink is
    stored raw.
    """
    (
        lines.select(F.col(col).alias("value"))
        .write.options(**codec_options())
        .option("compression", LZOP_CODEC)
        .mode("errorifexists")
        .text(path)
    )


def write_lzo_deflate(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write one text line per row as LZO block streams (``part-*.lzo_deflate``)."""
    (
        lines.select(F.col(col).alias("value"))
        .write.options(**codec_options())
        .option("compression", LZO_CODEC)
        .mode("errorifexists")
        .text(path)
    )


def read_codec_text(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Lines of the ``*<suffix>`` files under ``path``, decoded by the JVM codec.

    ``path, line`` rows; index files beside the data are never read.
    """
    return (
        spark.read.options(**codec_options())
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )


def _index_written_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from linewright.formats import files as fsx
    from linewright.formats import lzop

    schema = pa.schema([("path", pa.string()), ("status", pa.string()), ("n_blocks", pa.int32())])
    for batch in batches:
        out = {"path": [], "status": [], "n_blocks": []}
        for uri in batch.column(0).to_pylist():
            fs, local = fsx.resolve(uri)
            with fs.open_input_file(local) as f:
                walk = lzop.walk_blocks(lzop.FileBytes(f, f.size()))
            if walk.offsets:
                fsx.publish(fs, local + ".index", lzop.index_bytes(walk.offsets), overwrite=True)
            out["path"].append(uri)
            out["status"].append(walk.index_status)
            out["n_blocks"].append(len(walk.offsets))
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def index_lzop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Write ``<file>.index`` beside every ``.lzo`` file under ``path``.

    Files are listed without reading them; each task opens its files and
    seeks from block header to block header.  Returns ``path, status,
    n_blocks`` per file, computed eagerly.
    """
    ship_package(spark)
    scratch_root(spark)
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{LZOP_SUFFIX}")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
    n = max(1, min(listed.count(), spark.sparkContext.defaultParallelism))
    return listed.repartition(n).mapInArrow(
        _index_written_task, "path string, status string, n_blocks int"
    ).checkpoint(eager=True)


def write_lzop_indexed(lines: DataFrame, path: str, col: str = "line") -> DataFrame:
    """:func:`write_lzop`, then an index beside each finished file.

    An index is published only after its file is committed, so no index exists
    without its file.
    """
    write_lzop(lines, path, col)
    return index_lzop_folder(lines.sparkSession, path)


# SequenceFiles ---------------------------------------------------------------

_WRITABLES = {
    "int": "org.apache.hadoop.io.IntWritable",
    "bigint": "org.apache.hadoop.io.LongWritable",
    "string": "org.apache.hadoop.io.Text",
}


def _hadoop_conf(block: bool) -> dict[str, str]:
    conf = dict(codec_options())
    if block:
        conf["mapreduce.output.fileoutputformat.compress.type"] = "BLOCK"
        conf["mapred.output.compression.type"] = "BLOCK"
    return conf


def write_sequence_file(
    df: DataFrame, path: str, key: str, value: str, codec: str | None = LZO_CODEC
) -> None:
    """Store ``(key, value)`` pairs as a SequenceFile, block-compressed with ``codec``.

    Key and value types follow the columns (``int``, ``bigint`` or ``string``),
    so a later job reads them back typed.
    """
    types = dict(df.dtypes)
    pairs = df.select(key, value).rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass=_WRITABLES[types[key]],
        valueClass=_WRITABLES[types[value]],
        conf={
            **_hadoop_conf(codec is not None),
            **(
                {
                    "mapreduce.output.fileoutputformat.compress": "true",
                    "mapreduce.output.fileoutputformat.compress.codec": codec,
                }
                if codec
                else {}
            ),
        },
    )


def read_sequence_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a SequenceFile of ``(key, value)`` pairs into a DataFrame with ``schema``."""
    rdd = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat",
        "org.apache.hadoop.io.Writable",
        "org.apache.hadoop.io.Writable",
        conf=codec_options(),
    )
    return spark.createDataFrame(rdd, schema)
