"""Reading a raw file store: plain, gzip and lzop text, block listings and audits.

A store is a DataFrame of files, ``path, size, modified_at, content`` -- the
shape of the ``store_files`` table, or a listing of a real folder from
:func:`linewright.sources.files.list_files` whose ``content`` is null, in which
case tasks open each file by path (seeking between block headers where only
headers are needed).  Plain
text is split into lines with built-in expressions.  Compressed files are
decoded inside Spark tasks by ``mapInArrow`` functions, one file at a time, so
the work spreads over the store's partitions and no file passes through the
driver.  Decoders report a fault per unreadable file instead of failing the job.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.formats import lzop
from linewright.formats.files import SeekableFile, read_bytes
from linewright.formats.lines import split_lines
from linewright.functions.text import text_lines
from linewright.session import ship_package

_BATCH_ROWS = 8192


# Path rules ----------------------------------------------------------------


def in_temporary(path: str | Column = "path") -> Column:
    """True when a folder named ``_temporary`` is part of the path."""
    p = F.col(path) if isinstance(path, str) else path
    return p.rlike("(^|/)_temporary/")


def file_name(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, "[^/]*\\z", 0)


def lzop_data_files(files: DataFrame) -> DataFrame:
    """``.lzo`` files outside ``_temporary`` folders."""
    return files.where(F.col("path").endswith(".lzo") & ~in_temporary())


def index_files(files: DataFrame) -> DataFrame:
    """Index files, keyed by the path of the file they index.

    Columns ``data_path, index_size, index_modified_at`` and ``index_content``;
    a ``.lzo.index.tmp`` leftover is not an index.
    """
    idx = files.where(F.col("path").endswith(".lzo.index"))
    return idx.select(
        F.expr("substring(path, 1, length(path) - 6)").alias("data_path"),
        F.col("size").alias("index_size"),
        F.col("modified_at").alias("index_modified_at"),
        F.col("content").alias("index_content"),
    )


# Task functions --------------------------------------------------------------


def _gunzip_members(data: bytes) -> bytes:
    """Concatenated text of every gzip member; raises ``ValueError`` if any is cut."""
    out = []
    rest = data
    while rest:
        d = zlib.decompressobj(31)
        try:
            out.append(d.decompress(rest))
            out.append(d.flush())
        except zlib.error as err:
            raise ValueError(str(err)) from err
        if not d.eof:
            raise ValueError("gzip stream ends early")
        rest = d.unused_data
    return b"".join(out)


def decode_file(path: str, kind: str, content: bytes) -> tuple[list[str], str | None]:
    """Lines of one file and its fault (``None`` when it reads in full).

    ``kind`` is ``gz``, ``lzo``, ``lzo_truncated`` (lzop read up to the last
    whole block of a cut file) or ``text``.
    """
    if kind == "gz":
        try:
            return split_lines(_gunzip_members(content)), None
        except ValueError:
            return [], "unreadable"
    if kind in ("lzo", "lzo_truncated"):
        v = lzop.verify(content, keep_blocks=True)
        if v.status == lzop.OK or (
            kind == "lzo_truncated" and v.status == lzop.TRUNCATED and v.header_ok
        ):
            return split_lines(b"".join(v.blocks)), None
        return [], v.status
    return split_lines(content), None


_LINE_SCHEMA = pa.schema([("path", pa.string()), ("line", pa.string()), ("fault", pa.string())])


def _decode_task(kind_of):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, lines, faults = [], [], []
        for batch in batches:
            cols = batch.to_pydict()
            for path, content in zip(cols["path"], cols["content"]):
                if content is None:
                    content = read_bytes(path)
                got, fault = decode_file(path, kind_of(path), content)
                if fault is not None:
                    paths.append(path)
                    lines.append(None)
                    faults.append(fault)
                for line in got:
                    paths.append(path)
                    lines.append(line)
                    faults.append(None)
                    if len(paths) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(paths, pa.string()), pa.array(lines, pa.string()),
                             pa.array(faults, pa.string())], schema=_LINE_SCHEMA)
                        paths, lines, faults = [], [], []
        if paths:
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(lines, pa.string()),
                 pa.array(faults, pa.string())], schema=_LINE_SCHEMA)

    return run


def _kind_by_name(path: str) -> str:
    if path.endswith(".lzo"):
        return "lzo"
    if path.endswith(".gz"):
        return "gz"
    return "text"


def decode_lines(files: DataFrame, kind: str | None = None) -> DataFrame:
    """``path, line, fault`` rows: one per line read, and one per unreadable file.

    ``kind`` forces a decoder for every file; by default it follows the name.
    Only ``path`` and ``content`` are sent to the Python tasks.
    """
    ship_package(files.sparkSession)
    kind_of = (lambda _p: kind) if kind else _kind_by_name
    return files.select("path", "content").mapInArrow(
        _decode_task(kind_of), "path string, line string, fault string"
    )


# Readers -------------------------------------------------------------------


def read_plain_lines(files: DataFrame) -> DataFrame:
    """Lines of ``.txt`` files outside ``_temporary``, split with built-in expressions."""
    txt = files.where(F.col("path").endswith(".txt") & ~in_temporary())
    return plain_lines(txt)


def plain_lines(files: DataFrame) -> DataFrame:
    """Lines of the given files read as UTF-8 text: ``path, line``.

    Files whose bytes are in the listing are split with built-in expressions;
    files listed without content are opened by path in Python tasks.
    """
    held = files.where(F.col("content").isNotNull()).select(
        "path", F.explode(text_lines("content")).alias("line")
    )
    by_path = lines_only(decode_lines(files.where(F.col("content").isNull()), "text"))
    return held.unionByName(by_path)


def read_gzip(files: DataFrame) -> DataFrame:
    """``path, line, fault`` for ``.gz`` files outside ``_temporary``; members concatenated."""
    gz = files.where(F.col("path").endswith(".gz") & ~in_temporary())
    return decode_lines(gz, "gz")


def read_lzop(files: DataFrame, truncated_ok: bool = False) -> DataFrame:
    """``path, line, fault`` for ``.lzo`` files outside ``_temporary``.

    A file reads in full when every block verifies and the footer is reached.
    With ``truncated_ok`` a cut file with a sound header gives the text of its
    whole, verified blocks.
    """
    return decode_lines(lzop_data_files(files), "lzo_truncated" if truncated_ok else "lzo")


def lines_only(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("fault").isNull()).select("path", "line")


def faults_only(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("fault").isNotNull()).select("path", "fault")


def mixed_data_files(files: DataFrame) -> DataFrame:
    """The text files of a mixed folder: no ``_temporary`` folders, names starting with ``_`` or indexes."""
    return files.where(
        ~in_temporary()
        & ~file_name().startswith("_")
        & ~F.col("path").endswith(".index")
        & ~F.col("path").endswith(".index.tmp")
    )


def read_mixed(files: DataFrame, ignore_non_lzo: bool = False) -> DataFrame:
    """Lines of a folder mixing lzop, gzip and plain files, each decoded by its name.

    Skips ``_temporary`` folders, names starting with ``_`` and index files;
    unreadable files give no rows.  With ``ignore_non_lzo`` only lzop files
    are read.
    """
    data = mixed_data_files(files)
    if ignore_non_lzo:
        data = data.where(F.col("path").endswith(".lzo"))
    # One scan: each file's content is read once and decoded by its name.
    return lines_only(decode_lines(data))


# Block walks and audits ----------------------------------------------------------

_WALK_SCHEMA = (
    "path string, header_status string, index_status string, "
    "offsets array<bigint>, raw_lens array<int>, stored_lens array<int>"
)


def _walk_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        out = {k: [] for k in ("path", "header_status", "index_status", "offsets", "raw_lens", "stored_lens")}
        for path, content in zip(cols["path"], cols["content"]):
            if content is None:
                with SeekableFile(path) as f:
                    w = lzop.walk_blocks(f)
            else:
                w = lzop.walk_blocks(content)
            out["path"].append(path)
            out["header_status"].append(w.header.status)
            out["index_status"].append(w.index_status)
            out["offsets"].append(w.offsets)
            out["raw_lens"].append(w.raw_lens)
            out["stored_lens"].append(w.stored_lens)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema([
                ("path", pa.string()), ("header_status", pa.string()), ("index_status", pa.string()),
                ("offsets", pa.list_(pa.int64())), ("raw_lens", pa.list_(pa.int32())),
                ("stored_lens", pa.list_(pa.int32())),
            ]),
        )


def walk_lzop(files: DataFrame) -> DataFrame:
    """Per file: header status, index status and the listed blocks, as arrays."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_walk_task, _WALK_SCHEMA)


def index_content(offsets: str) -> Column:
    """The bytes of an index listing these block offsets, each as 8 big-endian bytes."""
    return F.unhex(F.concat_ws("", F.transform(offsets, lambda o: F.lpad(F.hex(o), 16, "0"))))


def lzop_blocks(files: DataFrame) -> DataFrame:
    """One row per listed block: ``path, block_no, offset, raw_len, stored_len``.

    Files outside ``_temporary`` whose header is unreadable give no rows.
    """
    walks = walk_lzop(lzop_data_files(files)).where(F.col("header_status") == lzop.OK)
    blocks = walks.select(
        "path",
        F.posexplode(F.arrays_zip("offsets", "raw_lens", "stored_lens")).alias("block_no", "b"),
    )
    return blocks.select(
        "path",
        F.col("block_no").cast("int").alias("block_no"),
        F.col("b.offsets").alias("offset"),
        F.col("b.raw_lens").alias("raw_len"),
        F.col("b.stored_lens").alias("stored_len"),
    )


_VERIFY_SCHEMA = pa.schema(
    [("path", pa.string()), ("status", pa.string()), ("n_blocks", pa.int32()), ("raw_bytes", pa.int64())]
)


def _verify_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        out = {"path": [], "status": [], "n_blocks": [], "raw_bytes": []}
        for path, content in zip(cols["path"], cols["content"]):
            if content is None:
                # Block by block, so a large file is never held whole.
                with SeekableFile(path) as f:
                    v = lzop.verify(f)
            else:
                v = lzop.verify(content)
            out["path"].append(path)
            out["status"].append(v.status)
            out["n_blocks"].append(v.n_blocks)
            out["raw_bytes"].append(v.raw_bytes)
        yield pa.RecordBatch.from_pydict(out, schema=_VERIFY_SCHEMA)


def verify_lzop(files: DataFrame) -> DataFrame:
    """Audit every ``.lzo`` path: ``path, status, n_blocks, raw_bytes``."""
    ship_package(files.sparkSession)
    lzo = files.where(F.col("path").endswith(".lzo")).select("path", "content")
    return lzo.mapInArrow(_verify_task, "path string, status string, n_blocks int, raw_bytes bigint")
