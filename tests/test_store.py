"""Store readers, index jobs and writers on a small hand-built file store.

Every file below is made up for the tests, including the damaged ones.
"""

from __future__ import annotations

import datetime as dt
import glob
import re
from collections import Counter
import gzip
import os
import struct

import pytest

from line_helpers import data_dir
from linewright.formats import lzop
from linewright.plans import index_jobs, store_jobs
from linewright.sinks import compressed
from linewright.sources import store
from test_lzop_format import TEXT, header, lzop_file

T0 = dt.datetime(2026, 3, 1)


def _store(spark, files):
    rows = [(p, len(c), T0 + dt.timedelta(hours=h), c) for p, c, h in files]
    return spark.createDataFrame(rows, "path string, size long, modified_at timestamp, content binary")


@pytest.fixture(scope="module")
def files(spark):
    ok = lzop_file(TEXT, 50)
    ok_index = lzop.index_bytes(lzop.walk_blocks(ok).offsets)
    two = lzop_file(b"k1\tv1\nk2\tv2\r\n", 4)
    cut = lzop_file(TEXT, 50)[:200]
    gz_cut = gzip.compress(b"lost\n")[:-6]
    return _store(
        spark,
        [
            ("/s/a/plain.txt", bytes([0xEF, 0xBB, 0xBF]) + b"a\rb\r\nc\n\nd", 1),
            ("/s/a/two.gz", gzip.compress(b"x\ny\n") + gzip.compress(b"z"), 1),
            ("/s/a/cut.gz", gz_cut, 1),
            ("/s/a/ok.lzo", ok, 2),
            ("/s/a/ok.lzo.index", ok_index, 3),
            ("/s/a/two.lzo", two, 2),
            ("/s/a/two.lzo.index", b"", 3),
            ("/s/a/cut.lzo", cut, 2),
            ("/s/a/bad.lzo", b"\x89LZX" + ok[4:], 2),
            ("/s/a/stale.lzo", ok, 4),
            ("/s/a/stale.lzo.index", lzop.index_bytes([38, 99]), 3),
            ("/s/a/odd.lzo", ok, 2),
            ("/s/a/odd.lzo.index", b"\0" * 12, 3),
            ("/s/a/none.lzo", header() + b"\0\0\0\0", 2),
            ("/s/a/none.lzo.index.tmp", b"\0" * 8, 2),
            ("/s/_temporary/0/t.lzo", ok, 2),
            ("/s/a/_SUCCESS", b"", 5),
        ],
    )


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_plain_lines(files):
    got = [r.line for r in store.read_plain_lines(files).collect()]
    assert got == ["a", "b", "c", "", "d"]


def test_gzip_members_and_unreadable(files):
    decoded = store.read_gzip(files)
    assert _pairs(store.lines_only(decoded), "path", "line") == [
        ("/s/a/two.gz", "x"), ("/s/a/two.gz", "y"), ("/s/a/two.gz", "z")]
    assert _pairs(store.faults_only(decoded), "path") == [("/s/a/cut.gz",)]


def test_mixed_folder_skips_indexes_markers_and_temporary(files):
    got = {r.path for r in store.read_mixed(files).collect()}
    assert got == {"/s/a/plain.txt", "/s/a/two.gz", "/s/a/ok.lzo", "/s/a/two.lzo",
                   "/s/a/stale.lzo", "/s/a/odd.lzo"}
    only_lzo = {r.path for r in store.read_mixed(files, ignore_non_lzo=True).collect()}
    assert only_lzo == {"/s/a/ok.lzo", "/s/a/two.lzo", "/s/a/stale.lzo", "/s/a/odd.lzo"}


def test_find_unindexed(files):
    got = {r.path for r in store_jobs.find_unindexed_files(files).collect()}
    assert got == {"/s/a/two.lzo", "/s/a/cut.lzo", "/s/a/bad.lzo", "/s/a/none.lzo"}


def test_blocks_and_freshness(files):
    blocks = store.lzop_blocks(files).where("path = '/s/a/ok.lzo'").orderBy("block_no").collect()
    assert [b.offset for b in blocks] == lzop.walk_blocks(lzop_file(TEXT, 50)).offsets
    fresh = {r.path: (r.entries, r.blocks, r.state, r.index_older) for r in store_jobs.index_freshness_of(files).collect()}
    n = len(blocks)
    assert fresh == {
        "/s/a/ok.lzo": (n, n, "match", False),
        "/s/a/stale.lzo": (2, n, "stale", True),
        "/s/a/odd.lzo": (1, n, "malformed", False),
    }


def test_audit_summary_counts_every_lzo(files):
    rows = {(r.status, r.index_state): r.files for r in store_jobs.audit_summary_of(files).collect()}
    assert rows[("ok", "present")] == 3
    assert rows[("ok", "empty")] == 1
    assert rows[("ok", "none")] == 2
    assert rows[("truncated", "none")] == 1 and rows[("bad_magic", "none")] == 1


def test_index_job_is_idempotent(spark, files, scratch):
    root = os.path.join(scratch, "idx")
    first = index_jobs.index_files(files, root, os.path.join(scratch, "r1"))
    got = {r.path: (r.status, r.n_blocks) for r in first.statuses.collect()}
    assert got == {"/s/a/two.lzo": ("indexed", 4), "/s/a/cut.lzo": ("truncated", 2),
                   "/s/a/bad.lzo": ("failed", None), "/s/a/none.lzo": ("empty", 0)}
    assert first.failed == 1 and first.written == 2
    written = root + "/s/a/two.lzo.index"
    assert lzop.parse_index(open(written, "rb").read()) == lzop.walk_blocks(
        lzop_file(b"k1\tv1\nk2\tv2\r\n", 4)).offsets
    again = index_jobs.index_files(files, root, os.path.join(scratch, "r2"))
    assert {r.path for r in again.statuses.collect()} == {"/s/a/bad.lzo", "/s/a/none.lzo"}
    assert again.written == 0
    with pytest.raises(index_jobs.IndexRunFailed):
        index_jobs.index_files(files, root, os.path.join(scratch, "r3"), fail_on_error=True)


def test_index_job_replaces_leftover_but_not_an_index(spark, files, scratch):
    root = os.path.join(scratch, "idx")
    os.makedirs(root + "/s/a")
    open(root + "/s/a/two.lzo.index.tmp", "wb").write(b"garbage")
    keep = lzop.index_bytes([1, 2, 3])
    open(root + "/s/a/cut.lzo.index", "wb").write(keep)
    run = index_jobs.index_files(files, root, os.path.join(scratch, "r"))
    assert "/s/a/cut.lzo" not in {r.path for r in run.statuses.collect()}
    assert open(root + "/s/a/cut.lzo.index", "rb").read() == keep
    assert not os.path.exists(root + "/s/a/two.lzo.index.tmp")
    assert os.path.getsize(root + "/s/a/two.lzo.index") == 32


def test_lzop_writer_round_trip_and_index(spark, scratch):
    # Made-up lines: tabs, non-ASCII text, empty lines and repeats.
    lines = [f"k{i % 7}\tv{i}" if i % 5 else "" for i in range(30000)] + ["é東\t𝔅", "x"] * 3
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    out = os.path.join(scratch, "w")
    indexed = compressed.write_lzop_indexed(df, out)
    back = [r.line for r in compressed.read_codec_text(spark, out, ".lzo").collect()]
    assert sorted(back) == sorted(lines)
    for f in glob.glob(out + "/*.lzo"):
        data = open(f, "rb").read()
        v = lzop.verify(data, keep_blocks=True)
        assert v.status == "ok"
        assert all(len(b) <= lzop.RAW_BLOCK_BYTES for b in v.blocks)
        assert lzop.parse_index(open(f + ".index", "rb").read()) == lzop.walk_blocks(data).offsets
    assert indexed.count() == len(glob.glob(out + "/*.lzo"))


def test_lzo_deflate_and_sequence_file(spark, scratch):
    df = spark.createDataFrame([("a",), ("",), ("b\tc",), ("a",)], "line string")
    out = os.path.join(scratch, "d")
    compressed.write_lzo_deflate(df, out)
    assert glob.glob(out + "/*.lzo_deflate")
    assert sorted(r.line for r in compressed.read_codec_text(spark, out, ".lzo_deflate").collect()) == ["", "a", "a", "b\tc"]
    pairs = spark.createDataFrame([(3, "café"), (1, "x" * 5000), (3, "b")], "key int, value string")
    seq = os.path.join(scratch, "seq")
    compressed.write_sequence_file(pairs, seq, "key", "value")
    head = open(sorted(glob.glob(seq + "/part-*"))[0], "rb").read(200)
    assert head.startswith(b"SEQ") and b"io.airlift.compress.lzo.LzoCodec" in head
    back = compressed.read_sequence_file(spark, seq, "key int, value string")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pairs.collect()))


def test_header_struct_is_38_bytes():
    assert len(header()) == 38 and struct.unpack(">H", header()[9:11])[0] == 0x1010


def test_read_lines_with_offsets(spark, scratch):
    path = os.path.join(scratch, "t.txt")
    with open(path, "wb") as f:
        f.write(b"ab\ncd\r\nef")
    got = [(r.offset, r.line) for r in folder_lines(spark, path).orderBy("offset").collect()]
    assert got == [(0, "ab"), (3, "cd"), (7, "ef")]


def folder_lines(spark, path):
    from linewright.sources import files as folder_files

    return folder_files.read_lines(spark, path, offsets=True)


def test_transcode_gzip_folder(spark, scratch):
    from linewright.plans.transcode_jobs import transcode_gzip_to_lzop

    src = os.path.join(scratch, "gz")
    os.makedirs(src)
    want = []
    for i in range(3):
        text = "".join(f"f{i} line {j}\n" for j in range(500))
        want += text.splitlines()
        with open(os.path.join(src, f"p{i}.gz"), "wb") as f:
            f.write(gzip.compress(text.encode()))
    dst = os.path.join(scratch, "lz")
    statuses = transcode_gzip_to_lzop(spark, src, dst, index=True)
    assert {r.status for r in statuses.collect()} == {"indexed"}
    back = compressed.read_codec_text(spark, dst, ".lzo").collect()
    assert sorted(r.line for r in back) == sorted(want)


def test_mixed_folder_of_files(spark, scratch):
    from linewright.sources import files as folder_files

    root = os.path.join(scratch, "mixed")
    os.makedirs(root)
    lz = os.path.join(root, "lz")
    compressed.write_lzop_indexed(spark.createDataFrame([("l1",), ("l2",)], "line string"), lz)
    with open(os.path.join(root, "a.gz"), "wb") as f:
        f.write(gzip.compress(b"g1\ng2\n"))
    with open(os.path.join(root, "b.txt"), "wb") as f:
        f.write(b"t1\r\nt2")
    got = sorted(r.line for r in folder_files.read_mixed_files(spark, root, ignore_non_lzo=False).collect())
    assert got == ["g1", "g2", "l1", "l2", "t1", "t2"]
    only = sorted(r.line for r in folder_files.read_mixed_files(spark, root).collect())
    assert only == ["l1", "l2"]


def test_gzip_to_indexed_lzop_and_block_stats(spark, files, scratch):
    from linewright.plans import transcode_jobs

    folder = data_dir("sf0.01")
    out = os.path.join(scratch, "gz2lz")
    written = transcode_jobs.gzip_to_indexed_lzop(spark, folder, out).collect()
    gz_lines = store_jobs.read_gzip_lines(spark, folder).count()
    assert sum(r.n_lines for r in written) == gz_lines
    for r in written:
        local = r.path.removeprefix("file:")
        data = open(local, "rb").read()
        assert lzop.verify(data).status == "ok"
        offsets = lzop.parse_index(open(local + ".index", "rb").read())
        assert offsets == lzop.walk_blocks(data).offsets and len(offsets) == r.n_blocks

    stats = {r.path: r for r in store_jobs.block_stats_of(files).collect()}
    ok = stats["/s/a/ok.lzo"]
    assert (ok.n_blocks, ok.raw_bytes, ok.stored_bytes) == (len(lzop.walk_blocks(lzop_file(TEXT, 50)).offsets), len(TEXT), len(TEXT))
    assert ok.ratio == ok.size / ok.raw_bytes
    assert "/s/a/bad.lzo" not in stats and "/s/_temporary/0/t.lzo" not in stats


def test_store_order_pairs_and_word_ranking_at_sf001(spark):
    folder = data_dir("sf0.01")
    lines = (
        [r.line for r in store_jobs.read_plain_lines(spark, folder).collect()]
        + [r.line for r in store_jobs.read_gzip_lines(spark, folder).collect()]
        + [r.line for r in store_jobs.read_lzop_lines(spark, folder).collect()]
    )
    pairs = []
    for line in lines:
        f = line.rstrip("\t").split("\t")
        if len(f) >= 2:
            pairs.append((f[0], f[1]))
    got = sorted(store_jobs.store_order_pairs(spark, folder).collect(), key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(1, len(got) + 1))
    assert sorted((r.key, r.value) for r in got) == sorted(pairs)
    for a, b in zip(got, got[1:]):
        ka, kb = a.key.encode(), b.key.encode()
        assert ka > kb or (ka == kb and a.value.encode() <= b.value.encode())

    lzo_lines = [r.line for r in store_jobs.read_lzop_lines(spark, folder).collect()]
    counts = Counter(t for ln in lzo_lines for t in re.split("[ \t\n\r\f]+", ln) if t)
    ranked = sorted(store_jobs.lzop_word_count_desc(spark, folder).collect(), key=lambda r: r.pos)
    assert {r.word: r.cnt for r in ranked} == dict(counts)
    assert [(r.cnt, r.word) for r in ranked] == sorted(((c, w) for w, c in counts.items()),
                                                      key=lambda cw: (-cw[0], cw[1].encode()))


def test_listed_indexes_lead_back_to_their_data_files(spark):
    rows = [("file:/idx/raw/a.lzo.index",), ("file:///idx/raw/a.lzo.index",), ("hdfs://name:8020/idx/raw/a.lzo.index",), ("/idx/raw/a.lzo.index",)]
    df = spark.createDataFrame(rows, "path string")
    assert {r.path for r in df.select(index_jobs.data_file(df.path, "/idx").alias("path")).collect()} == {"/raw/a.lzo"}
    assert df.select(index_jobs.data_file(df.path, "/").alias("path")).first().path == "/idx/raw/a.lzo"


def test_indexing_beside_the_files_ends_after_a_round_without_news(spark, scratch):
    from linewright.sources import files as folder_files

    # A made-up one-line file written by the lzop writer, listed once as a table row.
    folder = os.path.join(scratch, "lzop")
    compressed.write_lzop(spark.createDataFrame([("a line",)], "line string").coalesce(1), folder)
    listed = folder_files.list_files(spark, folder, glob="*.lzo").select("path", "size", "modified_at", "content")
    tables = os.path.join(scratch, "tables")
    listed.write.parquet(os.path.join(tables, "store_files.parquet"))
    got = index_jobs.index_until_complete(spark, tables, index_root="").collect()
    assert [(r.status, r["round"]) for r in got] == [("indexed", 1)]


def _compressed_file(spark, folder):
    """A made-up file of compressible lines in one compressed block or more."""
    lines = [f"row {i} " + "abc" * (i % 40) for i in range(9000)]
    compressed.write_lzop(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1), folder)
    (f,) = glob.glob(folder + "/*.lzo")
    return open(f, "rb").read(), lines


def test_folder_index_run_reports_hidden_and_empty_files(spark, scratch):
    root = os.path.join(scratch, "tree")
    ok = lzop_file(TEXT, 50)
    # Made-up files: a hidden one, an empty one, one with an index and one being written.
    made = {"a/x.lzo": ok, "a/_y.lzo": ok, ".z/w.lzo": b"", "a/b/done.lzo": ok, "a/b/done.lzo.index": b"12345678",
            "_temporary/t.lzo": ok, "a/note.txt": b"text"}
    for name, content in made.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)
    n = len(lzop.walk_blocks(ok).offsets)
    got = {r.path.removeprefix(root + "/"): (r.status, r.n_blocks) for r in index_jobs.index_lzop_folder_job(spark, root).collect()}
    assert got == {"a/x.lzo": ("indexed", n), "a/_y.lzo": ("indexed", n), ".z/w.lzo": ("failed", None)}
    assert open(os.path.join(root, "a/b/done.lzo.index"), "rb").read() == b"12345678"
    assert [r.status for r in index_jobs.index_lzop_folder_job(spark, root).collect()] == ["failed"]
