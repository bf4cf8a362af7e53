"""Parsing, joining and sorting on small hand-made inputs, including malformed lines."""

from __future__ import annotations

import random

import pytest

from linewright.operators import  records, typos, words


def lines_df(spark, lines, source="in"):
    rows = [(source, i, ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "source string, line_id long, line string")


# Name and price lines made up for the tests.
NAMES = ["kettle 7", "lantern 21", "hammock 30"]
PRICES = ["7 64", "21 318", "7 59", "30 940", "21 305", "30 87", "7 6", "30 871"]


def sample_records(spark):
    return records.tag_records(lines_df(spark, NAMES + PRICES), keep=["source", "line_id"])


# Made-up dirty input: two names for one id, an id without a name, a capitalised name.
DIRTY = ["pen 1", "1 9", "1 10", "1 10", "2 30", "2 40", "cap 3", "hat 3", "3 5", "mug 4", "Lamp 5", "5 7"]


def test_tag_records_rules(spark):
    df = lines_df(spark, ["", "pen", "pen 1 extra", "12 450 ", "12  450", "Lamp 5", "quorlamé 5", "0005 9", "a\t1"])
    got = [(r.id, r.payload, r.is_name) for r in records.tag_records(df).collect()]
    assert got == [("1", "pen", True), ("12", "450", False), ("12", "", False), ("Lamp", "5", False),
                   ("quorlamé", "5", False), ("0005", "9", False)]
    bad = [r.line for r in records.rejected_record_lines(df).collect()]
    assert bad == ["", "pen", "a\t1"]


def test_tag_records_can_fail_on_malformed(spark):
    df = lines_df(spark, ["pen 1", "pen"])
    with pytest.raises(Exception):
        records.tag_records(df, on_malformed="fail").collect()


def test_parse_pairs_rules(spark):
    df = lines_df(spark, ["", "a", "\t", "a\t", "a\t\t", "a\t\tb", "\tb", "a\tb\tc", "k\tv\r", " k \t v "])
    got = [(r.key, r.value) for r in records.parse_pairs(df).collect()]
    assert got == [("a", ""), ("", "b"), ("a", "b"), ("k", "v\r"), (" k ", " v ")]
    assert [r.line for r in records.rejected_pair_lines(df).collect()] == ["", "a", "\t", "a\t", "a\t\t"]


def test_tokenize_delimiters(spark):
    # Vertical tab, no-break space, U+2028 and a zero-width space are token characters.
    df = lines_df(spark, ["a\x0bb", "a b", "Cat cat cat.", "  \t ", "", "x y z​w", "p\fq\rr\ns"])
    got = [r.word for r in words.tokenize(df).collect()]
    assert got == ["a\x0bb", "a b", "Cat", "cat", "cat.", "x y", "z​w", "p", "q", "r", "s"]


def test_line_offset_gaps_find_lost_lines(spark):
    import datetime as dt

    from linewright.operators import deliveries

    t = dt.datetime(2026, 3, 2)
    # Made-up delivery of "ab", "é", "x", "z" with the line "x" lost, and a complete one.
    rows = [("/f", t, 0, "ab"), ("/f", t, 3, "é"), ("/f", t, 8, "z"),
            ("/g", t, 0, "q"), ("/g", t, 2, "r\r")]
    df = spark.createDataFrame(rows, "path string, landed_at timestamp, byte_offset long, line string")
    got = [(r.path, r.byte_offset, r.next_offset) for r in deliveries.line_offset_gaps(df).collect()]
    assert got == [("/f", 3, 6)]


def test_join_job_writes_ordered_tsv_and_refuses_existing_folder(spark, scratch):
    import glob
    import os

    from line_helpers import data_dir
    from linewright.plans import line_jobs

    out = os.path.join(scratch, "join")
    ranked = line_jobs.name_price_join_job(spark, data_dir("sf0.001"), out_dir=out)
    written = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8", newline="\n") as f:
            written += [tuple(line.rstrip("\n").split("\t", 1)) for line in f]
    by_pos = [(r.name, r.price) for r in ranked.orderBy("pos").collect()]
    assert written == by_pos and written
    with pytest.raises(Exception):
        line_jobs.name_price_join_job(spark, data_dir("sf0.001"), out_dir=out)


def test_null_lines_are_rejected_not_lost(spark):
    df = spark.createDataFrame([(0, "pen 1"), (1, None), (2, "a\tb")], "line_id long, line string")
    assert records.tag_records(df).count() == 1
    assert [r.line_id for r in records.rejected_record_lines(df).collect()] == [1, 2]
    assert records.parse_pairs(df).count() == 1
    assert [r.line_id for r in records.rejected_pair_lines(df).collect()] == [0, 1]


def _brute_group_reports(rows):
    """Plain-Python per-name counts and price stats over ``(id, payload, is_name)`` rows."""
    from collections import Counter

    names = Counter((i, p) for i, p, n in rows if n)
    prices = {}
    for i, p, n in rows:
        if not n:
            prices.setdefault(i, []).append(p)
    counts, stats = set(), set()
    for (i, name), k in names.items():
        if i not in prices:
            continue
        ps = prices[i]
        nums = [int(p) for p in ps if p.isascii() and p.isdigit()]
        counts.add((i, name, k * len(ps)))
        stats.add((i, name, k, len(ps), len(nums), *(str(f(nums)) if nums else None for f in (min, max))))
    return counts, stats


def test_ids_one_edit_apart(spark):
    # Made-up ids, every one of up to four characters from a small alphabet, some beyond the first plane.
    rng = random.Random(9)
    ids = ["".join(rng.choice("12é𝟙") for _ in range(rng.randint(0, 4))) for _ in range(400)]
    ids = sorted({*ids, "", "7" * 3000, "7" * 2999, "7" * 2998 + "8"})
    left, right = ids[::2], ids[1::2]

    def edits(text):
        for i in range(len(text) + 1):
            yield text[:i] + text[i + 1 :]
            for c in "12é𝟙78":
                yield text[:i] + c + text[i:]
                yield text[:i] + c + text[i + 1 :]

    df = lambda values: spark.createDataFrame([(v,) for v in values], "id string")
    got = typos.one_edit_apart(df(left), df(right)).collect()
    assert sorted(map(tuple, got)) == sorted({(a, b) for a in left for b in set(edits(a)) - {a} if b in right})
