"""Removal of repeated passages against a search of every 50-byte string."""

from __future__ import annotations

import hashlib
import random

from linewright.llm.repeated_passages import remove_repeated_passages, summarise_repeats


def removed(rows):
    """``(doc_id, kept bytes, stretches)`` of each row by brute force."""
    smallest = {}
    key = lambda i: float("inf") if i is None else i
    for i, text, *_ in rows:
        raw = (text or "").encode()
        for at in range(len(raw) - 49):
            piece = raw[at : at + 50]
            smallest[piece] = min(key(i), smallest.get(piece, float("inf")))
    for i, text, *_ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if smallest[raw[at : at + 50]] < key(i):
                gone[at : at + 50] = b"\1" * 50
        stretches = [len(run) for run in bytes(gone).split(b"\0") if run]
        yield i, bytes(b for b, g in zip(raw, gone) if not g), stretches


def made_up_rows():
    rng = random.Random(13)
    letters = lambda n, of="abcdefgh é\n": "".join(rng.choice(of) for _ in range(n))
    passages = [letters(n) for n in (49, 50, 51, 60, 90, 200, 700)] + [letters(120, "日本語ab")]
    rows = []
    for i in range(300):
        parts = [rng.choice([letters(rng.randint(0, 90)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 30) :]]) for _ in range(rng.randint(0, 6))]
        rows.append((i * 7 % 1000, "".join(parts), "x"))
    rows += [(5000 + i, passages[6] + "end", "x") for i in range(200)]
    rows += [(-3, passages[5][20:], "x"), (None, passages[5], "x"), (None, passages[5], "x"), (2, None, "x"), (3, "", "x")]
    # Repeats within a document, and one id for several rows.
    rows += [(9001, "ab" * 400, "x"), (9002, "b" + "ab" * 300 + "c", "x"), (9003, "ab" * 24, "x"), (9004, "\0" * 300, "x")]
    rows += [(8000, own := letters(300), "x"), (8000, own, "x"), (8000, own + own, "x"), (8001, "é" + own[1:], "x")]
    rows += [(7000, letters(30_000) + passages[4] + letters(30_000), "x"), rows[10]]
    return rows


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    want = sorted(removed(rows), key=repr)
    for shard_bytes, bucket_bytes in ((1 << 30, 1 << 30), (12_000, 9_000)):
        got = remove_repeated_passages(docs, shard_bytes, bucket_bytes).collect()
        assert sorted(((r["doc_id"], bytes(r["kept"]), [s["length"] for s in r["removed"]]) for r in got), key=repr) == want


def test_summary_and_empty_table(spark):
    text = "a passage of more than fifty bytes that two of the documents share"
    got = summarise_repeats(spark.createDataFrame([(1, text), (2, "so: " + text + "!")], "doc_id int, text string"))
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [
        (1, len(text), 0, 0, hashlib.sha256(text.encode()).hexdigest()),
        (2, len(text) + 5, len(text), 1, hashlib.sha256(b"so: !").hexdigest()),
    ]
    assert summarise_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
