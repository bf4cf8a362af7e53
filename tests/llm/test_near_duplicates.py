"""Near-duplicate groups against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

from linewright.llm.components import connected_components
from linewright.llm.near_duplicates import drop_near_duplicates, near_duplicates
from linewright.llm.shingles import shingle_set, word_hashes

SCHEMA = "doc_id long, text string, band string, component string"


def word_sets(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    sets = {i: word_sets(t) for i, t, *_ in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_groups_match_all_pairs(spark):
    # Invented words; copies with up to a third of their words changed form chains.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = [(0, None), (1, ""), (2, " \n "), (3, "One two"), (4, "one TWO"), (5, "É b"), (6, "é b"), (7, "a b c d e f")]
    for _ in range(12):
        text = [word() for _ in range(rng.randint(20, 150))]
        for _ in range(6):
            copy = [word() if rng.random() < rng.choice([0, 0.01, 0.05]) else w for w in text]
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = near_duplicates(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in got if r.kept)


def test_repeated_and_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "A b")], "doc_id long, text string")
    got = sorted(near_duplicates(df).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, None, True)]
    assert [(r.doc_id, r.component_id) for r in got if r.doc_id] == [(1, 1), (1, 1), (2, 1)]
    assert drop_near_duplicates(df).count() == 2
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i + 1, i) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
    assert len(got) == 62


def test_word_hashes_follow_the_words():
    a, b, c, d = word_hashes("Ab é\x0bab \x85")
    assert a == c and len({int(a), int(b), int(d)}) == 3
    assert len(shingle_set("x " * 100)) == 1
