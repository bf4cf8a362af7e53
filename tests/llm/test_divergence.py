"""Distances between sources against a plain count of every term of every document."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from linewright.llm.divergence import compare_sources

LOWER = {i: i + 32 for i in range(65, 91)}


def compared(rows):
    """The same table by brute force."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        occurrences[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 30]
        groups = {s: c for (g, s), c in occurrences.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        share, all_shares = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s in groups:
            pair = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in groups if o != s]
            term = [(t, share[s][t] - all_shares[t]) for t in kept if groups[s][t] and share[s][t] > all_shares[t]]
            for part, items, most in (("pair", pair, None), ("term", term, 50)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(items[:most], 1)]
    return sorted(out)


def test_matches_plain_counts(spark):
    # Invented words whose forms differ in case and punctuation, so that a term comes from many chunks.
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    form = lambda w: rng.choice([w, w, w.upper(), w + ",", f"({w})", f"{w}-{rng.choice(words)}", f"{w}{rng.randint(0, 99)}{w}"])
    rows = []
    for i in range(900):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["web", "web", "books", "", None, "forum"])
        own = words[len(source or "") * 20 :]
        text = rng.choice(" \n\x0b").join(form(own[int(len(own) * rng.random() ** 2)]) for _ in range(rng.randint(0, 40)))
        rows.append((text, lang, source, i, "x"))
    rows += [rows[3]] * 40 + [(None, "en", "void", 1, "x"), ("12 34 ?", "xx", "a", 1, "x"), ("", "xx", "b", 1, "x")]
    rows += [(" ".join(words) * 30, "de", "long", 2, "x")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, doc_id long, term string").repartition(6)
    got = sorted(tuple(r) for r in compare_sources(docs).collect())
    assert got == compared(rows)
    assert ("xx", "a", "pair", "b", 0, 1) in got


def test_empty_table(spark):
    got = compare_sources(spark.createDataFrame([], "doc_id long, text string, lang string, source string"))
    assert got.collect() == []
    assert got.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
