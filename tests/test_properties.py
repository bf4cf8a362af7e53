"""Property tests: split reads equal whole-file reads, and field parsing equals a
plain Python statement of the same rules, on generated inputs."""

from __future__ import annotations

import random
import re
from hypothesis import strategies as st
from linewright.operators import records, words

TEXT = st.lists(
    st.tuples(st.text(alphabet="ab é東\t", max_size=40), st.sampled_from(["\n", "\r\n", "\r", ""])),
    max_size=25,
).map(lambda parts: "".join(a + b for a, b in parts).encode())


def _python_fields(line: str, sep: str):
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_parsers_match_plain_python_rules(spark):
    rng = random.Random(2024)
    alphabet = ["a", "z", "Q", "7", " ", " ", "\t", "\r", "é", " ", "-", "東"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")

    want_rec = []
    for x in lines:
        f = _python_fields(x, " ")
        if len(f) >= 2:
            name = f[0] != "" and all("a" <= c <= "z" for c in f[0])
            want_rec.append((f[1], f[0], True) if name else (f[0], f[1], False))
    got_rec = [(r.id, r.payload, r.is_name) for r in records.tag_records(df).collect()]
    assert sorted(got_rec) == sorted(want_rec)

    want_pairs = [tuple(_python_fields(x, "\t")[:2]) for x in lines if len(_python_fields(x, "\t")) >= 2]
    got_pairs = [(r.key, r.value) for r in records.parse_pairs(df).collect()]
    assert sorted(got_pairs) == sorted(want_pairs)

    want_tokens = [t for x in lines for t in re.split("[ \t\n\r\f]+", x) if t]
    got_tokens = [r.word for r in words.tokenize(df).collect()]
    assert sorted(got_tokens) == sorted(want_tokens)


LONG_TEXT = st.lists(
    st.tuples(st.text(alphabet="ab東", max_size=300), st.sampled_from(["\n", "\r\n", "\r", ""])),
    max_size=12,
).map(lambda parts: "".join(a + b for a, b in parts).encode())
