"""Stretches of a text that repeat themselves word by word, over and over.

A run is a stretch of consecutive words in which words ``period`` apart are identical,
for the smallest such period, that holds at least four periods and six words and that no
neighbouring word extends.  Every word of a run therefore occurs in it at least four
times.  That is used first: words that occur less often in their document split it, words
that occur less often in a part split the part, and so on until nothing splits.  Little
of ordinary prose is left.  What is left is compared with itself at every possible lag.

Words are runs of anything but space, tab, LF, VT, FF and CR; case and punctuation count.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.llm.batches import text_parts
from linewright.session import ship_package

#: Periods that a run holds at least, and words.
LEAST_PERIODS = 4
LEAST_WORDS = 6

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "array<struct<start: long, length: long, period: long>>"


def frequent_segments(words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of the parts in which every word occurs four times or more.

    ``words`` are the numbers of the words of many documents, one after another, and
    ``starts`` the places where a document begins.  Only parts that were split are
    looked at again.
    """
    place = np.arange(len(words))
    part = np.zeros(len(words), np.int64)
    part[starts[starts < len(words)]] = 1
    part = np.cumsum(part)
    found = []
    while len(place):
        _, same, counts = np.unique(part * (words.max() + 1) + words[place], return_inverse=True, return_counts=True)
        is_rare = counts[same] < LEAST_PERIODS
        was_split = np.bincount(part, is_rare) > 0
        whole = ~was_split[part]
        found.append((place[whole], part[whole]))
        left = ~whole & ~is_rare
        place, part = place[left], part[left]
        part = np.cumsum(np.diff(place, prepend=-1) + np.diff(part, prepend=-1) > 1)
        long_enough = np.bincount(part)[part] >= LEAST_WORDS if len(part) else np.zeros(0, bool)
        place, part = place[long_enough], part[long_enough]
    segments = []
    for place, part in found:
        first = np.flatnonzero(np.diff(part, prepend=-1))
        segments += zip(place[first].tolist(), (place[np.append(first[1:], len(place)) - 1] + 1).tolist() if len(first) else [])
    return sorted(s for s in segments if s[1] - s[0] >= LEAST_WORDS)


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of ``a`` and ``b`` agree."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        differ = a[done : done + step][: most - done] != b[done : done + step][: most - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return most


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in one segment.

    At lag ``q`` the segment is cut into blocks of ``q`` words.  A run of that period holds
    three whole blocks at least, which are equal; blocks are compared by hashes, so a lag
    costs one step per block and all lags together about ``n log n``.  Where three blocks
    agree, the words themselves decide how far the run reaches.
    """
    n = len(words)
    values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    powers = np.cumprod(np.full(n + 1, _BASE, np.uint64))
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:n], dtype=np.uint64)])
    found: dict[int, list[tuple[int, int]]] = {}  # runs by period, as (start, end) in order
    for q in range(1, n // LEAST_PERIODS + 1):
        # Most lags have few blocks, for which np.diff would take longer than all the rest.
        edges = summed[::q]
        blocks = edges[1:] - edges[:-1]
        same = blocks[:-1] * powers[q - 1] == blocks[1:]
        starts = (same[:-1] & same[1:]).nonzero()[0] * q
        i = 0
        while i < len(starts):
            start = int(starts[i])
            end = _covered_until(found, q, start)
            if not end:
                after = _equal_length(words[start:], words[start + q :])
                before = _equal_length(words[:start][::-1], words[: start + q][::-1])
                end = start + after + q
                if before + after + q >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    found.setdefault(q, []).append((start - before, end))
            # Blocks that begin later in the same stretch tell nothing new.
            i = max(i + 1, int(np.searchsorted(starts, end - 2 * q, "right")))
    return sorted((a, b - a, q) for q, runs in found.items() for a, b in runs)


def _covered_until(found: dict[int, list[tuple[int, int]]], q: int, start: int) -> int:
    """The end of a known run that has period ``q`` too and holds three blocks from ``start``; 0 without one."""
    for period, runs in found.items():
        if q % period == 0:
            i = bisect_right(runs, start, key=lambda run: run[0]) - 1
            if i >= 0 and runs[i][1] >= start + 3 * q:
                return runs[i][1]
    return 0


def _runs_of_texts(texts: pa.Array) -> tuple[list[list[tuple[int, int, int]]], pa.Array]:
    """The runs of each text, by start and period, and the texts with one period of each left."""
    trimmed = pc.ascii_trim_whitespace(texts)
    # A null has no words; an empty text would have an empty one.
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    words, offsets = split.values, split.offsets.to_numpy()
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    edges = np.zeros(len(words) + 1, np.int64)
    for a, b in frequent_segments(numbers, offsets[:-1]):
        doc = int(np.searchsorted(offsets, a, "right")) - 1
        for start, length, period in scan_lags(numbers[a:b]):
            runs[doc].append((a - int(offsets[doc]) + start, length, period))
            edges[a + start + period] += 1
            edges[a + start + length] -= 1
    kept = np.cumsum(edges[:-1]) == 0
    kept_offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    left = pa.ListArray.from_arrays(pa.array(kept_offsets, pa.int32()), words.filter(pa.array(kept)))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs], pc.binary_join(left, " ")


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each document of ``doc_id, text``.

    ``runs`` is an array of ``start`` (number of the run's first word, from 0), ``length``
    in words and ``period``, ordered by start and period.  ``collapsed`` is the text
    without the words that follow the first period of any run, one space apart.

    A null or blank text has no runs and an empty ``collapsed``.  Repeated rows and null
    ids are returned as they come; other columns are ignored; an empty table gives one.
    """
    ship_package(docs.sparkSession)
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                runs, collapsed = _runs_of_texts(part.column("text"))
                found = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
                columns = [part.column("doc_id"), pa.array(found, pa.list_(run_type)), collapsed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id long, runs {_RUNS}, collapsed string")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests.

    ``start, length, period, exponent_milli`` describe the run with the most words (ties:
    the smallest start, then period) and are null without a run; ``exponent_milli`` is the
    length in thousandths of a period, rounded down.  ``runs_sha256`` covers a line
    ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text.
    """
    longest = F.expr(
        "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    )
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = find_runs(docs).withColumn("_longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
