"""Stupid-backoff language-model scores of documents against the corpus they come from.

Documents are dealt into chunks of bounded size, and hashed n-grams into the buckets of
a count table.  Each chunk sends the distinct n-grams it holds, with counts, to their
buckets; a bucket adds up the counts and answers every chunk with the totals of its
n-grams.  A chunk then scores its documents and sums their words' scores.  Data moves in
packed arrays, and a frequent n-gram costs one entry per chunk.

Words and pairs of words are asked for first.  A longer n-gram can only occur in another
document if both of its shorter halves do, so only those are asked for in the next round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.session import ship_package
from linewright.llm.shingles import mix, word_hashes

#: Text bytes in a chunk, about; as many chunks' worth of n-grams fill a bucket.
CHUNK_BYTES = 8 << 20
#: The first 56 bits of its hash stand for an n-gram; the others are not worth sending.
_HASH_BITS = np.uint64(2**64 - 2**8)


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Grams:
    """The n-grams that start at some words of a chunk: distinct hashes in order, with counts."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, doc: np.ndarray) -> None:
        hashes = hashes[starts] & _HASH_BITS
        order = np.argsort(hashes, kind="stable")
        self.starts = starts[order]
        ordered, doc = hashes[order], doc[self.starts]
        is_new = np.append(True, ordered[1:] != ordered[:-1])[: len(order)]
        first = np.flatnonzero(is_new)
        self.found, self.counts = ordered[first], np.diff(first, append=len(order))
        self.entry = np.cumsum(is_new) - 1
        # Documents are in order, so those of one n-gram in one document are neighbours.
        run = np.flatnonzero(is_new | np.append(True, doc[1:] != doc[:-1])[: len(order)])
        size = np.diff(run, append=len(order))
        self.own = np.repeat(size, size)


class _Chunk:
    """The words of a chunk's documents, end to end."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        words = [word_hashes(t.as_py()) for t in texts]
        self.sizes = np.array([len(w) for w in words])
        self.words = np.concatenate(words)
        self.hashes = [self.words]  # of n-grams, by n
        self.doc = np.repeat(np.arange(len(words)), self.sizes)
        self.left = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(self.words))

    def _hashes(self, n: int) -> np.ndarray:
        while len(self.hashes) < n:
            k = len(self.hashes) + 1
            self.hashes.append(mix(self.hashes[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[k - 1 :] + np.uint64(k)))
        return self.hashes[n - 1]

    def grams(self, n: int, shorter: np.ndarray | None) -> _Grams:
        """The n-grams that may occur elsewhere, given how often the ``shorter`` ones do."""
        may = self.left >= n
        if n > 2:
            may[:-1] &= (shorter[:-1] > 0) & (shorter[1:] > 0)
        return _Grams(self._hashes(n), np.flatnonzero(may), self.doc)

    def elsewhere(self, answers: pa.Table, order: int) -> list[np.ndarray]:
        """For n from 1 to ``order``, how often the n-gram at each word occurs in other documents."""
        rows = sorted(answers.select(["n", "bucket", "totals"]).to_pylist(), key=lambda r: (r["n"], r["bucket"]))
        counts: list[np.ndarray] = []
        for n in range(1, order + 1):
            grams = self.grams(n, counts[-1] if counts else None)
            totals = [_unpacked(r["totals"], np.int64) for r in rows if r["n"] == n]
            counts.append(np.zeros(len(self.words), np.int64))
            if totals:
                counts[-1][grams.starts] = np.concatenate(totals)[grams.entry] - grams.own
        return counts


def word_scores(chunk: _Chunk, counts: list[np.ndarray], words: int, backoff: float) -> np.ndarray:
    """Each word's score, from the counts of ``_Chunk.elsewhere`` and the ``words`` of all documents."""
    scores = np.maximum(counts[0], 0.5) / np.maximum(words - chunk.sizes, 1)[chunk.doc]
    for n in range(2, len(counts) + 1):
        start = np.flatnonzero(chunk.left >= n)
        count, before = counts[n - 1][start], np.maximum(counts[n - 2][start], 1)
        scores[start + n - 1] = np.where(count > 0, count / before, backoff * scores[start + n - 1])
    return scores


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """How well the other documents' n-grams predict each document of ``doc_id, text``.

    Returns one row per input row: ``doc_id, n_words, log_score, mean_log_score``.  A word's
    score is the count of the longest n-gram that ends in it and occurs in another
    document, over the count of that n-gram without the word; each shorter step multiplies
    by ``backoff``.  A word on its own counts against all words; one that occurs nowhere
    else counts as half a word.  ``log_score`` sums the natural logarithms.

    Words are runs of anything but white space, A-Z in lower case.  A null text or one
    without words has ``log_score`` 0 and no mean.  Repeated rows count as other documents
    of each other.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    size, words = [x or 0 for x in docs.select(F.sum(F.octet_length("text")), F.sum(n_words)).first()]
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // CHUNK_BYTES))
    chunked = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("chunk"),
    )
    by_chunk = chunked.groupBy("chunk")

    def ask(orders: list[int], rows: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        chunk, out = _Chunk(rows.column("text")), []
        shorter = chunk.elsewhere(answers, orders[0] - 1)[-1] if answers is not None and answers.num_rows else None
        for k in orders if len(chunk.words) else []:
            grams = chunk.grams(k, shorter)
            # Buckets are ranges of hashes, so the hashes of each begin alike.
            bucket = ((grams.found >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int32)
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            for i, j in zip(starts, np.append(starts[1:], len(bucket))):
                counts = grams.counts[i:j].astype(np.uint32)
                out.append((bucket[i], rows.column("chunk")[0].as_py(), k, _packed(grams.found[i:j]), _packed(counts)))
        types = {"bucket": pa.int32(), "chunk": pa.int32(), "n": pa.int32(), "grams": pa.binary(), "counts": pa.binary()}
        columns = zip(*out) if out else [[]] * len(types)
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(types.items(), columns)})

    def first_round(orders: list[int]):
        return lambda rows: ask(orders, rows)

    def later_round(orders: list[int]):
        return lambda rows, answers: ask(orders, rows, answers)

    def answer(bucket: pa.Table) -> pa.Table:
        grams = [_unpacked(g.as_py(), np.uint64) for g in bucket.column("grams")]
        counts = [_unpacked(c.as_py(), np.uint32) for c in bucket.column("counts")]
        _, entry = np.unique(np.concatenate(grams), return_inverse=True)
        table = np.bincount(entry, np.concatenate(counts)).astype(np.int64)
        totals = np.split(table[entry], np.cumsum([len(g) for g in grams])[:-1])
        return bucket.select(["chunk", "bucket", "n"]).append_column("totals", pa.array([_packed(t) for t in totals], pa.binary()))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(rows.column("text"))
        logs = np.log(word_scores(chunk, chunk.elsewhere(answers, order), words, backoff))
        total = np.bincount(chunk.doc, logs, len(chunk.sizes)).astype(float)
        has_none = chunk.sizes == 0
        mean = pa.array(total / np.maximum(chunk.sizes, 1), mask=has_none)
        return pa.table([rows.column("doc_id"), pa.array(chunk.sizes), pa.array(total), mean], ["doc_id", "n_words", "log_score", "mean_log_score"])

    answers = None
    for orders in [list(range(1, min(order, 2) + 1)), *([k] for k in range(3, order + 1))]:
        schema = "bucket int, chunk int, n int, grams binary, counts binary"
        if answers is None:
            asked = by_chunk.applyInArrow(first_round(orders), schema)
        else:
            asked = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(later_round(orders), schema)
        found = asked.groupBy("bucket").applyInArrow(answer, "chunk int, bucket int, n int, totals binary")
        answers = found if answers is None else answers.unionByName(found)
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_words long, log_score double, mean_log_score double"
    )
