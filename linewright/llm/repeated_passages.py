"""Passages that an earlier document holds already, found by merging sorted shards.

Every stretch of ``SPAN`` bytes has an anchor, the 20 bytes in it with the smallest hash, so
equal stretches have equal anchors.  The documents are cut into shards of bounded size:

1. each shard tells the anchors of its documents, and learns which of them other documents have;
2. it cuts out the strings around those, and sends one Burrows-Wheeler transform of them to
   each bucket of anchors;
3. a bucket merges the transforms of all shards: their rows are in order already, and the
   interleaving is refined by the first 8, 16, 32 and at last ``SPAN`` bytes.  Rows that still
   agree then have a common prefix of that length, and the smallest document among them keeps it;
4. each shard removes what its buckets found.

Copies within a shard are sent once, so a passage that many documents share costs a bucket
one string per shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.llm.shingles import mix
from linewright.session import ship_package

#: Bytes that two documents share at least for the later one to lose them.
SPAN = 50
#: Bytes of an anchor, and the number of places for it in a span.
GRAM = 20
PLACES = SPAN - GRAM + 1
#: Bytes of text in a shard, and per bucket of anchors.
SHARD_BYTES, BUCKET_BYTES = 12 << 20, 2 << 20

#: Ends each string of a transform; never part of UTF-8.
_END = 0xFF
_LAST = np.iinfo(np.int64).max
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_NO_ANCHOR = np.uint64(2**64 - 1)
#: Keeps the first 0 to 8 bytes of a word.
_FIRST_BYTES = np.array([0, *(2**64 - 2 ** (64 - 8 * i) for i in range(1, 9))], np.uint64)
_PIECE = "bucket long, shard long, bwt binary, first array<int>, doc array<long>, place array<long>, spans array<tinyint>"


def _words(raw: np.ndarray) -> np.ndarray:
    """The 8 bytes that begin at each byte of ``raw``, as a number; the last 7 bytes begin none."""
    return np.ndarray(max(0, len(raw) - 7), ">u8", np.ascontiguousarray(raw), strides=(1,))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``values`` cut into lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return pa.concat_arrays([c.flatten() for c in table.column(column).chunks]).to_numpy(zero_copy_only=False)


class _Shard:
    """The documents of a shard, end to end, in an order that does not depend on how they came."""

    def __init__(self, docs: pa.Table) -> None:
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [t or b"" for t in self.docs.column("text").to_pylist()]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.raw = np.frombuffer(b"".join(texts), np.uint8)
        #: A document without an id comes after all others.
        self.ids = self.docs.column("doc_id").fill_null(_LAST).to_numpy()

    def row(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, place, "right")

    def strings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``anchor, place, spans``: neighbouring spans with the same anchor, ``PLACES`` at most."""
        edges = np.zeros(len(self.raw) + 1, np.int32)
        np.add.at(edges, np.maximum(self.ends - SPAN + 1, self.ends - self.sizes), 1)
        np.add.at(edges, self.ends, -1)
        crosses_end = np.cumsum(edges[:-1]) > 0
        words, found, block = _words(self.raw), [], 1 << 17
        for start in range(0, len(self.raw) - SPAN + 1, block):
            n = min(block, len(self.raw) - SPAN + 1 - start) + PLACES - 1
            low = np.zeros(n, np.uint64)
            for i in (0, 8, GRAM - 8):
                low += words[start + i : start + i + n]
                low *= _SPREAD
                low ^= low >> np.uint64(32)
            width = 1
            while width < PLACES:
                step = min(width, PLACES - width)
                low, width = np.minimum(low[:-step], low[step:]), width + step
            low[crosses_end[start : start + len(low)]] = _NO_ANCHOR
            first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
            spans = np.diff(first, append=len(low))
            has_one = low[first] != _NO_ANCHOR
            first, spans = first[has_one], spans[has_one]
            # Text that repeats itself may keep an anchor for long.
            parts = -(-spans // PLACES)
            which = np.repeat(np.arange(len(first)), parts)
            skipped = (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)) * PLACES
            found.append((low[first[which]], start + first[which] + skipped, np.minimum(PLACES, spans[which] - skipped)))
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(column) for column in zip(*found))


def _bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    return (anchor >> np.uint64(32)).astype(np.int64) % buckets


def _tell_anchors(shard: int, docs: pa.Table, buckets: int) -> pa.Table:
    """The distinct anchors of the shard by bucket; one that several of its documents have comes twice.

    A bucket needs 32 bits of an anchor: two that agree by chance only add strings to compare.
    """
    held = _Shard(docs)
    anchor, place, _ = held.strings()
    order = np.argsort(anchor, kind="stable")
    anchor, row = anchor[order], held.row(place[order])
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else order
    last = np.append(first[1:], len(anchor)) - 1 if len(anchor) else order
    told = np.repeat(anchor[first], 1 + (row[first] != row[last]))
    bucket = _bucket(told, buckets)
    order = np.argsort(bucket, kind="stable")
    bucket, told = bucket[order], told[order].astype(np.uint32).view(np.int32)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    columns = [pa.array(bucket[starts]), pa.array(np.full(len(starts), shard)), _lists(told, starts)]
    return pa.Table.from_arrays(columns, ["bucket", "shard", "anchors"])


def _shared_anchors(told: pa.Table) -> pa.Table:
    """What was told, less the anchors that only one document has."""
    anchors = _flat(told, "anchors")
    piece = np.repeat(np.arange(told.num_rows), told.column("anchors").combine_chunks().value_lengths().to_numpy())
    order = np.argsort(anchors, kind="stable")
    ordered = anchors[order]
    as_next = np.append(ordered[1:] == ordered[:-1], False)
    is_shared = np.zeros(len(anchors), bool)
    is_shared[order] = as_next | np.append(False, as_next[:-1])
    piece, anchors = piece[is_shared], anchors[is_shared]
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    told = told.select(["bucket", "shard"]).take(pa.array(piece[starts]))
    return told.append_column("anchors", _lists(anchors, starts))


def _first_equal(raw: np.ndarray, place: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each string of ``raw``, the number of the first one that equals it."""
    words = _words(np.append(raw, np.zeros(SPAN + PLACES + 8, np.uint8)))
    columns = range(0, SPAN + PLACES, 8)

    def column(i: int) -> np.ndarray:
        return words[place + i].astype(np.uint64) & _FIRST_BYTES[np.clip(length - i, 0, 8)]

    total = length.astype(np.uint64)
    for i in columns:
        total = mix(total + column(i))
    _, first, same = np.unique(total, return_index=True, return_inverse=True)
    first = first[same]
    differs = length != length[first]
    for i in columns:
        own = column(i)
        differs |= own != own[first]
    return np.where(differs, np.arange(len(place)), first)


def sort_suffixes(text: np.ndarray, left: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The places of ``text`` ordered by group, then by the ``left`` bytes from there, then by place.

    There are 65,536 places at most.  A sort compares the next 4 bytes of those that agree so far.
    """
    words = np.ndarray(len(text), ">u4", np.append(text, np.zeros(3, np.uint8)), strides=(1,))
    at = place = np.arange(len(text))
    low, order, block, depth = np.uint64(16), np.empty_like(at), group, 0
    while len(at):
        word = words[place + depth].astype(np.uint64) & _FIRST_BYTES[np.minimum(left[place] - depth, 4)] >> np.uint64(32)
        key = np.sort((block.astype(np.uint64) << np.uint64(32) | word) << low | place.astype(np.uint64))
        place, key = (key & np.uint64(0xFFFF)).astype(np.int64), key >> low
        order[at] = place
        is_new = np.append(True, key[1:] != key[:-1])
        depth += 4
        tied = ~(is_new & np.append(is_new[1:], True)) & (left[place] > depth)
        at, place, block = at[tied], place[tied], (np.cumsum(is_new) - 1)[tied]
    return order


def _transforms(shard: int, raw: np.ndarray, bucket: np.ndarray, place: np.ndarray, spans: np.ndarray, doc: np.ndarray) -> pa.Table:
    """One Burrows-Wheeler transform per bucket of the strings, which come ordered by bucket.

    ``first`` is the row of each whole string.
    """
    size = spans + SPAN  # with the end
    starts = np.cumsum(size) - size
    string = np.repeat(np.arange(len(size)), size)
    left = (starts + size)[string] - np.arange(len(string))
    text = raw[np.minimum(place[string] + size[string] - left, len(raw) - 1)]
    text[left == 1] = _END
    first_string = np.flatnonzero(np.diff(bucket, prepend=-1))
    group = np.cumsum(np.diff(bucket, prepend=-1) != 0) - 1
    order = sort_suffixes(text, left, group[string])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    first_row = starts[first_string]
    offsets = pa.py_buffer(np.append(first_row, len(text)).astype(np.int32))
    columns = [
        pa.array(bucket[first_string]),
        pa.array(np.full(len(first_string), shard)),
        pa.Array.from_buffers(pa.binary(), len(first_string), [None, offsets, pa.py_buffer(text[order - 1])]),
        _lists((rank[starts] - first_row[group]).astype(np.int32), first_string),
        *(_lists(values, first_string) for values in (doc, place, spans.astype(np.int8))),
    ]
    return pa.Table.from_arrays(columns, ["bucket", "shard", "bwt", "first", "doc", "place", "spans"])


def _cut_strings(shard: int, docs: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """Transforms of the strings whose anchors are shared, and the copies found in the shard itself."""
    held = _Shard(docs)
    anchor, place, spans = held.strings()
    bucket = _bucket(anchor, buckets)
    known = np.zeros(len(anchor), bool)
    if shared.num_rows:
        size = shared.column("anchors").combine_chunks().value_lengths().to_numpy()
        told = np.repeat(shared.column("bucket").to_numpy(), size) << 32 | _flat(shared, "anchors").view(np.uint32)
        known = np.isin(bucket << 32 | anchor.astype(np.uint32), told)
    bucket, place, spans = bucket[known], place[known], spans[known]
    doc = held.ids[held.row(place)] if len(place) else place
    first = _first_equal(held.raw, place, spans + SPAN - 1)
    is_copy = doc[first] < doc
    # These go to a bucket of their own, without a transform.
    nothing = pa.array([[]], pa.list_(pa.int64()))
    made = [pa.Table.from_arrays(
        [pa.array([-1 - shard]), pa.array([shard]), pa.array([b""]), nothing.cast(pa.list_(pa.int32())), nothing,
         _lists(place[is_copy], np.zeros(1, int)), _lists(spans[is_copy].astype(np.int8), np.zeros(1, int))],
        ["bucket", "shard", "bwt", "first", "doc", "place", "spans"],
    )]
    sent = np.flatnonzero(~is_copy)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    # As many as can be sorted at once; a large bucket comes in several parts.
    part = np.cumsum(spans[sent] + SPAN) // 65_000
    for rows in np.split(sent, np.flatnonzero(np.diff(part)) + 1):
        if len(rows):
            made.append(_transforms(shard, held.raw, bucket[rows], place[rows], spans[rows], doc[rows]))
    return pa.concat_tables(made)


def _ranked(key: np.ndarray) -> np.ndarray:
    """Numbers that order and equate the rows as ``key`` does; rows of a shard are in order already."""
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    rank = np.empty(len(key), np.uint64)
    rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return rank


def merge_transforms(bwt: np.ndarray, piece: np.ndarray, string_rows: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``string, offset, interval`` of every span in the strings of several transforms.

    Spans of the same bytes, and only those, have the same ``interval``.  ``bwt`` holds the
    transforms end to end and ``piece`` the number of each row's; ``string_rows`` are the
    rows of whole strings.
    """
    # Each row's next one begins a byte later in the same string.
    step = np.argsort(bwt, kind="stable")
    step = step[np.argsort(piece[step].astype(np.min_scalar_type(int(piece[-1]))), kind="stable")]
    string = np.repeat(np.arange(len(spans)), spans)
    offset = np.arange(len(string)) - np.repeat(np.cumsum(spans) - spans, spans)
    row, at = np.empty(len(string), np.int64), string_rows
    begins = np.cumsum(spans) - spans
    for i in range(int(spans.max())):
        reaches = spans > i
        row[begins[reaches] + i] = at[reaches]
        at = step[at]

    prefix, steps = bwt[step].astype(np.uint64), {1: step}
    for width in (1, 2, 4):
        prefix = prefix << np.uint64(8 * width) | prefix[steps[width]]
        steps[2 * width] = steps[width][steps[width]]
    prefix = _ranked(prefix)
    steps[16] = steps[8][steps[8]]
    for width in (8, 16):
        prefix = _ranked(prefix << np.uint64(32) | prefix[steps[width]])
    # The first 32 bytes and the last 32 make up the span.
    last = steps[16][steps[2][row]]
    return string, offset, _ranked(prefix[row] << np.uint64(32) | prefix[last]).astype(np.int64)


def _merge_shards(pieces: pa.Table) -> pa.Table:
    """``shard, place, spans``: strings, and a bit for each of their spans that an earlier document has."""
    place, spans = _flat(pieces, "place"), _flat(pieces, "spans").astype(np.int64)
    strings = pieces.column("place").combine_chunks().value_lengths().to_numpy()
    bits = (1 << spans) - 1
    if pieces.column("bucket")[0].as_py() >= 0:
        texts = pieces.column("bwt").to_pylist()
        size = np.array([len(t) for t in texts])
        first = _flat(pieces, "first") + np.repeat(np.cumsum(size) - size, strings)
        doc = _flat(pieces, "doc")
        string, offset, interval = merge_transforms(
            np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(size)), size), first, spans
        )
        earliest = np.full(int(interval.max()) + 1, _LAST)
        np.minimum.at(earliest, interval, doc[string])
        repeats = earliest[interval] < doc[string]
        bits = np.zeros(len(place), np.int64)
        np.add.at(bits, string[repeats], 1 << offset[repeats])
    found = np.flatnonzero(bits)
    piece = np.repeat(np.arange(len(strings)), strings)[found]
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    return pa.Table.from_arrays(
        [pieces.column("shard").take(pa.array(piece[starts])), _lists(place[found], starts), _lists(bits[found], starts)],
        ["shard", "place", "bits"],
    )


def _without_repeats(docs: pa.Table, found: pa.Table) -> pa.Table:
    held = _Shard(docs)
    begins = np.zeros(len(held.raw) + SPAN, bool)
    if found.num_rows:
        place, bits = _flat(found, "place"), _flat(found, "bits")
        for i in range(PLACES):
            begins[place[bits >> i & 1 == 1] + i] = True
    until = np.cumsum(begins, dtype=np.int64)
    removed = until[: len(held.raw)] > np.append(np.zeros(SPAN, np.int64), until)[: len(held.raw)]
    kept, starts, lengths, counts = [], [], [], []
    for end, size in zip(held.ends.tolist(), held.sizes.tolist()):
        own = removed[end - size : end]
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
        kept.append(held.raw[end - size : end][~own].tobytes() if len(edges) else held.raw[end - size : end].tobytes())
        starts.append(edges[::2])
        lengths.append(edges[1::2] - edges[::2])
        counts.append(len(edges) // 2)
    spans = pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in (starts, lengths)], ["start", "length"])
    offsets = pa.array(np.cumsum([0, *counts]), pa.int32())
    columns = [held.docs.column("doc_id"), pa.array(held.sizes), pa.ListArray.from_arrays(offsets, spans), pa.array(kept, pa.binary())]
    return pa.Table.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, shard_bytes: int = SHARD_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for each document of ``doc_id, text``.

    A byte goes if it lies in 50 bytes that also occur in a document with a smaller id,
    as that document came in.  ``removed`` lists ``start, length`` of the stretches that
    went; ``kept`` is the rest, as bytes, since a cut may fall inside a character.

    Repeats within a document stay, and so do those between rows of one id.  A null id
    counts as larger than any other, a null text as empty.  Repeated rows are returned as
    they come; other columns are ignored; an empty table gives one.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = 1 + total // shard_bytes, 1 + total // bucket_bytes
    texts = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), "doc_id", "text")
    by_shard = texts.groupBy("shard")

    told = by_shard.applyInArrow(
        lambda key, rows: _tell_anchors(key[0].as_py(), rows, buckets), "bucket long, shard long, anchors array<int>"
    )
    shared = told.groupBy("bucket").applyInArrow(_shared_anchors, "bucket long, shard long, anchors array<int>")
    pieces = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(
        lambda key, rows, anchors: _cut_strings(key[0].as_py(), rows, anchors, buckets), _PIECE
    )
    found = pieces.groupBy("bucket").applyInArrow(_merge_shards, "shard long, place array<long>, bits array<long>")
    return by_shard.cogroup(found.groupBy("shard")).applyInArrow(
        _without_repeats, "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    )


def summarise_repeats(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many repeat earlier documents, in how many stretches, and a digest of the rest."""
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(removed, 0L, (n, r) -> n + r.length)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
