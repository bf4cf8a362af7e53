"""How far the word use of each source of a language is from the others'.

Texts are factored into chunks between white space.  Chunks are counted per document and
added up per language and source; each distinct chunk is split into its terms once, and the
terms take over its counts.  So no text is tokenized, and only distinct chunks are shuffled.

A document may hold a term in several chunks ("word", "half-word"), so the number of its
documents is not a sum over chunks.  Per source it lies between the documents of the term's
commonest chunk and those of all its chunks together, which settles nearly every term.  For
the others the documents are told apart, in a second pass over the chunks in question.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewright.llm.batches import text_parts
from linewright.llm.storage import stored
from linewright.session import ship_package

#: Documents of a language that hold a term, at least, for it to be compared.
LEAST_DOCUMENTS = 30
#: Terms listed per source.
LISTED_TERMS = 50
#: Added to each count, so that a term a source lacks has a share too.
SMOOTHING = 5
#: Common chunks that the second pass leaves out at once: a list of 6.4 MB of text at most.
COMMON_CHUNKS, COMMON_BYTES = 100_000, 64
#: Bits that tell the second pass which other chunks to look at: 8 MB however many there are.
MARKED_BITS = 1 << 26
#: Distinct chunks that a task adds up before it hands them on.
HELD_CHUNKS = 400_000

# Terms are runs of letters A to Z, in lower case, and bytes beyond ASCII.  Every other
# byte is as good as a full stop, so chunks are the same whatever surrounds their terms.
_WHITE = b" \t\n\v\f\r"
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 or b in _WHITE else ord(".") for b in range(256)
)


def _chunks(text: bytes | None) -> list[bytes]:
    # Bytes split at exactly the six white space characters.
    return (text or b"").translate(_PLAIN).split()


def _with_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select(*columns, F.col("text").cast("binary").alias("text"))


def chunk_totals(docs: DataFrame) -> DataFrame:
    """``chunk, origin, n, docs``: occurrences and documents of each chunk, one task's share a row."""

    def rows(held: dict) -> pa.RecordBatch:
        columns = [
            pa.array([chunk for n, _ in held.values() for chunk in n], pa.binary()),
            pa.array(np.repeat(np.array(list(held), np.int64), [len(n) for n, _ in held.values()])),
            pa.array([count for n, _ in held.values() for count in n.values()], pa.int64()),
            pa.array([docs[chunk] for n, docs in held.values() for chunk in n], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "origin", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for part in text_parts(batch, most_bytes=1 << 20):
                for origin, text in zip(part.column("origin").to_pylist(), part.column("text").to_pylist()):
                    chunks = _chunks(text)
                    n, documents = held[origin]
                    n.update(chunks)
                    documents.update(set(chunks))
                if sum(len(n) for n, _ in held.values()) >= HELD_CHUNKS:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    return _with_bytes(docs, "origin").mapInArrow(run, "chunk binary, origin long, n long, docs long")


def marked_bits(chunks: DataFrame) -> bytes:
    """A set of bits in which the bit of every ``chunk`` is 1; see ``marked_chunks``."""
    bit = chunks.select((F.crc32("chunk") % MARKED_BITS + 1).alias("bit"))
    pieces = bit.groupBy(F.bitmap_bucket_number("bit").alias("i")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = bytearray(MARKED_BITS // 8)
    for row in pieces.collect():
        start = (row["i"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = row["bits"]
    return bytes(bits)


def marked_chunks(docs: DataFrame, common: dict[str, set[bytes]], bits: bytes) -> DataFrame:
    """``doc, lang, chunk``: the distinct chunks of each document whose bit is set, and few others.

    The ``common`` ones of the document's language are left out.
    """
    context = docs.sparkSession.sparkContext
    left_out, marked = context.broadcast(common), context.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, most = marked.value, MARKED_BITS
        for batch in batches:
            for part in text_parts(batch, most_bytes=1 << 20):
                texts = zip(*(part.column(c).to_pylist() for c in ("lang", "text")))
                found = [set(_chunks(text)).difference(left_out.value.get(lang, ())) for lang, text in texts]
                found = [[c for c in own if bits[(at := crc32(c) % most) >> 3] >> (at & 7) & 1] for own in found]
                row = pa.array(np.repeat(np.arange(len(found)), [len(c) for c in found]))
                chunks = pa.array([chunk for c in found for chunk in c], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(row), part.column("lang").take(row), chunks], ["doc", "lang", "chunk"]
                )

    return _with_bytes(docs, "doc", "lang").mapInArrow(run, "doc long, lang string, chunk binary")


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, found``: the terms in ``least`` documents of the language, with occurrences by source.

    ``docs`` has ``doc, lang, source, text``, and ``doc`` tells its rows apart.
    """
    # Chunks are counted under one number for language and source.
    docs = docs.withColumn("origin", F.xxhash64("lang", "source"))
    origins = stored(docs.select("origin", "lang", "source").distinct(), "origins")
    placed = chunk_totals(docs).repartition("chunk")
    added = placed.groupBy("chunk", "origin").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = F.array_remove(F.split(F.col("chunk").cast("string"), "[.]+"), "")
    chunks = stored(
        added.groupBy("chunk").agg(F.collect_list(F.struct("origin", "n", "docs")).alias("counts"))
        .withColumn("terms", terms).filter("size(terms) > 0"),
        "chunks",
    )
    counts = chunks.select("chunk", "terms", F.inline("counts")).join(origins, "origin")
    per_source = counts.select("lang", "source", "n", "docs", F.explode("terms").alias("term")).groupBy(
        "lang", "source", "term"
    ).agg(F.sum("n").alias("n"), F.max("docs").alias("least"), F.sum("docs").alias("most"))
    # A document has one source, so bounds per source add up.
    per_term = per_source.groupBy("lang", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("found"),
        F.sum("least").alias("least"), F.sum("most").alias("most"),
    )
    per_term = stored(per_term.filter(F.col("most") >= least), "terms")
    settled = F.col("least") >= least

    in_question = counts.select("lang", "chunk", F.explode("terms").alias("term")).distinct().join(
        per_term.filter(~settled).select("lang", "term"), ["lang", "term"]
    )
    in_question = stored(in_question, "chunks-in-question")
    # A chunk in enough documents of a language settles its terms there by itself.
    common = counts.groupBy("lang", "chunk").agg(F.sum("docs").alias("docs"))
    common = common.filter((F.col("docs") >= least) & (F.octet_length("chunk") <= COMMON_BYTES))
    commonest = defaultdict(set)
    for row in common.orderBy(F.desc("docs"), "lang", "chunk").limit(COMMON_CHUNKS).collect():
        commonest[row["lang"]].add(bytes(row["chunk"]))
    looked_at = marked_chunks(docs, dict(commonest), marked_bits(in_question))
    told_apart = looked_at.join(in_question, ["lang", "chunk"]).select("lang", "term", "doc").distinct()
    confirmed = told_apart.groupBy("lang", "term").agg(F.count("*").alias("docs")).filter(F.col("docs") >= least)
    kept = per_term.filter(~settled).join(confirmed, ["lang", "term"], "left_semi").union(per_term.filter(settled))
    return kept.select("lang", "term", "found")


def _share(n: str, total: str) -> str:
    """SQL for a term's share of all occurrences in billionths, from 1; exact for any counts."""
    smoothed = f"1000000000BD * ({n} + {SMOOTHING})"
    return f"(1 + ({smoothed}) div ({total} + {SMOOTHING} * n_terms))"


def compare_sources(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    ``docs`` has ``text, lang, source``; nulls count as empty strings, every row as a
    document of its own, and other columns are ignored.  A language's terms are those that at
    least 30 of its documents hold.  A term's share in a source (or the language) is
    ``1 + floor(10^9 (count + 5) / (all counts + 5 terms))``.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has a row for each
    other source of the language: the sum over all terms of the difference of both shares,
    0 without terms.  Part ``term`` has the 50 terms that occur in the source whose share
    exceeds the language's the most.  Ranks count from 1, largest value first, ties by
    the item's UTF-8 bytes.  An empty table gives one.
    """
    named = docs.select(
        F.monotonically_increasing_id().alias("doc"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")),
    )
    by_term = stored(frequent_terms(named), "frequent-terms")
    counts = by_term.select("lang", "term", F.explode("found").alias("source", "n"))
    source_totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = named.select("lang", "source").distinct().join(source_totals, ["lang", "source"], "left").fillna(0, ["total"])
    n_terms = by_term.groupBy("lang").agg(F.count("*").alias("n_terms"))
    languages = sources.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("lang_total")
    )
    languages = stored(languages.join(n_terms, "lang", "left").fillna(0, ["n_terms"]), "languages")

    # One row per term, with the count and share of every source of its language.
    lang_n = F.expr("aggregate(map_values(found), 0L, (a, b) -> a + b)")
    shares = by_term.withColumn("lang_n", lang_n).join(languages, "lang").select(
        "lang", "term", F.expr(_share("lang_n", "lang_total")).alias("lang_share"),
        F.expr(
            "transform(sources, s -> named_struct('source', s.source, 'n', found[s.source], 'share', "
            f"{_share('coalesce(found[s.source], 0)', 's.total')}))"
        ).alias("sources"),
    )
    shares = stored(shares, "term-shares")

    one = shares.select("lang", F.posexplode("sources").alias("i", "a"), "sources")
    both = one.select("lang", "i", F.col("a.share").alias("p"), F.posexplode("sources").alias("j", "b")).filter("i != j")
    distance = both.groupBy("lang", "i", "j").agg(F.sum(F.abs(F.col("p") - F.col("b.share"))).alias("value"))
    others = languages.select("lang", "sources", F.posexplode("sources").alias("i", "a"))
    others = others.select("lang", "i", F.col("a.source").alias("source"), F.posexplode("sources").alias("j", "b"))
    pairs = others.filter("i != j").join(distance, ["lang", "i", "j"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("b.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )
    terms = shares.select("lang", "term", "lang_share", F.explode("sources").alias("s")).select(
        "lang", F.col("s.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("s.share") - F.col("lang_share")).alias("value"), F.col("s.n").alias("n"),
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))
    terms = terms.filter("n > 0 AND value > 0").drop("n").withColumn("rank", F.row_number().over(ranked))
    return pairs.union(terms.filter(F.col("rank") <= LISTED_TERMS))
