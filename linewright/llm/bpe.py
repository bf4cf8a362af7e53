"""BPE encoding and decoding with forced boundaries.

Merging never crosses a pair of bytes that occurs inside no token of the vocabulary.
Such pairs mark certain cuts: a text falls apart into short fragments whose tokens
depend on nothing around them.  Fragments are encoded on their own, each distinct one
once per worker while it is remembered, and their tokens are put together in order.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.session import ship_package
from linewright.llm.batches import text_parts

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Common rules of tokenizer files.  Under both, ``ASCII_WORDS`` finds the words of lower-cased, printable
#: ASCII as the library does, without its costly call for each piece.
LOWER_CASE = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
WORDS_AS_BYTES = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": _WORDS}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}
ASCII_WORDS = re.compile(_WORDS.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"))

#: Longer pieces are encoded each time, so that what is remembered stays small.
LONGEST_REMEMBERED = 64


def _remembered(encode: Callable[[str], bytes], most: int = 400_000) -> Callable[[str], bytes]:
    """``encode``, which keeps the results for the short pieces that were used last."""
    known = lru_cache(most)(encode)
    return lambda piece: known(piece) if len(piece) <= LONGEST_REMEMBERED else encode(piece)


class FragmentEncoder:
    """Encodes and decodes as the ``tokenizers`` library does with the same file.

    ``definition`` is the text of a tokenizer file with a BPE model whose tokens hold
    no white space.  Truncation, padding and tokens added around a text are not applied.
    Special tokens written out in a text become their ids.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, models

        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] is not None or spec["post_processor"] is not None:
            raise ValueError("only plain BPE tokenizers without decoder and post-processor are supported")
        whole = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = whole.normalizer, whole.pre_tokenizer
        rules = spec["normalizer"], spec["pre_tokenizer"]
        self._ascii_words = ASCII_WORDS if rules == (LOWER_CASE, WORDS_AS_BYTES) else None
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._last = models.BPE(model["vocab"], merges, end_of_word_suffix=suffix or None)
        self._inner = models.BPE(model["vocab"], merges)
        bare = [t.removesuffix(suffix) for t in model["vocab"]]
        if any(len(t) > 1 and (" " in t or "Ġ" in t) for t in bare):
            raise ValueError("tokens that hold white space are not supported")
        self._joined = {pair for t in bare for pair in zip(t, t[1:])}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) or "(?!)")
        tokens = {i: t for t, i in [*model["vocab"].items(), *self._special.items()]}
        self._tokens = np.array([tokens.get(i, "").encode() for i in range(max(tokens) + 1)], object)
        self._word = _remembered(self._encode_word)
        self._piece = _remembered(self._encode_piece)

    def fragments(self, word: str) -> list[str]:
        """``word``, in the vocabulary's byte alphabet, cut at all certain cuts."""
        if self._joined.issuperset(zip(word, word[1:])):
            return [word]
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self._joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _split(self, piece: str) -> list[str]:
        """The normalised words of ``piece``, in the vocabulary's byte alphabet."""
        if self._ascii_words and piece.isascii() and piece.isprintable():
            return self._ascii_words.findall(piece.lower())
        return [word for word, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(piece))]

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._word, self._split(piece)))

    def _encode_word(self, word: str) -> bytes:
        *inner, last = self.fragments(word)
        tokens = [t for fragment in inner for t in self._inner.tokenize(fragment)] + self._last.tokenize(last)
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def encode(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        ids, start = [], 0
        for special in [*self._special_pattern.finditer(text), None]:
            plain = text[start : special.start() if special else len(text)]
            # White space is inside no token, and normalising never reaches across it.
            ids += map(self._piece, filter(None, plain.replace("\n", " ").split(" ")))
            if special:
                ids.append(self._special[special[0]].to_bytes(4, "little"))
                start = special.end()
        return b"".join(ids)

    def decode(self, ids: bytes) -> bytes:
        """The text of what ``encode`` returned, as UTF-8."""
        return b" ".join(self._tokens[np.frombuffer(ids, "<u4")].tolist())


def encode_documents(docs: DataFrame, tokenizer_file: str, outputs: Sequence[str] = ()) -> DataFrame:
    """Token count and digests of each document of ``doc_id, text``.

    Returns one row per input row: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, then
    the named ``outputs`` of ``ids`` (array of integers) and ``decoded`` (text).  Ids are
    hashed as little-endian unsigned 32-bit integers, the decoded text as UTF-8.

    A null text is an empty one.  Repeated rows and null ids are returned as they come.
    Other columns are ignored.  ``tokenizer_file`` is read once, by the calling program.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    columns = {
        "n_tokens": ("long", lambda ids, text: len(ids) // 4),
        "ids_sha256": ("string", lambda ids, text: hashlib.sha256(ids).hexdigest()),
        "decoded_sha256": ("string", lambda ids, text: hashlib.sha256(text).hexdigest()),
        "ids": ("array<int>", lambda ids, text: np.frombuffer(ids, np.int32)),
        "decoded": ("string", lambda ids, text: text),
    }
    types = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    wanted = ["n_tokens", "ids_sha256", "decoded_sha256", *outputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(definition.value)
        for batch in batches:
            for part in text_parts(batch):
                ids = [encoder.encode(t.as_py() or "") for t in part.column("text")]
                encoded = [(i, encoder.decode(i)) for i in ids]
                made = [pa.array([columns[c][1](*e) for e in encoded], types[columns[c][0]]) for c in wanted]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *made], ["doc_id", *wanted])

    schema = ", ".join(["doc_id long", *(f"{c} {columns[c][0]}" for c in wanted)])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
