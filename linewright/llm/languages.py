"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton of some labelled text accepts exactly the strings
that occur in it.  A text is parsed from left to right into phrases, each the longest
one that occurs in the language's text.  The fewer phrases per character, the better the
language fits; phrases are weighted by the logarithm of the labelled text's length, so
that languages with more of it have no advantage.

A text that no language parses clearly better than text of another language has none of
the learned ones.  How many phrases are too many is measured on the labelled text.

Texts are parsed whole, in segments laid side by side, so that one array operation
advances many segments by a character.  A segment's end adds at most one phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.session import ship_package
from linewright.llm.batches import text_parts

SEGMENT = 2048
COLUMNS = 64
GAP, UNKNOWN = 0, 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter's code point, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            codes[code] = ord(lower) if len(lower) == 1 else code
    return codes


def letters_of(text: str) -> np.ndarray:
    """Lower-case letters of ``text`` as code points; each run of other characters is one 0."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    return codes[(codes != 0) | (np.diff(codes, prepend=1) != 0)]


class SuffixAutomaton:
    """All substrings of a text of symbols below ``alphabet``: from state 0, each has a path of transitions.

    The text's ``COLUMNS`` most frequent symbols have a column each in a table of transitions;
    those of the others are kept as a sorted list.  So memory grows with the text, not with the
    text times its letters, which writing with thousands of letters needs.
    """

    def __init__(self, text: np.ndarray, alphabet: int) -> None:
        symbols, place, count = np.unique(text, return_inverse=True, return_counts=True)
        # Symbols are numbered from 1 by falling frequency; 0 is any symbol that the text lacks.
        number = np.argsort(np.argsort(-count, kind="stable")) + 1
        self._number = np.zeros(alphabet, np.int32)
        self._number[symbols] = number
        moves: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for symbol in number[place].tolist():
            new = len(moves)
            moves.append({})
            link.append(0)
            length.append(length[last] + 1)
            state = last
            while state >= 0 and symbol not in moves[state]:
                moves[state][symbol] = new
                state = link[state]
            if state >= 0:
                target = moves[state][symbol]
                if length[target] == length[state] + 1:
                    link[new] = target
                else:
                    copy = len(moves)
                    moves.append(moves[target].copy())
                    link.append(link[target])
                    length.append(length[state] + 1)
                    link[target] = link[new] = copy
                    while state >= 0 and moves[state].get(symbol) == target:
                        moves[state][symbol] = copy
                        state = link[state]
            last = new
        start = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        symbol = np.fromiter(chain.from_iterable(moves), np.int64, len(start))
        end = np.fromiter(chain.from_iterable(m.values() for m in moves), np.int32, len(start))
        self._first = np.zeros(len(symbols) + 1, np.int32)
        self._first[symbol[start == 0]] = end[start == 0]
        self._width = min(len(symbols), COLUMNS) + 1
        self._table = np.full(len(moves) * self._width, -1, np.int32)
        common = symbol < self._width
        self._table[start[common] * self._width + symbol[common]] = end[common]
        rare = start[~common] * len(self._first) + symbol[~common]
        order = np.argsort(rare)
        self._rare, self._rare_end = rare[order], end[~common][order]

    def _next(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The state that each symbol leads to, or -1."""
        if not len(self._rare):
            return self._table[state * self._width + symbols]
        end = self._table[state * self._width + np.where(symbols < self._width, symbols, 0)]
        at = np.flatnonzero(symbols >= self._width)
        wanted = state[at].astype(np.int64) * len(self._first) + symbols[at]
        found = np.minimum(np.searchsorted(self._rare, wanted), len(self._rare) - 1)
        end[at] = np.where(self._rare[found] == wanted, self._rare_end[found], -1)
        return end

    def phrases(self, segments: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Phrases that end before each segment does; ``active`` has the segments as long as each step."""
        state = np.zeros(segments.shape[1], np.int32)
        count = np.zeros(segments.shape[1], np.int32)
        for symbols, n in zip(segments, active):
            symbols = self._number[symbols[:n]]
            to = self._next(state[:n], symbols)
            ended = to < 0
            count[:n] += ended
            state[:n] = np.where(ended, self._first[symbols], to)
        return count + 1


class CrossParser:
    """Languages by name, each with labelled text."""

    def __init__(self, samples: tuple[tuple[str, str], ...]) -> None:
        texts = {lang: letters_of(text) for lang, text in samples}
        texts = {lang: text for lang, text in sorted(texts.items()) if text.any()}
        known = np.unique(np.concatenate([*texts.values(), [0]]))
        self._symbol = np.full(0x110000, UNKNOWN, np.int32)
        self._symbol[known] = np.arange(len(known)) + UNKNOWN + 1
        self._symbol[0] = GAP
        self.languages = list(texts)
        self._automata = [SuffixAutomaton(self._symbol[t], len(known) + 2) for t in texts.values()]
        self._weights = np.array([np.log2(len(t) + 1) for t in texts.values()])

    def parse(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases of each text by language; its symbols; and its letters that occur in labelled text."""
        parsed = [self._symbol[letters_of(t)] for t in texts]
        phrases = np.zeros((len(self._automata), len(texts)))
        symbols = np.array([len(p) if (p != GAP).any() else 0 for p in parsed])
        known = np.array([np.count_nonzero(p > UNKNOWN) for p in parsed])
        pieces = [(i, p[a : a + SEGMENT]) for i, p in enumerate(parsed) if symbols[i] for a in range(0, len(p), SEGMENT)]
        if not pieces:
            return phrases, symbols, known
        pieces.sort(key=lambda x: -len(x[1]))
        lengths = np.array([len(p) for _, p in pieces])
        segments = np.zeros((lengths[0], len(pieces)), np.int32)
        for column, (_, piece) in enumerate(pieces):
            segments[: len(piece), column] = piece
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        owner = np.array([i for i, _ in pieces])
        for row, automaton in zip(phrases, self._automata):
            row += np.bincount(owner, automaton.phrases(segments, active), len(texts))
        return phrases, symbols, known

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """The best language of each text and by which share it beats the next one."""
        phrases, symbols, _ = self.parse(texts)
        if not self.languages or not symbols.any():
            return [("und", 0.0)] * len(texts)
        costs = phrases * self._weights[:, None]
        best = costs.argmin(axis=0)
        # With one language, the other choice is a phrase per letter.
        next_best = np.partition(costs, 1, axis=0)[1] if len(costs) > 1 else np.maximum(symbols * self._weights[0], costs[0])
        margins = 1 - costs.min(axis=0) / np.maximum(next_best, 1e-9)
        return [(self.languages[best[i]], float(margins[i])) if symbols[i] else ("und", 0.0) for i in range(len(texts))]

    def knows(self, texts: list[str], limit: tuple[float, float]) -> np.ndarray:
        """Whether each text is in a learned language, by the ``phrase_limit``."""
        phrases, symbols, known = self.parse(texts)
        if not self.languages:
            return np.zeros(len(texts), bool)
        return (known > 0) & (phrases.min(axis=0) <= limit[0] * symbols + limit[1])


@lru_cache(maxsize=1)
def phrase_limit(samples: tuple[tuple[str, str], ...]) -> tuple[float, float]:
    """Phrases per symbol, and phrases besides, that a text in a learned language has at most.

    Half of the labelled text is parsed by the other half.  The rate is halfway between that of
    text in its own language and in the others, or backwards if there is one language.  What is
    allowed besides keeps 999 of 1000 passages of any length, so a text too short to tell stays.
    """
    parser = CrossParser(tuple((lang, text[: len(text) // 2]) for lang, text in samples))
    own, foreign, over = [], [], []
    for lang, text in samples:
        if lang not in parser.languages:
            continue
        rest, at = text[len(text) // 2 :], parser.languages.index(lang)
        for chars in (500, 100, 25):
            passages = [rest[i : i + chars] for i in range(0, len(rest), chars)]
            phrases, symbols, _ = parser.parse(passages)
            over.append((phrases.min(axis=0), symbols))
            if chars == 500:
                others = np.delete(phrases, at, axis=0) if len(phrases) > 1 else parser.parse([p[::-1] for p in passages])[0]
                own.append(phrases[at].sum() / max(symbols.sum(), 1))
                foreign.append(others.sum(axis=1).min() / max(symbols.sum(), 1))
    if not own:
        return 0.0, 0.0
    rate = float(np.mean(own) + np.mean(foreign)) / 2
    return rate, max(float(np.quantile(np.concatenate([p - rate * n for p, n in over]), 0.999)), 1.0)


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(samples)


def labelled_samples(labelled: DataFrame, rows: int = 48, chars: int = 200_000) -> tuple[tuple[str, str], ...]:
    """For each language of ``text, lang``, the whole texts of up to ``rows`` documents.

    The documents are drawn by a hash of their text, copies once.  Together they have at most
    ``chars`` characters for a language: if those drawn have more, the shortest are taken.  This
    bounds what is learned from, at any corpus size.  A language is left out if each of its texts
    is longer than that.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & (F.length("text") <= chars)).select(
        "lang", "text", F.xxhash64(F.lit("sample"), "text").alias("drawn")
    )
    by_draw, by_length = Window.partitionBy("lang").orderBy("drawn"), Window.partitionBy("lang").orderBy("length", "drawn")
    chosen = (
        usable.groupBy("lang", "drawn")
        .agg(F.max(F.length("text")).alias("length"))
        .withColumn("place", F.row_number().over(by_draw))
        .filter(F.col("place") <= rows)
        .withColumn("total", F.sum("length").over(by_length))
        .filter(F.col("total") <= chars)
    )
    texts = (
        # At most ``rows`` narrow rows for each language.
        usable.join(F.broadcast(chosen.select("lang", "drawn")), ["lang", "drawn"])
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    )
    return tuple(sorted((r["lang"], r["text"]) for r in texts.collect()))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, predicted from the whole ``text`` alone.

    ``samples`` has labelled text by language.  ``score`` is the share by which the best
    language needs fewer phrases than the next one, from 0 to 1.  A text that is null or
    has no letter is ``und`` with score 0, as is every text if ``samples`` is empty.  Ties
    go to the language first in alphabetical order.  Other columns are kept as they are,
    but columns named ``lang_pred`` or ``score`` are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("lang_pred", "score")
    names = [*kept.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples)
        for batch in batches:
            for part in text_parts(batch):
                found = parser.identify([t.as_py() or "" for t in part.column("text")])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    names,
                )

    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of ``samples``, all columns as they are.

    Left out are texts without letters, texts without any letter of the labelled text, and
    texts that every language parses into more phrases than ``phrase_limit`` allows: those in
    another language and random letters.  A text too short to tell is kept.
    """
    ship_package(docs.sparkSession)
    limit = phrase_limit(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples)
        for batch in batches:
            for part in text_parts(batch):
                yield part.filter(pa.array(parser.knows([t.as_py() or "" for t in part.column("text")], limit), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of them, by their id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
