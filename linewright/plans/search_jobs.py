"""Phrase search over prose lines through a stored index of token positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.functions.text import tokens_of
from linewright.operators import words
from linewright.session import new_output_dir
from linewright.sources.tables import load_table

_PLACE = ["path", "byte_offset", "line_id"]


def store_token_positions(lines: DataFrame, index_dir: str) -> DataFrame:
    """Store ``word, next, path, byte_offset, line_id, position`` for every token; return the index.

    ``next`` is the word that follows, null at the end of a line.  Rows are in order of the
    words, so a filter on ``word`` reads only the files and row groups whose range holds it.
    A frequent word is cut by its places and spreads over files.
    """
    order = ["word", "next", *_PLACE, "position"]
    tokens = lines.select(tokens_of("line").alias("word"), *_PLACE)
    following = F.slice("word", 2, F.size("word")).alias("next")
    pairs = tokens.select(F.posexplode(F.arrays_zip("word", following)).alias("position", "pair"), *_PLACE)
    placed = pairs.select("pair.*", *_PLACE, "position").repartitionByRange(words.tasks_for_tokens(lines), *order)
    placed.sortWithinPartitions(*order).write.parquet(index_dir)
    return lines.sparkSession.read.parquet(index_dir)


def search_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every place of every phrase: ``phrase_id, path, byte_offset, cnt``.

    A phrase occurs where its tokens follow each other within one line; ``cnt`` is how often
    it begins there, overlaps included.  Where a place was delivered with different lines,
    the largest count stands.  Phrases without a token give no row.

    One word or two neighbours are found in the index as they are, so they cost no more than
    their places.  A longer phrase is looked up by its rarest two neighbours.  From there it
    is known where the others would have to stand, and these positions are looked up.  A
    phrase asked under several ids is searched once.
    """
    asked = phrases.select("phrase_id", tokens_of("phrase").alias("tokens")).where("size(tokens) > 0")
    texts = asked.select("tokens").distinct()
    word, after = F.col("tokens")[0].alias("word"), F.get("tokens", F.lit(1)).alias("next")
    one = texts.where("size(tokens) = 1").select("tokens", word)
    two = texts.where("size(tokens) = 2").select("tokens", word, after)
    # Places are counted by their words, and get the phrase afterwards.
    alone = _most_per_place(index.join(one.select("word"), "word", "left_semi"), ["word"]).join(one, "word")
    pairs = _most_per_place(index.join(two.select("word", "next"), ["word", "next"], "left_semi"), ["word", "next"])
    found = alone.drop("word").unionByName(pairs.join(two, ["word", "next"]).drop("word", "next"))
    found = found.unionByName(_most_per_place(_longer(index, texts.where("size(tokens) > 2")), ["tokens"]))
    return asked.join(found, "tokens").select("phrase_id", "path", "byte_offset", "cnt")


def _most_per_place(hits: DataFrame, key: list[str]) -> DataFrame:
    """``cnt`` per key, ``path`` and ``byte_offset``: the hits in the line that has most of them."""
    per_line = hits.groupBy(*key, *_PLACE).agg(F.count("*").alias("n"))
    return per_line.groupBy(*key, "path", "byte_offset").agg(F.max("n").alias("cnt"))


def _longer(index: DataFrame, texts: DataFrame) -> DataFrame:
    """``tokens, path, byte_offset, line_id, start`` wherever a text of three words or more begins."""
    neighbours = F.transform(
        F.expr("sequence(0, size(tokens) - 2)"),
        lambda i: F.struct(i.alias("i"), F.get("tokens", i).alias("word"), F.get("tokens", i + 1).alias("next")),
    )
    pairs = texts.select("tokens", F.inline(neighbours))
    near = index.join(pairs.select("word", "next").distinct(), ["word", "next"], "left_semi")
    known = near.groupBy("word", "next").agg(F.count("*").alias("n"))
    # A phrase with neighbours that stand together nowhere is done here.
    rarest = pairs.join(known, ["word", "next"]).groupBy("tokens").agg(
        F.count("*").alias("found"), F.min(F.struct("n", "i", "word", "next")).alias("rarest")
    ).where("found = size(tokens) - 1")
    starts = rarest.select("tokens", "rarest.i", "rarest.word", "rarest.next").join(near, ["word", "next"]).select(
        "tokens", "i", *_PLACE, (F.col("position") - F.col("i")).alias("start")
    )
    others = F.filter(neighbours, lambda pair: pair["i"] != F.col("i"))
    due = starts.select("tokens", *_PLACE, "start", F.inline(others).alias("i", "word", "next")).withColumn(
        "position", F.col("start") + F.col("i")
    )
    standing = due.join(near, ["word", "next", *_PLACE, "position"], "left_semi")
    return standing.groupBy("tokens", *_PLACE, "start").agg(F.count("*").alias("n")).where("n = size(tokens) - 2")


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """``path, byte_offset, cnt`` of one phrase; only the parts of the index with its words are read."""
    asked = index.sparkSession.createDataFrame([(0, phrase)], "phrase_id long, phrase string")
    words = asked.select(tokens_of("phrase")).first()[0]
    return search_phrases(index.where(F.col("word").isin(words)), asked).drop("phrase_id")


def phrase_search_job(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Search the prose lines for all ``phrases`` at once, through an index that later searches can use."""
    index = store_token_positions(load_table(spark, tables_dir, "text_lines"), index_dir or new_output_dir(spark, "token-positions"))
    return search_phrases(index, load_table(spark, tables_dir, "phrases"))
