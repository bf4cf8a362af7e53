"""Complete jobs over a folder of Parquet tables; each takes ``(spark, tables_dir)``.

The operators' own modules state how nulls, empty texts, ties and repeats are treated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.llm import (
    backoff,
    bpe,
    chats,
    collision_index,
    divergence,
    inner_products,
    languages,
    mixing,
    near_duplicates,
    pages,
    repeated_passages,
    sharding,
)

#: One vector in a hundred asks for its neighbours.
IS_QUERY = "vec_id % 100 = 0"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector of ``embeddings``."""
    return collision_index.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.expr(IS_QUERY))


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 vectors of highest integer inner product for every hundredth vector of ``embeddings``."""
    return inner_products.top_inner_products(_table(spark, tables_dir, "embeddings"), F.expr(IS_QUERY))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all ``documents`` against the rest of them."""
    return backoff.score_documents(_table(spark, tables_dir, "documents"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of the maximal conversations in ``conversations``."""
    return chats.format_chats(_table(spark, tables_dir, "conversations"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document of ``documents``."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of ``documents``; a third of the labels stays unseen for testing."""
    docs = _table(spark, tables_dir, "documents")
    samples = languages.labelled_samples(docs.filter(~languages.is_held_out()))
    found = languages.identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", languages.is_held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page of ``pages``."""
    return pages.extract_main_text(_table(spark, tables_dir, "pages"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded and decoded again."""
    return bpe.encode_documents(_table(spark, tables_dir, "documents"), word_tokenizer())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document of ``documents``."""
    return mixing.plan_mix(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of 16, and slot of every document of ``documents``."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language of ``documents``, and each source's own terms."""
    return divergence.compare_sources(_table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without the passages that earlier ones hold."""
    return repeated_passages.summarise_repeats(_table(spark, tables_dir, "documents"))
