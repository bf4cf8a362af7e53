"""A training corpus from raw documents: identify languages, deduplicate, mix, tokenize.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, tables_dir)`` and works
on all that the stage before kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewright.llm.bpe import encode_documents
from linewright.llm.jobs import word_tokenizer
from linewright.llm.languages import is_held_out, keep_identified, labelled_samples
from linewright.llm.mixing import mix_sources
from linewright.llm.near_duplicates import drop_near_duplicates
from linewright.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose text is in one of the languages that the labelled ones have."""
    return keep_identified(docs, labelled_samples(docs.filter(~is_held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as its target asks, leaving out or repeating documents."""
    return mix_sources(docs, shard_column=None)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, with counts and digests."""
    return encode_documents(docs, word_tokenizer(), outputs=["ids"])


STAGES = [
    ("identify_language", identify_language),
    ("deduplicate", deduplicate),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored and reread."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
