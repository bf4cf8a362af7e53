"""Loading the line tables and the file-store listing from a folder of Parquet tables.

A line table has one row per text line as a line reader hands it over:
``line_id, path, byte_offset, line, landed_at``.  The file store has one row per
file: ``file_id, path, size, modified_at, content``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = ("name_lines", "price_lines", "pair_lines", "text_lines")
STORE_TABLE = "store_files"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def record_lines(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The two inputs of the name and price jobs, keyed by table name."""
    return {
        "name_lines": load_table(spark, tables_dir, "name_lines"),
        "price_lines": load_table(spark, tables_dir, "price_lines"),
    }


def store_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file store as ``path, size, modified_at, content`` rows."""
    return load_table(spark, tables_dir, STORE_TABLE).select(
        "path", "size", "modified_at", "content"
    )
