"""Preparing training text at scale: near-duplicates, language, mixing, tokens, search.

Each module holds one operator over DataFrames; ``jobs`` applies them to a folder
of Parquet tables (``documents``, ``embeddings``, ``pages``, ``conversations``).
"""
