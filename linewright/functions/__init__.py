"""Column expressions shared by the operators; all are built-in Spark functions."""

from linewright.functions.text import (
    TOKEN_DELIMITERS,
    two_fields,
    is_lower_ascii_word,
    starts_with_letter,
    text_lines,
)

__all__ = [
    "TOKEN_DELIMITERS",
    "two_fields",
    "is_lower_ascii_word",
    "starts_with_letter",
    "text_lines",
]
