"""Text expressions with exact, byte-stable semantics.

Spark's ``split`` keeps trailing empty fields and ``\\s`` matches more than the
five delimiters that line jobs split on, and ``$`` matches before a final line
separator.  The helpers below pin the intended behaviour with ``\\A``/``\\z``
anchors and explicit character classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, LF, CR and form feed only.
# Vertical tab, no-break space and other Unicode spaces are token characters.
TOKEN_DELIMITERS = "[ \\t\\n\\r\\f]+"

# A line ends at CRLF, CR or LF.
LINE_END = "\\r\\n|\\r|\\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens_of(text: str | Column) -> Column:
    """Array of the tokens of a text, in order."""
    return F.filter(F.split(_col(text), TOKEN_DELIMITERS, -1), lambda token: token != "")


def two_fields(line: str | Column, sep: str) -> tuple[Column, Column, Column]:
    """``(ok, first, second)`` of a line split at ``sep`` with trailing empty fields dropped.

    ``ok`` is true when at least two fields remain.  Built from ``rtrim`` and
    ``substring_index`` rather than a regex split, so a filter on ``ok`` that
    the optimizer pushes into the scan stays cheap.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    trimmed = F.rtrim(_col(line), F.lit(sep))
    # A null line has no fields: it is rejected, never silently lost.
    ok = F.coalesce(F.instr(trimmed, sep) > 0, F.lit(False))
    first = F.substring_index(trimmed, sep, 1)
    second = F.substring_index(F.substring_index(trimmed, sep, 2), sep, -1)
    return ok, first, second


def is_lower_ascii_word(c: str | Column) -> Column:
    """True when the whole value is one or more ASCII letters a to z."""
    return _col(c).rlike("\\A[a-z]+\\z")


def starts_with_letter(c: str | Column) -> Column:
    """True when the first character is a Unicode letter (any script)."""
    return _col(c).rlike("\\A\\p{L}")


def text_lines(content: str | Column) -> Column:
    """Array of the lines of a UTF-8 file's bytes.

    LF, CR and CRLF end a line; text after the last line end is a last line;
    a line end at the very end adds no empty line; a leading byte-order mark
    is removed.  An empty file has no lines.
    """
    text = F.regexp_replace(_col(content).cast("string"), "\\A\ufeff", "")
    body = F.regexp_replace(text, f"(?:{LINE_END})\\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_END, -1)
    )
