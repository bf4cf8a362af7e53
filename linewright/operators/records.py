"""Parsing raw lines into records, and the lines that fail to parse.

Two line shapes are handled:

* name and price lines, ``<name> <id>`` or ``<id> <price>`` separated by single
  spaces, told apart by content (a wholly lower-case first field marks a name);
* tab-separated ``<key>\\t<value>`` pair lines.

Each parser has a companion that returns exactly the rows the parser drops, so
the two together account for every input row (for quarantine tables).
All work is built-in column expressions: one narrow stage, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.functions.text import is_lower_ascii_word, two_fields


def tag_records(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = (),
    on_malformed: str = "drop",
) -> DataFrame:
    """Parse name and price lines into ``id, payload, is_name`` records.

    A line is split at each single space, trailing empty fields dropped.  Lines
    left with fewer than two fields are malformed: dropped by default, or the
    job fails with ``on_malformed="fail"``.  A first field of ASCII letters
    a-z marks a name record (``id`` is field two, ``payload`` field one);
    anything else is a price record (``id`` field one, ``payload`` field two).
    Later fields are ignored and nothing is trimmed.  ``keep`` names input
    columns carried through unchanged.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    ok, first, second = two_fields(line_col, " ")
    if on_malformed == "drop":
        parsed = lines.where(ok)
    else:
        parsed = lines.where(
            F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed record line: "), F.col(line_col)))
            )
        )
    name = is_lower_ascii_word(first)
    return parsed.select(
        F.when(name, second).otherwise(first).alias("id"),
        F.when(name, first).otherwise(second).alias("payload"),
        name.alias("is_name"),
        *keep,
    )


def rejected_record_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The input rows that :func:`tag_records` rejects, all columns unchanged."""
    ok, _, _ = two_fields(line_col, " ")
    return lines.where(~ok)


def parse_pairs(
    lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Split tab-separated lines into ``key, value``.

    Trailing empty fields are dropped; lines left with fewer than two fields
    (empty, no tab, ``k<TAB>``, a lone tab) give no row.  ``<TAB>v`` gives an
    empty key, ``k<TAB><TAB>v`` an empty value; later fields are ignored and
    nothing is trimmed, so a trailing CR stays in the value.
    """
    ok, key, value = two_fields(line_col, "\t")
    return lines.where(ok).select(key.alias("key"), value.alias("value"), *keep)


def rejected_pair_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The input rows that :func:`parse_pairs` drops, all columns unchanged."""
    ok, _, _ = two_fields(line_col, "\t")
    return lines.where(~ok)


def union_inputs(sources: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """``UNION ALL`` of several line sets, each row labelled with its source name.

    Every row is kept; columns are matched by name.
    """
    if not sources:
        raise ValueError("no inputs")
    out = None
    for name, df in sources.items():
        labelled = df.select(F.lit(name).alias(source_col), *df.columns)
        out = labelled if out is None else out.unionByName(labelled)
    return out


def swap_key_value(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Re-key pairs by their value: ``(k, v)`` becomes ``(key=v, value=k)``; types kept."""
    return df.select(F.col(value).alias("key"), F.col(key).alias("value"))
