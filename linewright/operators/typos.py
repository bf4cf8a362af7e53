"""Pairs of ids that one typing error explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(id_col: str) -> Column:
    """``place, text`` for each character: the place, and a hash of the id without it."""
    return F.expr(
        f"""transform(if({id_col} = '', array(), sequence(1, length({id_col}))), i -> named_struct('place', i, 'text',
            xxhash64(concat(substring({id_col}, 1, i - 1), substring({id_col}, i + 1, length({id_col}))))))"""
    )


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """``id, candidate``: the ids of ``left`` and of ``right`` that one edit turns into each other.

    An edit inserts, deletes or replaces one character (a code point).  Both sides hold
    distinct values in ``id``.  Ids one replacement apart agree without the character at
    that place, and of ids one insertion apart the longer one without a character is the
    shorter.  So ids meet only where they share such a form, and never all with all.
    """

    def forms(ids: DataFrame, whole_place: int, shorter_place: int) -> DataFrame:
        whole = F.array(F.struct(F.lit(whole_place).alias("place"), F.xxhash64("id").alias("text")))
        shorter = F.transform("_shorter", lambda s: F.struct(F.lit(shorter_place).alias("place"), s["text"].alias("text")))
        all_forms = F.array_distinct(F.concat(whole, shorter, "_shorter"))
        return ids.withColumn("_shorter", _without_one("id")).select("id", F.explode(all_forms).alias("form"))

    # Place 0 joins whole ids of the left with shortened ones of the right, place -1 the reverse.
    near = forms(left, 0, -1).join(forms(right, -1, 0).withColumnRenamed("id", "candidate"), "form")
    # Forms are compared by hash; the ids themselves decide.
    return near.where(F.levenshtein("id", "candidate", 1) == 1).select("id", "candidate").distinct()
