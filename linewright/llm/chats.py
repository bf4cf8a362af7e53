"""Chat formatting with cumulative snapshots collapsed.

Chat logs often store a conversation again after every turn, so most logged
conversations are prefixes of longer ones.  A rolling hash of the turns so far
identifies every prefix.  A conversation whose whole hash is a proper prefix of
another is dropped by an anti-join, equal conversations keep their smallest id, and
what remains is rendered as training text.  All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.llm.storage import stored


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """``conv_id, n, hash, is_last`` for the first n turns of each conversation, every n."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = _turns(conversations).withColumn("n", F.row_number().over(order))
    # The exclusive or of the turns' hashes; each hash covers the turn's position.
    rolled = [
        F.bit_xor(F.xxhash64(F.lit(seed), "n", F.length("role"), "role", "text")).over(so_far) for seed in (1, 2)
    ]
    return turns.select(
        "conv_id", "n", F.struct(*[h.alias(f"h{i}") for i, h in enumerate(rolled)]).alias("hash"),
        F.lead("n").over(order).isNull().alias("is_last"),
    )


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()


def format_chats(
    conversations: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>"
) -> DataFrame:
    """One training text per maximal conversation of ``conv_id, turn, role, text``.

    Returns ``conv_id, n_turns, n_logged, text``.  ``n_logged`` counts the equal
    conversations that the row stands for.  Each turn is rendered as ``opening``, role,
    newline, text, ``closing``, newline.  A marker that a role or text itself contains gets a
    backslash after its first character, so no text can pass for the start or end of a turn;
    markers of one character are left as they are.

    Turns are ordered by number, those without one last.  A row that repeats another
    counts once; a null role or text is an empty one.  Turns without a conversation id
    belong to none and are left out.  Other columns are ignored.
    """
    prefixes = stored(turn_prefixes(conversations), "chat-prefixes")
    longer = prefixes.filter("not is_last").select("n", "hash").distinct()
    maximal = (
        prefixes.filter("is_last")
        .groupBy("n", "hash")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
        .join(longer, ["n", "hash"], "left_anti")
        .select("conv_id", F.col("n").alias("n_turns"), "n_logged")
    )

    def escaped(text: Column) -> Column:
        for marker in (opening, closing):
            if len(marker) > 1:
                text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    def rendered(turn: Column) -> Column:
        return F.concat(F.lit(opening), escaped(turn.role), F.lit("\n"), escaped(turn.text), F.lit(f"{closing}\n"))

    # Nulls sort first in an array, so missing turn numbers are flagged.
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    return (
        _turns(conversations)
        .join(maximal, "conv_id")
        .groupBy("conv_id", "n_turns", "n_logged")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "n_turns", "n_logged", F.array_join(F.transform("turns", rendered), "").alias("text"))
    )
