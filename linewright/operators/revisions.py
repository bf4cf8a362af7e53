"""Files and names that change over time: what a delivery changed, and which name was in force."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewright.operators import skew


def delivery_changes(lines: DataFrame) -> DataFrame:
    """What each later delivery of a file changed: ``path, landed_at, line, diff``.

    A delivery is all rows of one ``path`` and ``landed_at``.  ``diff`` says how much more
    often (or, below zero, less often) it holds the line than the delivery before it, so
    adding the diffs to the older lines gives the newer ones.  A first delivery gives no row.

    Lines are counted before anything is joined.  Each count then stands with a plus for its
    own delivery and with a minus for the next one, and one sum per line gives the difference.
    """
    counts = lines.groupBy("path", "landed_at", "line").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("path").orderBy("landed_at")
    deliveries = lines.select("path", "landed_at").distinct().select(
        "path",
        "landed_at",
        (F.row_number().over(in_order) == 1).alias("is_first"),
        F.lead("landed_at").over(in_order).alias("next"),
    )
    own = F.when(~F.col("is_first"), F.struct("landed_at", F.col("n").alias("n")))
    following = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("landed_at"), (-F.col("n")).alias("n")))
    signed = counts.join(deliveries, ["path", "landed_at"]).select(
        "path", "line", F.explode(F.array_compact(F.array(own, following))).alias("c")
    )
    summed = signed.groupBy("path", F.col("c.landed_at").alias("landed_at"), "line").agg(F.sum("c.n").alias("diff"))
    return summed.where("diff <> 0")


def names_in_force(records: DataFrame, salts: dict[str, int], identity: Sequence[str]) -> DataFrame:
    """Each price record with the name its id had when it landed: ``id, name, price, landed_at``.

    ``records`` are tagged records with ``landed_at, path, byte_offset`` and the columns in
    ``identity``.  The name in force is the newest that landed no later than the price; of
    names landing together the greatest path, then offset, then name counts.  Prices that
    landed before any name of their id give no row.

    Names and prices of an id are read once, in order of time, and the last name seen is
    carried along, so no price is paired with more than one name.  The prices of the hot
    ids in ``salts`` are spread over several such passes, each with a copy of the names.
    """
    newest = F.max(F.struct("path", "byte_offset", "payload"))["payload"]
    names = records.where("is_name").groupBy("id", "landed_at").agg(newest.alias("name"))
    prices = records.where("NOT is_name").select("id", "landed_at", F.col("payload").alias("price"), *identity)
    events = skew.with_salt(prices, "id", salts, identity).drop(*identity).unionByName(
        skew.copied_per_salt(names, "id", salts), allowMissingColumns=True
    )
    # At one moment names come first, as they have no price.
    so_far = Window.partitionBy("id", skew.SALT).orderBy("landed_at", F.col("price").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = events.withColumn("name", F.last("name", ignorenulls=True).over(so_far))
    return carried.where("price IS NOT NULL AND name IS NOT NULL").select("id", "name", "price", "landed_at")
