"""Delivery reports over line tables: re-delivered files and late landings.

A line table holds one row per line with the file it came from and when that
file landed.  A file delivered twice has one ``landed_at`` per delivery; a file
whose ``dt=YYYY-MM-DD`` folder date lies before its landing date arrived late.
Both reports aggregate per file, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def redelivered_files(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Files with more than one delivery: ``*by, path, deliveries, lines, first_landed, last_landed``.

    ``lines`` counts every row of the path over all deliveries; ``by`` names
    extra grouping columns, such as the table a line came from.
    """
    per_delivery = lines.groupBy(*by, "path", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_delivery.groupBy(*by, "path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("_n").alias("lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_file.where(F.col("deliveries") > 1)


def late_landings(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deliveries that landed after their folder date: ``*by, path, landed_at, days_late, lines``.

    The folder date is the ``dt=YYYY-MM-DD`` part of the path; a delivery is
    late when its landing date in UTC is after it.  Paths without such a folder
    are skipped.
    """
    folder_date = F.to_date(F.regexp_extract("path", "dt=(\\d{4}-\\d{2}-\\d{2})", 1))
    per_delivery = lines.groupBy(*by, "path", "landed_at").agg(F.count(F.lit(1)).alias("lines"))
    # landed_at is a wall-clock UTC time without a zone, so its date does not
    # depend on the session's time zone.
    days = F.datediff(F.to_date("landed_at"), folder_date)
    return per_delivery.where(F.col("path").rlike("dt=\\d{4}-\\d{2}-\\d{2}")).select(
        *by, "path", "landed_at", days.alias("days_late"), "lines"
    ).where(F.col("days_late") > 0)


def line_offset_gaps(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines after which a delivered file has a hole: ``*by, path, landed_at, byte_offset, next_offset``.

    Each line ends one LF after its UTF-8 bytes, so the next line of the same
    delivery should start at ``byte_offset + octet_length(line) + 1``.  A line
    whose expected successor is missing, and which is not the delivery's last
    line, marks lost lines.

    One scan: each line gives its own start and the start it expects next, and
    both are grouped by delivery and offset, so a large file spreads over many
    tasks.  Nothing follows a delivery's last line, so that line is always among
    those without a successor and tells them where the delivery ends.
    """
    keys = [*by, "path", "landed_at"]
    own = F.struct(F.col("byte_offset").alias("offset"), F.lit(None).cast("long").alias("before"))
    following = F.struct(
        (F.col("byte_offset") + F.octet_length("line") + 1).alias("offset"), F.col("byte_offset").alias("before")
    )
    marks = lines.select(*keys, F.explode(F.array(own, following)).alias("mark"))
    # Copies of a line, and the rare lines that end at the same byte, count once each.
    at_offset = marks.groupBy(*keys, F.col("mark.offset").alias("next_offset")).agg(
        F.count(F.when(F.col("mark.before").isNull(), 1)).alias("_starts"),
        F.collect_set("mark.before").alias("_before"),
    )
    missing = at_offset.where(F.col("_starts") == 0).select(
        *keys, F.explode("_before").alias("byte_offset"), "next_offset"
    )
    last = F.max("byte_offset").over(Window.partitionBy(*keys))
    return missing.withColumn("_last", last).where(F.col("byte_offset") < F.col("_last")).select(
        *keys, "byte_offset", "next_offset"
    )
