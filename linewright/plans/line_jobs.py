"""Jobs over the line tables: record joins, sorts, word counts and their reports.

Every job takes the Spark session and the folder holding the tables, reads the
whole tables and returns a DataFrame.  Jobs that write files write them eagerly
to a fresh folder under the session's checkpoint folder (or to ``out_dir``) and
return rows computed from the stored data, so what is returned is what was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewright.operators import deliveries, joins, ordering, records, revisions, sketches, skew, words
from linewright.session import new_output_dir, scratch_root, tune_for_skew
from linewright.sinks.text import write_quarantine, write_tsv
from linewright.sources.tables import load_table, record_lines

TOP_K = 100
SECONDARY_SORT_PARTITIONS = 16


def _all_record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.union_inputs(record_lines(spark, tables_dir))


def tagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and price lines of both tables parsed into ``id, payload, is_name``."""
    return records.tag_records(_all_record_lines(spark, tables_dir))


def union_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both line sets as one input, each row labelled with its table."""
    return _all_record_lines(spark, tables_dir)


def rejected_record_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Name and price lines that do not parse into a record, stored as a quarantine table."""
    bad = records.rejected_record_lines(_all_record_lines(spark, tables_dir)).select(
        "source", "line_id", "path", "byte_offset", "line"
    )
    return write_quarantine(bad, out_dir or new_output_dir(spark, "rejected-records"))


def _keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged records carrying ``source, line_id``, which identify each record."""
    return records.tag_records(_all_record_lines(spark, tables_dir), keep=["source", "line_id"])


def _salts(spark: SparkSession, recs: DataFrame) -> dict[str, int]:
    """Salt buckets for the ids that hold more than a task's fair share of the prices."""
    return joins.hot_price_ids(recs, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _ordered_join(spark: SparkSession, tables_dir: str, order: list) -> DataFrame:
    """``id, name, price, pos`` of the name and price join; equal rows are sorted and stored as one."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    joined = joins.join_counted(tagged_records(spark, tables_dir), partitions)
    return ordering.order_counted_with_positions(joined, order, F.col("names") * F.col("prices"), joins.expanded)


def name_price_join_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join every price to its name by id; write ``name<TAB>price`` ordered by id, name, price.

    Returns ``pos, name, price`` where ``pos`` is the line's position in the
    written output.  Fails if ``out_dir`` exists.
    """
    tune_for_skew(spark)
    ranked = _ordered_join(spark, tables_dir, ["id", "name", "price"])
    write_tsv(ranked, out_dir or new_output_dir(spark, "name-price-join"), ["name", "price"])
    return ranked.select("pos", "name", "price")


def labelled_price_join_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The join with ``<name>-<id>`` labels, ids ascending and prices descending, as text."""
    tune_for_skew(spark)
    label = joins.label()
    ranked = _ordered_join(spark, tables_dir, [F.col("id").asc(), F.col("price").desc(), label.asc()]).withColumn("label", label)
    write_tsv(ranked, out_dir or new_output_dir(spark, "labelled-join"), ["label", "price"])
    return ranked.select("pos", "label", "price")


def cogroup_desc_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every record grouped by id, ids descending then payload ascending, written as text."""
    recs = tagged_records(spark, tables_dir).select("id", "payload")
    ranked = ordering.with_positions(ordering.cogroup_by_id_desc(recs))
    write_tsv(ranked, out_dir or new_output_dir(spark, "cogroup-desc"), ["id", "payload"])
    return ranked.select("pos", "id", "payload")


def order_by_payload_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record by payload descending, then id; names come before numbers."""
    recs = tagged_records(spark, tables_dir).select("id", "payload")
    ranked = ordering.with_positions(ordering.order_by_payload_desc(recs))
    return ranked.select("pos", "id", "payload")


def carry_group_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id, the first record of a letter-first order paired with every later record."""
    tune_for_skew(spark)
    recs = _keyed_records(spark, tables_dir)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = skew.salts_for(skew.hot_keys(recs, "id", 2.0 / partitions), partitions)
    return joins.carry_group_head(recs, identity=["source", "line_id"], salts=hot)


def price_stats_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named id: price record count and the smallest and largest numeric price."""
    return joins.price_stats_per_name(tagged_records(spark, tables_dir))


def orphan_price_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with prices but no name, and how many prices the join drops for each."""
    return joins.orphan_price_ids(tagged_records(spark, tables_dir))


def conflicting_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that more than one distinct name claims."""
    return joins.conflicting_names(tagged_records(spark, tables_dir))


def prices_per_name_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined prices per ``(id, name)``: the group sizes of the name and price join."""
    return joins.prices_per_name(tagged_records(spark, tables_dir))


def id_frequency_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids ranked by their number of price records, with each id's share of all prices."""
    prices = tagged_records(spark, tables_dir).where(~F.col("is_name"))
    counts = words.key_frequency(prices, "id")
    ranked = ordering.order_with_positions(counts, [F.col("cnt").desc(), F.col("id").asc()])
    # The share's total is summed over the stored ranking, not by aggregating the prices again.
    return words.with_share(ranked).select("pos", "id", "cnt", "share")


def join_rows_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids ranked by the rows they add to the name-price join, most first, with their share."""
    per_id = joins.join_rows_per_id(tagged_records(spark, tables_dir))
    ranked = ordering.order_with_positions(
        per_id, [F.col("joined_rows").desc(), F.col("id").asc()]
    )
    return words.with_share(ranked, "joined_rows").select(
        "pos", "id", "n_name_records", "n_price_records", "joined_rows", "share"
    )


def approx_distinct_price_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct ids among price records."""
    prices = tagged_records(spark, tables_dir).where(~F.col("is_name"))
    return sketches.approx_distinct(prices, "id")


def orphan_id_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For price ids that no name claims, the named ids one typing error away."""
    return joins.orphan_id_candidates(tagged_records(spark, tables_dir))


def price_quantiles_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quartiles and 90th percentile of each named id's numeric prices."""
    return joins.price_quantiles(tagged_records(spark, tables_dir))


# Corrected files -----------------------------------------------------------


def _lines_with_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = record_lines(spark, tables_dir)
    return records.union_inputs(tables | {"corrected_lines": load_table(spark, tables_dir, "corrected_lines")})


def name_in_force_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price with the name its id had when the price landed; later renames change nothing."""
    identity = ["source", "line_id"]
    keep = ["landed_at", "path", "byte_offset", *identity]
    recs = records.tag_records(_lines_with_corrections(spark, tables_dir), keep=keep)
    return revisions.names_in_force(recs, _salts(spark, recs), identity)


def delivery_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that a later delivery of a name or price file holds more or less often than the one before."""
    return revisions.delivery_changes(_lines_with_corrections(spark, tables_dir))


# Pair lines ----------------------------------------------------------------


def _pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "pair_lines")


def parse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab-separated pair lines split into ``key, value``; short lines dropped."""
    return records.parse_pairs(_pair_lines(spark, tables_dir))


def rejected_pair_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pair lines that :func:`parse_pairs` drops, stored as a quarantine table."""
    bad = records.rejected_pair_lines(_pair_lines(spark, tables_dir)).select(
        "line_id", "path", "byte_offset", "line"
    )
    return write_quarantine(bad, out_dir or new_output_dir(spark, "rejected-pairs"))


def order_pairs_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pairs sorted by key descending then value ascending, written as one ordered text output."""
    pairs = parse_pairs(spark, tables_dir)
    ranked = ordering.with_positions(ordering.order_pairs(pairs))
    write_tsv(ranked, out_dir or new_output_dir(spark, "order-pairs"), ["key", "value"])
    return ranked.select("pos", "key", "value")


def secondary_sort(
    spark: SparkSession,
    tables_dir: str,
    n: int = SECONDARY_SORT_PARTITIONS,
    out_dir: str | None = None,
) -> DataFrame:
    """Pairs in ``n`` hash partitions by key, each sorted; one text file per partition."""
    scratch_root(spark)
    pairs = parse_pairs(spark, tables_dir)
    stored = ordering.secondary_sort(pairs, n).checkpoint(eager=True)
    write_tsv(stored, out_dir or new_output_dir(spark, "secondary-sort"), ["key", "value"])
    return stored


def pair_key_frequency_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair keys ranked by their number of lines."""
    counts = words.key_frequency(parse_pairs(spark, tables_dir), "key")
    ranked = ordering.order_with_positions(counts, [F.col("cnt").desc(), F.col("key").asc()])
    return ranked.select("pos", "key", "cnt")


def approx_pair_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per pair key, counted with partial aggregation; never below the true count."""
    return sketches.key_counts(parse_pairs(spark, tables_dir), "key")


# Prose lines ---------------------------------------------------------------


def _prose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "text_lines")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence in the prose lines."""
    return words.tokenize(_prose(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct token."""
    return words.word_count(tokenize(spark, tables_dir))


def word_count_desc_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Token counts, most frequent first, written as ``word<TAB>count`` text."""
    ranked = ordering.with_positions(words.word_count_desc(word_count(spark, tables_dir)))
    write_tsv(ranked, out_dir or new_output_dir(spark, "word-count-desc"), ["word", "cnt"])
    return ranked.select("pos", "word", "cnt")


def top_k_words(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent tokens with their counts."""
    return words.top_k_words(word_count(spark, tables_dir), k)


def swap_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts re-keyed by count: the ``(count, word)`` pairs a ranking stage reads."""
    return records.swap_key_value(word_count(spark, tables_dir), key="word", value="cnt")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens."""
    return sketches.approx_distinct(tokenize(spark, tables_dir), "word")


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent tokens, from a sketch of bounded size."""
    return sketches.heavy_hitters(tokenize(spark, tables_dir), "word", k)


# Delivery reports ----------------------------------------------------------


def _every_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.union_inputs(
        {name: load_table(spark, tables_dir, name) for name in ("name_lines", "price_lines", "pair_lines", "text_lines")}
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of any line table delivered more than once, with their deliveries and lines."""
    return deliveries.redelivered_files(_every_line_table(spark, tables_dir), by=["source"])


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of any line table that landed after their ``dt=`` folder date."""
    return deliveries.late_landings(_every_line_table(spark, tables_dir), by=["source"])


def line_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where a delivered file of any line table lost lines (offsets that do not follow on)."""
    return deliveries.line_offset_gaps(_every_line_table(spark, tables_dir), by=["source"])
