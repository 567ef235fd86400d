"""MO code co-occurrence. A report's itemset contains the codes from all its records, including unknown codes."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    lit,
    size,
    sort_array,
    split,
    substring_index,
    try_divide,
)

from blotter.functions.clock import DAY, to_epoch_seconds
from blotter.functions.parsing import parse_time
from blotter.functions.text import tokens
from blotter.operators.itemsets import frequent_itemsets
from blotter.operators.joins import broadcast_if_small
from blotter.operators.similarity import similar_pairs
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint


def collect_report_codes(incidents: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per `dr_no` that has codes, with its sorted distinct codes as `items` and any extra aggregates.

    Codes are exploded before collection, so set size is bounded by the vocabulary regardless of the record count.
    """
    return (
        incidents.withColumn("mo_code", explode_outer(tokens("mocodes")))
        .groupBy("dr_no")
        .agg(sort_array(collect_set("mo_code")).alias("items"), *extra_aggs)
        .filter(size("items") > 0)
    )


def code_pair_lift(
    spark: SparkSession, data_dir: str, *, min_reports: int = 5
) -> DataFrame:
    """Compute lift for pairs of codes that occur in the same report. A lift of 1 indicates independence."""
    itemsets = _read_checkpointed_itemsets(spark, data_dir)
    code_counts, pair_counts = frequent_itemsets(itemsets, min_reports, max_size=2)
    code_counts = broadcast_if_small(code_counts)
    count_product = col("reports_a").cast("double") * col("reports_b")
    return (
        as_code_pairs(pair_counts)
        .join(code_counts.toDF("code_a", "reports_a"), "code_a")
        .join(code_counts.toDF("code_b", "reports_b"), "code_b")
        .withColumn("lift", col("together") * float(itemsets.count()) / count_product)
        .select("code_a", "code_b", "together", "reports_a", "reports_b", "lift")
    )


def frequent_code_sets(
    spark: SparkSession, data_dir: str, *, min_reports: int = 10, one_in: int = 1_000
) -> DataFrame:
    """Find code itemsets of any size that occur in at least `min_reports` reports with support of at least `1 / one_in`."""
    itemsets = _read_checkpointed_itemsets(spark, data_dir)
    report_count = itemsets.count()
    frequent_by_size = frequent_itemsets(
        itemsets, max(min_reports, -(-report_count // one_in))
    )
    return reduce(DataFrame.union, frequent_by_size).select(
        col("itemset").alias("codes"),
        size(split("itemset", " ")).alias("set_size"),
        col("sets").alias("reports"),
        try_divide("sets", lit(report_count)).alias("support"),
    )


def similar_method_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.8,
    min_codes: int = 6,
    days: int = 30,
) -> DataFrame:
    """Find report pairs at most `days` apart with similar sets of at least `min_codes` codes, regardless of location.

    Code sets are compared by Jaccard similarity. Each report uses its earliest valid timestamp.
    """
    incidents = read_incidents(spark, data_dir, "dr_no", "mocodes", "date_occ")
    timestamped = incidents.withColumn(
        "second", to_epoch_seconds(parse_time("date_occ"))
    )
    itemsets = collect_report_codes(timestamped, F.min("second").alias("second"))
    eligible_reports = checkpoint(
        itemsets.filter(col("second").isNotNull() & (size("items") >= min_codes))
    )
    pairs = similar_pairs(
        eligible_reports, "dr_no", min_similarity, days * DAY, min_codes
    )
    return pairs.toDF("dr_no_a", "dr_no_b", "similarity")


def as_code_pairs(pair_counts: DataFrame) -> DataFrame:
    """Split two-code itemsets into `code_a` and `code_b`, with their co-occurrence count as `together`."""
    code_a, code_b = (substring_index("itemset", " ", index) for index in (1, -1))
    return pair_counts.select(
        code_a.alias("code_a"), code_b.alias("code_b"), col("sets").alias("together")
    )


def _read_checkpointed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        collect_report_codes(
            read_incidents(spark, data_dir, "dr_no", "mocodes")
        ).select("items")
    )
