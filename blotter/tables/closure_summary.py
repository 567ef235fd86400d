"""Maintain closure counts per year and area incrementally, one extract at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from blotter.plans.closure.counts import (
    CLOSURE_COLUMNS,
    aggregate_closure_counts,
    summed_case_count_aggs,
    with_close_rate,
)
from blotter.sources.catalog import EXTRACTS
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.readers import read_table
from blotter.sources.workspace import resolve_output_dir


def refresh_closure_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load new extracts into the closure summary without reading those already loaded.

    Returns the summary, where `added_cases` is the number of cases from the most recently loaded extract.
    """
    table = closure_summary_table(spark, resolve_output_dir(spark, output_dir))
    for extract in EXTRACTS:
        if extract.name not in table.load_names():
            add_extract(
                table,
                read_table(spark, data_dir, extract, *CLOSURE_COLUMNS),
                extract.name,
            )
    added_cases = when(
        col("last_extract") == table.load_names()[-1], col("last_added")
    ).otherwise(0)
    return (
        with_close_rate(table.read())
        .withColumn("added_cases", added_cases)
        .drop("last_extract", "last_added")
    )


def closure_summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the summary table. Each row records the last extract that updated it and how many cases that added."""
    counts_schema = (
        "year int, area_name string, total_cases bigint, closed_cases bigint"
    )
    schema = f"{counts_schema}, last_extract string, last_added bigint"
    return KeyedTable(
        spark,
        f"{folder}/closure_summary",
        schema,
        key=["year", "area_name"],
        partition_by=["year"],
    )


def add_extract(table: KeyedTable, incidents_df: DataFrame, extract_name: str) -> None:
    """Add an extract's counts to the existing totals, unless an extract with that name is already loaded.

    Only the years and areas present in the extract are written. The counts and the load record are committed
    atomically, so a restart can't double-count the extract.
    """
    loaded_extracts = table.load_names()
    if extract_name in loaded_extracts:
        return
    counts_df = aggregate_closure_counts(incidents_df).withColumn(
        "last_added", col("total_cases")
    )
    if loaded_extracts:
        counts_df = (
            counts_df.unionByName(
                table.read().drop("last_extract", "last_added"),
                allowMissingColumns=True,
            )
            .groupBy(*table.key)
            .agg(*summed_case_count_aggs(), F.sum("last_added").alias("last_added"))
            .filter(isnotnull("last_added"))
        )
    table.upsert(counts_df.withColumn("last_extract", lit(extract_name)), extract_name)
