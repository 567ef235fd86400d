"""Convert the raw files to Parquet without changing their values."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from blotter.operators.frequencies import value_counts
from blotter.session import run_concurrently, temporary_settings
from blotter.sources.catalog import (
    CENSUS,
    DICTIONARY,
    EXTRACTS,
    INCOME,
    STATIONS,
    Table,
)
from blotter.sources.csv_files import END_WITH_LINE, SPAN_LINES, read_csv
from blotter.sources.readers import RAW_FORMATS, find_source, read_dictionary, read_raw
from blotter.sources.workspace import resolve_output_dir
from blotter.sources.writers import with_raw_headers, write_parquet

RAW_SOURCES = (*EXTRACTS, STATIONS, INCOME, CENSUS, DICTIONARY)

# Whole-stage codegen fuses the unquoting of all columns into one method, but the JVM won't JIT-compile methods over
# 8,000 bytes. With this limit, wide sources are parsed by smaller methods that do get compiled.
CONVERSION_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def ingest_to_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    column_totals: bool = True,
) -> DataFrame:
    """Convert the five CSV sources and the method dictionary to Parquet, overwriting existing datasets.

    Nothing is cast, trimmed or filtered, and headers are preserved; only the dictionary's lines are split into two
    columns. The output directory can be used as any job's `data_dir`. Returns control totals for every column
    written. Computing them shuffles every distinct value; if `column_totals` is false, only row counts are returned.
    """
    folder = resolve_output_dir(spark, output_dir)

    def convert_and_profile(table: Table) -> DataFrame:
        written_df = convert_source(spark, data_dir, table, folder)
        stats_df = (
            value_counts(written_df)
            if column_totals
            else written_df.agg(count("*").alias("row_count"))
        )
        return stats_df.select(lit(table.name).alias("dataset"), "*")

    with temporary_settings(spark, CONVERSION_SETTINGS):
        counts_df = reduce(
            DataFrame.union,
            run_concurrently(
                spark, [partial(convert_and_profile, table) for table in RAW_SOURCES]
            ),
        )
    if not column_totals:
        return counts_df
    value = col("value")
    frequency = col("frequency")
    return counts_df.groupBy("dataset", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNotNull(), frequency).otherwise(0)).alias("non_null"),
        count(value).alias("distinct_values"),
        F.sum(coalesce(length(value) * frequency, lit(0))).alias("total_chars"),
    )


def convert_source(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    folder: str,
    write: Callable[[DataFrame, str], DataFrame] = write_parquet,
) -> DataFrame:
    """Overwrite the table's dataset in `folder` from its raw source, and return the written rows.

    A CSV source is first scanned in single-line mode. If a line ends with an unclosed quote, it is converted again
    in multiline mode, unless the data directory specifies `END_WITH_LINE`. `write` may therefore be called twice,
    in which case the second call's output replaces the first.
    """
    source = find_source(spark, data_dir, table, RAW_FORMATS)
    target_path = f"{folder}/{table.name}.parquet"
    if (
        table is DICTIONARY
        or source is None
        or source.format != "csv"
        or source.open_quotes == END_WITH_LINE
    ):
        return write(read_for_conversion(spark, data_dir, table), target_path)
    observation = Observation()
    written_df = write(
        read_csv(spark, source.path, END_WITH_LINE, observation), target_path
    )
    return (
        write(read_csv(spark, source.path, SPAN_LINES), target_path)
        if observation.get["open_lines"]
        else written_df
    )


def read_for_conversion(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw source with its output schema: all columns, including unknown ones, under their raw headers.

    Output from an earlier conversion in the same directory is never read as the source.
    """
    if table is DICTIONARY:
        return with_raw_headers(
            read_dictionary(spark, data_dir, RAW_FORMATS), DICTIONARY
        )
    return read_raw(spark, data_dir, table, RAW_FORMATS)
