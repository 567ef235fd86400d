"""Profile each extract to detect missing values and data drift before analysis."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    length,
    lit,
    struct,
    upper,
    when,
)

from blotter.functions.numeric import safe_percent
from blotter.operators.frequencies import value_counts
from blotter.operators.ranking import number_rows
from blotter.plans.quality.repeats import extract_row_count_aggs
from blotter.sources.catalog import EXTRACTS
from blotter.sources.readers import read_incidents, read_table


def profile_incident_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null, empty and distinct counts, maximum length and mode for each raw column of both extracts.

    All statistics are derived from value counts computed for every column in a single scan.
    """
    counts_by_extract = [
        value_counts(read_table(spark, data_dir, extract)).withColumn(
            "extract_name", lit(extract.name)
        )
        for extract in EXTRACTS
    ]
    value = col("value")
    frequency = col("frequency")
    non_null_frequency = when(value.isNotNull(), frequency).otherwise(0)
    return (
        reduce(DataFrame.union, counts_by_extract)
        .groupBy("extract_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(frequency - non_null_frequency).alias("nulls"),
            F.sum(when(value == "", frequency).otherwise(0)).alias("empties"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.min(struct(-non_null_frequency, value))["value"].alias("top_value"),
            F.max(non_null_frequency).alias("top_count"),
        )
    )


def offence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by offence (case-insensitive), per extract and overall, ranked by descending frequency."""
    counts = (
        read_incidents(spark, data_dir, "crm_cd_desc")
        .groupBy(upper("crm_cd_desc").alias("offence"))
        .agg(*extract_row_count_aggs(), count("*").alias("total_rows"))
    )
    ranked = number_rows(counts, [desc("total_rows"), asc_nulls_last("offence")])
    grand_total = ranked.select(F.sum("total_rows")).scalar()
    return ranked.withColumns(
        {
            "position": col("position").cast("int"),
            "share": safe_percent("total_rows", grand_total),
        }
    )
