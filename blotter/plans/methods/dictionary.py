"""MO code dictionary lookups.

Codes are matched as exact strings, so leading zeros matter. No join hints are used: Spark broadcasts the dictionary
if its file size is below the broadcast threshold and falls back to a shuffle join otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    isnotnull,
    posexplode,
    when,
)

from blotter.functions.text import contains_any_keyword, tokens
from blotter.operators.ranking import top_per_group
from blotter.sources.readers import read_dictionary, read_incidents


def explode_mo_codes(incidents: DataFrame) -> DataFrame:
    """Explode `mocodes` into one row per code occurrence, as `mo_code`."""
    return incidents.withColumn("mo_code", explode(tokens("mocodes"))).drop("mocodes")


def find_codes_by_keywords(dictionary: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the distinct `mo_code` values with a description containing any of the keywords."""
    return (
        dictionary.filter(contains_any_keyword("description", keywords))
        .select("mo_code")
        .distinct()
    )


def decode_incident_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record into one row per code and matching dictionary entry, with the code's 1-based `position`."""
    incidents = read_incidents(spark, data_dir, "dr_no", "mocodes")
    return (
        incidents.select(
            "dr_no", posexplode(tokens("mocodes")).alias("place", "mo_code")
        )
        .join(read_dictionary(spark, data_dir), "mo_code")
        .select("dr_no", (col("place") + 1).alias("position"), "mo_code", "description")
    )


def search_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = ("scooter", "café", "$1,200")
) -> DataFrame:
    """Find reports whose offence or MO descriptions contain any keyword, using a case-insensitive literal match."""
    matching_codes = find_codes_by_keywords(
        read_dictionary(spark, data_dir), keywords
    ).toDF("matching_code")
    return (
        read_incidents(spark, data_dir, "dr_no", "crm_cd_desc", "mocodes")
        .withColumn("in_offence", contains_any_keyword("crm_cd_desc", keywords))
        .withColumn("mo_code", explode_outer(tokens("mocodes")))
        .join(matching_codes, col("mo_code") == col("matching_code"), "left")
        .filter(col("in_offence") | col("matching_code").isNotNull())
        .groupBy("dr_no")
        .agg(
            bool_or("in_offence").alias("in_offence"),
            count_distinct("matching_code").alias("matching_codes"),
        )
    )


def code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile incident codes with the dictionary to find unknown codes, unused codes and duplicate definitions."""
    usage_counts = (
        explode_mo_codes(read_incidents(spark, data_dir, "dr_no", "mocodes"))
        .groupBy("mo_code")
        .agg(count("*").alias("uses"), count_distinct("dr_no").alias("reports"))
    )
    usage = (
        when(col("dictionary_lines") == 0, "unknown")
        .when(col("uses") == 0, "unused")
        .otherwise("used")
    )
    return (
        read_definitions(spark, data_dir)
        .join(usage_counts, "mo_code", "full")
        .fillna(0, ["dictionary_lines", "uses", "reports"])
        .withColumn("usage", usage)
    )


def top_codes_per_area(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the top codes per area by distinct report count, with their descriptions."""
    incidents = read_incidents(spark, data_dir, "dr_no", "area_name", "mocodes").filter(
        isnotnull("area_name")
    )
    counts = (
        explode_mo_codes(incidents)
        .groupBy("area_name", "mo_code")
        .agg(count_distinct("dr_no").alias("reports"))
    )
    return (
        top_per_group(counts, ["area_name"], [desc("reports"), "mo_code"], top)
        .join(read_definitions(spark, data_dir), "mo_code", "left")
        .select("area_name", "rank", "mo_code", "description", "reports")
    )


def read_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty `mo_code`, with its minimum `description` and entry count (`dictionary_lines`)."""
    return (
        read_dictionary(spark, data_dir)
        .filter(col("mo_code") != "")
        .groupBy("mo_code")
        .agg(
            F.min("description").alias("description"),
            count("*").alias("dictionary_lines"),
        )
    )
