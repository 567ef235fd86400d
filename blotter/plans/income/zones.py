"""Reports on income and census data deduplicated by ZIP code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    isnotnull,
    lit,
    upper,
    when,
)

from blotter.functions.numeric import safe_percent, safe_ratio
from blotter.functions.parsing import parse_currency, parse_integer, parse_number
from blotter.operators.joins import prepare_lookup
from blotter.operators.parsed import filter_valid_coordinates
from blotter.operators.ranking import number_rows
from blotter.plans.closure.counts import case_count_aggs, summed_case_count_aggs
from blotter.sources.catalog import BLOCK_ZONES, CENSUS, INCOME
from blotter.sources.readers import read_incidents, read_table

_METRIC_COLUMNS = ("income", "population", "age", "size")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine income and census data into one row per `zip_code` in a single aggregation.

    Household `income`, `population`, median `age` and household `size` each take the maximum positive value, or null
    if there is none. `community` is the alphabetically first uppercased name, and `income_per_person` is `income / size`.
    """
    incomes = read_table(spark, data_dir, INCOME).select(
        "zip_code",
        upper("community").alias("community"),
        parse_currency("estimated_median_income").alias("income"),
    )
    census = read_table(
        spark,
        data_dir,
        CENSUS,
        "zip_code",
        "total_population",
        "median_age",
        "average_household_size",
    )
    demographics = census.select(
        "zip_code",
        parse_integer("total_population").cast("bigint").alias("population"),
        parse_number("median_age").alias("age"),
        parse_number("average_household_size").alias("size"),
    )
    max_positive_aggs = [
        F.max(when(col(name) > 0, col(name))).alias(name) for name in _METRIC_COLUMNS
    ]
    return (
        incomes.unionByName(demographics, allowMissingColumns=True)
        .filter(isnotnull("zip_code"))
        .groupBy("zip_code")
        .agg(F.min("community").alias("community"), *max_positive_aggs)
        .withColumn("income_per_person", col("income") / col("size"))
    )


def read_point_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid numeric coordinate pair to its `zip_code`, taking the lowest if there are several."""
    blocks = filter_valid_coordinates(
        read_table(spark, data_dir, BLOCK_ZONES).filter(isnotnull("zip_code"))
    )
    return blocks.groupBy("lat", "lon").agg(F.min("zip_code").alias("zip_code"))


def community_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted mean, minimum and maximum income per person across each community's ZIP codes."""
    per_capita_income = col("income_per_person")
    return (
        _drop_incomplete_zones(read_zones(spark, data_dir))
        .groupBy("community")
        .agg(
            count("*").alias("zones"),
            F.sum("population").alias("population"),
            (F.sum(per_capita_income * col("population")) / F.sum("population")).alias(
                "income_per_person"
            ),
            F.min(per_capita_income).alias("lowest"),
            F.max(per_capita_income).alias("highest"),
        )
    )


def zip_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct reports per 1,000 residents across all years, and income per person, for each populated ZIP code."""
    incidents = filter_valid_coordinates(
        read_incidents(spark, data_dir, "dr_no", "lat", "lon")
    )
    report_counts = (
        incidents.join(
            prepare_lookup(read_point_zones(spark, data_dir)), ["lat", "lon"]
        )
        .groupBy("zip_code")
        .agg(count_distinct("dr_no").alias("reports"))
    )
    return (
        read_zones(spark, data_dir)
        .filter(isnotnull("population"))
        .join(report_counts, "zip_code", "left")
        .fillna(0, "reports")
        .withColumn("per_1000_residents", safe_ratio("reports", "population", per=1000))
        .select(
            "zip_code",
            "population",
            "reports",
            "per_1000_residents",
            "income_per_person",
        )
    )


def income_decile_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incident and closure rates by ZIP code income decile, from 1 (lowest) to 10 (highest)."""
    zones = _drop_incomplete_zones(read_zones(spark, data_dir)).select(
        "zip_code", "population", "income_per_person"
    )
    ranked = number_rows(zones, ["income_per_person", "zip_code"])
    decile = floor(safe_ratio(col("position") - 1, lit(ranked.count()), per=10)) + 1
    incidents = filter_valid_coordinates(
        read_incidents(spark, data_dir, "status_desc", "lat", "lon")
    )
    case_counts = (
        incidents.groupBy("lat", "lon")
        .agg(*case_count_aggs())
        .join(read_point_zones(spark, data_dir), ["lat", "lon"])
        .groupBy("zip_code")
        .agg(*summed_case_count_aggs())
    )
    return (
        ranked.join(case_counts, "zip_code", "left")
        .fillna(0, ["total_cases", "closed_cases"])
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            count("*").alias("zones"),
            F.sum("population").alias("population"),
            *summed_case_count_aggs()
        )
        .select(
            "decile",
            "zones",
            "population",
            col("total_cases").alias("incident_rows"),
            safe_ratio("total_cases", "population", per=1000).alias(
                "per_1000_residents"
            ),
            safe_percent("closed_cases", "total_cases").alias("close_rate"),
        )
    )


def _drop_incomplete_zones(zones: DataFrame) -> DataFrame:
    return zones.dropna(subset=["population", "income_per_person"])
