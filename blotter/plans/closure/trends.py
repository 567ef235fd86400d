"""Closure rate comparisons across areas and years. After one aggregation pass, only a few rows per area remain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    grouping_id,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    upper,
)

from blotter.functions.numeric import safe_percent
from blotter.operators.ranking import rank_within
from blotter.plans.closure.counts import (
    close_rate_sort_order,
    case_count_aggs,
    read_closure_counts,
    summed_case_count_aggs,
    with_close_rate,
)
from blotter.sources.readers import read_incidents

# Aggregation levels of the year/area cube, indexed by grouping ID.
_GROUPING_LEVELS = ["year_area", "year", "area", "all"]


def closure_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all areas by closure rate within each year and include the overall yearly rate."""
    year_window = Window.partitionBy("year")
    return with_close_rate(read_closure_counts(spark, data_dir)).withColumns(
        {
            "year_rate": safe_percent(
                F.sum("closed_cases").over(year_window),
                F.sum("total_cases").over(year_window),
            ),
            "rank": rank_within(["year"], close_rate_sort_order()),
        }
    )


def closure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closure rates by year and area, with subtotals for each and a grand total, identified by `level`."""
    level = get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias("level")
    cube = (
        read_closure_counts(spark, data_dir)
        .cube("year", "area_name")
        .agg(level, *summed_case_count_aggs())
    )
    return with_close_rate(
        cube.select("level", "year", "area_name", "total_cases", "closed_cases")
    )


def closure_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's year-over-year change in case count (percent) and closure rate (percentage points).

    Both are null if the area had no cases in the previous year; there is no fallback to an earlier year.
    """
    prev_year_window = (
        Window.partitionBy("area_name").orderBy("year").rangeBetween(-1, -1)
    )
    prev_cases, prev_rate = (
        F.max(name).over(prev_year_window) for name in ("total_cases", "close_rate")
    )
    return with_close_rate(read_closure_counts(spark, data_dir)).select(
        "year",
        "area_name",
        "total_cases",
        "close_rate",
        safe_percent(col("total_cases") - prev_cases, prev_cases).alias("case_growth"),
        (col("close_rate") - prev_rate).alias("rate_change"),
    )


def area_closure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each area's yearly counts into an array sorted by year, for feeds that need one record per area."""
    yearly_counts = struct("year", "total_cases", "closed_cases")
    return (
        read_closure_counts(spark, data_dir)
        .groupBy("area_name")
        .agg(
            count("*").cast("int").alias("year_count"),
            sort_array(collect_list(yearly_counts)).alias("history"),
        )
    )


def adjusted_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's closure rate with the expected rate for its offence mix.

    Some offences have low closure rates everywhere, so the offence mix biases an unadjusted ranking. `expected_rate`
    applies the regional rate for each offence to the area's records. `z_score` is the difference between actual and
    expected closures, in standard deviations.
    """
    incidents = read_incidents(
        spark, data_dir, "area_name", "crm_cd_desc", "status_desc"
    )
    offence_window = Window.partitionBy("offence")
    cases = col("total_cases")
    close_prob = col("chance")
    expected_closed = F.sum(cases * close_prob)
    variance = F.sum(cases * close_prob * (1 - close_prob))
    return (
        incidents.filter(isnotnull("area_name"))
        .groupBy("area_name", upper("crm_cd_desc").alias("offence"))
        .agg(*case_count_aggs())
        .withColumn(
            "chance",
            F.sum("closed_cases").over(offence_window)
            / F.sum(cases).over(offence_window),
        )
        .groupBy("area_name")
        .agg(
            *summed_case_count_aggs(),
            safe_percent(F.sum("closed_cases"), F.sum(cases)).alias("close_rate"),
            safe_percent(expected_closed, F.sum(cases)).alias("expected_rate"),
            try_divide(F.sum("closed_cases") - expected_closed, sqrt(variance)).alias(
                "z_score"
            ),
        )
    )
