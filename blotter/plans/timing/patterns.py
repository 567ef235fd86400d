"""Weekly patterns, daily spikes and reporting delays. All times are wall-clock times, as recorded in the sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_diff,
    explode,
    hour,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
    upper,
    weekday,
)

from blotter.functions.numeric import safe_percent
from blotter.functions.parsing import parse_date, parse_time
from blotter.operators import quantiles
from blotter.operators.parsed import filter_parsed
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per area for each of the 168 hours of the week (weekday 1 is Monday), for shift planning."""
    incidents = read_incidents(spark, data_dir, "area_name", "date_occ").filter(
        isnotnull("area_name")
    )
    hour_of_week = struct("weekday", "hour_of_day")
    area_profiles = (
        filter_parsed(incidents, time=parse_time("date_occ"))
        .groupBy(
            "area_name",
            (weekday("time") + 1).alias("weekday"),
            hour("time").alias("hour_of_day"),
        )
        .count()
        .groupBy("area_name")
        .agg(
            map_from_entries(collect_list(struct(hour_of_week, "count"))).alias("week"),
            F.sum("count").alias("area_rows"),
        )
    )
    return (
        area_profiles.withColumn("weekday", explode(sequence(lit(1), lit(7))))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .withColumn(
            "incident_rows", coalesce(try_element_at("week", hour_of_week), lit(0))
        )
        .withColumn("share", safe_percent("incident_rows", "area_rows"))
        .drop("week", "area_rows")
    )


def daily_incident_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_days: int = 28,
    factor: int = 3,
    min_reports: int = 3
) -> DataFrame:
    """Flag days on which an area's report count exceeds `factor` times its trailing `baseline_days` average.

    Days without reports count as 0 in the baseline. The first `baseline_days` of the data have no full baseline and
    are never flagged.
    """
    incidents = read_incidents(
        spark, data_dir, "dr_no", "area_name", "date_occ"
    ).filter(isnotnull("area_name"))
    daily_counts = checkpoint(
        filter_parsed(incidents, occurred_on=parse_date("date_occ"))
        .groupBy("area_name", "occurred_on")
        .agg(count_distinct("dr_no").alias("reports"))
    )
    baseline_window = (
        Window.partitionBy("area_name")
        .orderBy(unix_date("occurred_on"))
        .rangeBetween(-baseline_days, -1)
    )
    first_day = daily_counts.select(F.min("occurred_on")).scalar()
    report_count = col("reports")
    return (
        daily_counts.withColumn(
            "before", coalesce(F.sum(report_count).over(baseline_window), lit(0))
        )
        .filter(date_diff("occurred_on", first_day) >= baseline_days)
        .filter(
            (report_count >= min_reports)
            & (report_count * baseline_days > col("before") * factor)
        )
        .select(
            "area_name",
            "occurred_on",
            "reports",
            (col("before") / baseline_days).alias("baseline"),
        )
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay in calendar days from occurrence to reporting per offence, with exact percentiles.

    Records with a report date before the occurrence date are excluded.
    """
    incidents = read_incidents(spark, data_dir, "crm_cd_desc", "date_occ", "date_rptd")
    delays = (
        filter_parsed(
            incidents, days=date_diff(parse_date("date_rptd"), parse_date("date_occ"))
        )
        .filter(col("days") >= 0)
        .withColumn("offence", upper("crm_cd_desc"))
    )
    return (
        quantiles.histogram(delays, ["offence"], "days")
        .groupBy("offence")
        .agg(
            F.sum("frequency").alias("incident_rows"),
            quantiles.mean().alias("mean_days"),
            quantiles.percentile(50).alias("median_days"),
            quantiles.percentile(90).alias("p90_days"),
            quantiles.percentile(99).alias("p99_days"),
            F.max("value").alias("max_days"),
        )
    )
