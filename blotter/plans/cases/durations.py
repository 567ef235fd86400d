"""Time from filing to first closure, for reports that appear in the status feed.

Closures dated before the filing day are ignored, and so is any later reopening.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    date_diff,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    product,
    struct,
    when,
)

from blotter.functions.parsing import parse_date
from blotter.functions.vocabulary import is_closed
from blotter.operators import quantiles
from blotter.operators.parsed import filter_parsed
from blotter.operators.ranking import first_per_key
from blotter.sources.catalog import STATUS_UPDATES
from blotter.sources.readers import read_incidents, read_table


def time_to_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of closed cases and the mean and median days to closure per area."""
    return (
        quantiles.histogram(read_tracked_cases(spark, data_dir), ["area_name"], "days")
        .groupBy("area_name")
        .agg(
            F.sum("frequency").alias("tracked_cases"),
            F.max("valued").alias("closed_cases"),
            F.sum(when(col("value") <= 30, col("frequency")).otherwise(0)).alias(
                "closed_in_30_days"
            ),
            quantiles.mean().alias("mean_days"),
            quantiles.median().alias("median_days"),
        )
    )


def closure_survival(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = (7, 30, 90, 365)
) -> DataFrame:
    """Estimate per area the percentage of cases that are still open a given number of days after filing.

    Averages over closed cases are biased in favour of areas that leave hard cases open. The Kaplan-Meier estimator
    also includes open cases, right-censored at the end of the feed.
    """
    feed_end_date = (
        read_table(spark, data_dir, STATUS_UPDATES)
        .select(F.max("changed_at").cast("date"))
        .scalar()
    )
    observed_days = coalesce(
        "days", greatest(date_diff(feed_end_date, "filed_on"), lit(0))
    )
    at_risk = F.sum("cases").over(Window.partitionBy("area_name").orderBy(desc("day")))

    def survival_at(days: int) -> Column:
        survival_probability = product(
            when(col("day") <= days, col("stays_open")).otherwise(1)
        )
        return struct(
            lit(days).alias("days"), (100 * survival_probability).alias("open_percent")
        )

    return (
        read_tracked_cases(spark, data_dir)
        .withColumn("day", observed_days)
        .groupBy("area_name", "day")
        .agg(count("*").alias("cases"), count("days").alias("closures"))
        .withColumn("stays_open", 1 - col("closures") / at_risk)
        .groupBy("area_name")
        .agg(
            F.sum("cases").alias("tracked_cases"),
            array(*map(survival_at, horizons)).alias("curve"),
        )
        .select("area_name", "tracked_cases", inline("curve"))
    )


def read_tracked_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each report with updates: its first filing's `area_name` and `filed_on`, and `days` to closure or null."""
    incidents = read_incidents(
        spark, data_dir, "dr_no", "area_name", "date_rptd"
    ).filter(isnotnull("area_name"))
    filings = filter_parsed(incidents, filed_on=parse_date("date_rptd"))
    # Collect distinct dates rather than updates, so the array stays bounded even for a heavily updated case.
    closure_dates = collect_set(when(is_closed(), col("changed_at").cast("date")))
    tracked = (
        read_table(spark, data_dir, STATUS_UPDATES)
        .groupBy("dr_no")
        .agg(closure_dates.alias("closing_days"))
    )
    closed_on = array_min(F.filter("closing_days", lambda day: day >= col("filed_on")))
    return (
        first_per_key(filings, ["dr_no"], ["filed_on", "area_name"])
        .join(tracked, "dr_no")
        .select(
            "dr_no",
            "area_name",
            "filed_on",
            date_diff(closed_on, "filed_on").alias("days"),
        )
    )
