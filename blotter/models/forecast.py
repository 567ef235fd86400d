"""Forecast monthly incident counts per area.

Counts for small areas are too noisy to estimate seasonality, so seasonal factors are fitted on the whole region, and
level and trend per area. Area-specific seasonality is shrunk towards the regional pattern, more so for areas with few
records. All parameters are fitted from sums over one row per area and month.
"""

import json
import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    element_at,
    from_json,
    greatest,
    inline,
    isnotnull,
    lit,
    months_between,
    sqrt,
    try_divide,
    when,
)

from blotter.functions.clock import truncate_to_month
from blotter.functions.parsing import parse_date
from blotter.operators.parsed import filter_parsed
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint, resolve_output_dir
from blotter.sources.writers import write_metrics

_HALF_LIFE_YEARS = 5

# Data coverage starts at the first month that reaches this fraction of the typical monthly count.
_COVERAGE_START_THRESHOLD = 0.25

# Prior strengths: the record count in a calendar month at which the data and the prior have equal weight. The region
# is shrunk towards no seasonality, and each area towards the regional seasonality.
_REGION_PRIOR = 30
_AREA_PRIOR = 3_000


def forecast_area_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = 2025,
) -> DataFrame:
    """Forecast each area's monthly counts for `year` from earlier years, and return them with the actual counts.

    Saves the RMSE of the forecast and of a seasonal naive baseline that repeats the previous year.
    """
    incidents = read_incidents(spark, data_dir, "area_name", "date_occ").filter(
        isnotnull("area_name")
    )
    counts = checkpoint(
        filter_parsed(incidents, month_start=truncate_to_month(parse_date("date_occ")))
        .groupBy("area_name", "month_start")
        .agg(F.count("*").alias("actual_rows"))
    )
    baseline = counts.select("area_name", add_months("month_start", 12), "actual_rows")
    comparison = checkpoint(
        forecast_year(counts, year)
        .join(counts, ["area_name", "month_start"], "left")
        .join(
            baseline.toDF("area_name", "month_start", "repeated_rows"),
            ["area_name", "month_start"],
            "left",
        )
        .fillna(0, ["actual_rows", "repeated_rows"])
    )
    rmse_exprs = [
        sqrt(avg(F.pow(col(f"{method}_rows") - col("actual_rows"), 2))).alias(
            f"{method}_rmse"
        )
        for method in ("forecast", "repeated")
    ]
    metrics = comparison.agg(avg("actual_rows").alias("mean_actual_rows"), *rmse_exprs)
    write_metrics(metrics, f"{resolve_output_dir(spark, output_dir)}/forecast_metrics")
    return comparison.select("area_name", "month_start", "actual_rows", "forecast_rows")


def forecast_year(counts: DataFrame, year: int) -> DataFrame:
    """Return `forecast_rows` for each month of `year` and each area with history, using only earlier `actual_rows`."""
    history = counts.filter(F.year("month_start") < year)
    regional_counts = dict(
        history.groupBy("month_start").agg(F.sum("actual_rows")).collect()
    )
    coverage = _coverage_weights(regional_counts, year)
    last_month = date(year - 1, 12, 1)
    seasonality = element_at(
        lit(_seasonal_factors(regional_counts, coverage)), F.month("month_start")
    )
    is_past = F.year("month_start") < year
    calendar = coverage | {date(year, month, 1): 0.0 for month in range(1, 13)}
    calendar_json = json.dumps(
        [
            {"month_start": str(start), "coverage": weight}
            for start, weight in calendar.items()
        ]
    )
    area_months = (
        history.select("area_name")
        .distinct()
        .select(
            "*",
            inline(
                from_json(
                    lit(calendar_json),
                    "array<struct<month_start: date, coverage: double>>",
                )
            ),
        )
        .join(history, ["area_name", "month_start"], "left")
        .withColumn("actual_rows", when(is_past, coalesce("actual_rows", lit(0))))
        .withColumns(
            {
                "x": months_between("month_start", lit(last_month)) / 12,
                "y": col("actual_rows") / seasonality,
            }
        )
    )

    def smoothed_month_total(column: str) -> Column:
        month_window = Window.partitionBy("area_name", F.month("month_start"))
        return (
            F.sum(when(is_past, col(column) * col("coverage")).otherwise(0)).over(
                month_window
            )
            + _AREA_PRIOR
        )

    area_adjustment = smoothed_month_total("actual_rows") / smoothed_month_total(
        "expected"
    )
    return (
        _with_trend(area_months)
        .withColumn("expected", greatest("trend", lit(0.0)) * seasonality)
        .select(
            "area_name",
            "month_start",
            (col("expected") * area_adjustment).alias("forecast_rows"),
        )
        .filter(~is_past)
    )


def _coverage_weights(regional_counts: dict[date, int], year: int) -> dict[date, float]:
    """Return each past month's weight: 1 once coverage starts, and before that its count relative to a typical month.

    Every record contributes, but an outlier date doesn't introduce decades of zero-count months after it.
    """
    median_count = _weighted_median_count(regional_counts)
    dense_months = (
        start
        for start, n in regional_counts.items()
        if n >= _COVERAGE_START_THRESHOLD * median_count
    )
    first_month = min(dense_months, default=date(year - 1, 12, 1))
    month_starts = (
        date(past_year, month, 1)
        for past_year in range(first_month.year, year)
        for month in range(1, 13)
    )
    outlier_weights = {
        start: n / median_count
        for start, n in regional_counts.items()
        if start < first_month
    }
    return outlier_weights | {
        start: 1.0 for start in month_starts if start >= first_month
    }


def _weighted_median_count(regional_counts: dict[date, int]) -> int:
    """Return the median monthly count, weighting each month by the square root of its count.

    Equal weights could be dominated by many outlier dates, and raw counts by a single high-volume month.
    """
    counts = sorted(regional_counts.values())
    cum_weights = list(accumulate(map(math.sqrt, counts)))
    return next(
        (
            count
            for count, cum_weight in zip(counts, cum_weights)
            if cum_weight >= cum_weights[-1] / 2
        ),
        0,
    )


def _seasonal_factors(
    regional_counts: dict[date, int], coverage: dict[date, float]
) -> list[float]:
    """Return the regional seasonal factors for January to December, relative to an average month."""
    totals, month_weights = [0.0] * 12, [0.0] * 12
    for start, weight in coverage.items():
        totals[start.month - 1] += weight * regional_counts.get(start, 0)
        month_weights[start.month - 1] += weight
    average = sum(totals) / sum(month_weights)
    return [
        (total + _REGION_PRIOR) / (average * n + _REGION_PRIOR)
        for total, n in zip(totals, month_weights)
    ]


def _with_trend(area_months: DataFrame) -> DataFrame:
    """Add `trend`: a recency-weighted linear fit per area of the observed `y` against `x`, the time in years.

    The slope is shrunk towards zero according to its variance, and is zero with 12 or fewer effective months.
    """
    x = col("x")
    y = col("y")
    area_window = Window.partitionBy("area_name")
    weight = when(
        y.isNotNull(), col("coverage") * F.pow(lit(2.0), x / _HALF_LIFE_YEARS)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(area_window) / F.sum(weight).over(area_window)

    moments = {
        "mean_x": weighted_mean(x),
        "mean_y": weighted_mean(y),
        "xx": weighted_mean(x * x) - weighted_mean(x) ** 2,
        "xy": weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        "yy": weighted_mean(y * y) - weighted_mean(y) ** 2,
        "effective_months": F.sum(weight).over(area_window) / weighted_mean(weight),
    }
    raw_slope = when(col("effective_months") > 12, col("xy") / col("xx"))
    slope_variance = try_divide(
        F.abs(col("yy") - raw_slope * col("xy")), col("xx") * col("effective_months")
    )
    slope = coalesce(try_divide(raw_slope**3, raw_slope**2 + slope_variance), lit(0.0))
    return area_months.withColumns(moments).withColumn(
        "trend", col("mean_y") + slope * (x - col("mean_x"))
    )
