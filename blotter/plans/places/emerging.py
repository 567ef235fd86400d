"""Detect grid cells with a significant increase in incidents over their historical baseline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    explode,
    lit,
    log,
    month,
    sequence,
    when,
    year,
)

from blotter.functions.clock import truncate_to_month
from blotter.functions.geo import grid_cell
from blotter.functions.parsing import parse_date
from blotter.operators.joins import prepare_lookup
from blotter.operators.parsed import filter_valid_coordinates, filter_parsed
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint


def emerging_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = 100,
    history_months: int = 12,
    false_alarm_rate: float = 0.05,
) -> DataFrame:
    """Flag grid cells whose monthly report count significantly exceeds what cell history and regional totals predict.

    Under the null hypothesis, a cell's reports split between the month and the preceding `history_months` in the same
    ratio as the region's, which controls for seasonality and trend. `score` is the log-likelihood ratio against that
    hypothesis, and exp(-score) bounds the probability of an excess this large. `p_value` multiplies the bound by the
    number of cells tested in the month (Bonferroni correction), so `false_alarm_rate` applies per month, not per cell.
    Months without a full history window are skipped.
    """
    incidents = filter_valid_coordinates(
        read_incidents(spark, data_dir, "dr_no", "date_occ", "lat", "lon")
    )
    cell_counts = checkpoint(
        filter_parsed(incidents, month_start=truncate_to_month(parse_date("date_occ")))
        .groupBy(*grid_cell(cells_per_degree), "month_start")
        .agg(count_distinct("dr_no").alias("reports"))
    ).withColumn("month_no", year("month_start") * 12 + month("month_start"))
    history_window = (
        Window.partitionBy("cell_row", "cell_col")
        .orderBy("month_no")
        .rangeBetween(-history_months, -1)
    )
    first_month_no = cell_counts.select(F.min("month_no")).scalar()
    return (
        cell_counts.withColumn(
            "history_reports", coalesce(F.sum("reports").over(history_window), lit(0))
        )
        .filter(col("month_no") >= first_month_no + history_months)
        .join(prepare_lookup(_regional_totals(cell_counts, history_months)), "month_no")
        .withColumn(
            "expected_reports",
            col("history_reports") * (col("region_now") / col("region_before")),
        )
        .withColumn("score", _log_likelihood_ratio())
        .withColumn("p_value", exp(-col("score")) * col("cells_tested"))
        .filter(
            (col("reports") > col("expected_reports"))
            & (col("p_value") <= false_alarm_rate)
        )
        .select(
            "month_start",
            "cell_row",
            "cell_col",
            "reports",
            "history_reports",
            "expected_reports",
            "score",
            "p_value",
        )
    )


def _regional_totals(cell_counts: DataFrame, history_months: int) -> DataFrame:
    """Return current and historical report totals and an upper bound on non-empty cells for each month with history."""
    is_current_month = col("months_later") == 0
    return (
        cell_counts.groupBy("month_no")
        .agg(F.sum("reports").alias("reports"), count("*").alias("cells"))
        .withColumn("months_later", explode(sequence(lit(0), lit(history_months))))
        .groupBy((col("month_no") + col("months_later")).alias("month_no"))
        .agg(
            F.sum(when(is_current_month, col("reports"))).alias("region_now"),
            F.sum(when(~is_current_month, col("reports"))).alias("region_before"),
            F.sum("cells").alias("cells_tested"),
        )
        .dropna()
    )


def _log_likelihood_ratio() -> Column:
    cell_total = col("reports") + col("history_reports")
    region_total = col("region_now") + col("region_before")

    def llr_term(cell_column: str, region_column: str) -> Column:
        return when(
            col(cell_column) > 0,
            col(cell_column)
            * log(
                (col(cell_column) / cell_total) / (col(region_column) / region_total)
            ),
        )

    return llr_term("reports", "region_now") + coalesce(
        llr_term("history_reports", "region_before"), lit(0.0)
    )
