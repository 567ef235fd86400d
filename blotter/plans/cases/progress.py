"""Case status history, transitions and backlog, derived from the status feed.

Updates are ordered by event time (`changed_at`, then `update_id`), never by arrival time.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_diff,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    when,
)

from blotter.functions.clock import explode_months, truncate_to_month
from blotter.functions.vocabulary import is_closed
from blotter.operators import quantiles
from blotter.operators.ranking import first_per_key
from blotter.operators.runs import collapse_consecutive_runs
from blotter.sources.catalog import STATUS_UPDATES
from blotter.sources.readers import read_incidents, read_table
from blotter.sources.workspace import checkpoint, resolve_output_dir
from blotter.sources.writers import write_parquet

EVENT_TIME_ORDER = ("changed_at", "update_id")


def latest_update_first() -> list[Column]:
    """Return the sort order that puts a case's latest update first."""
    return [desc(column) for column in EVENT_TIME_ORDER]


def read_updates_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the updates with a non-null status, including redeliveries."""
    return read_table(spark, data_dir, STATUS_UPDATES).filter(isnotnull("status_desc"))


def status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each case's status history as SCD Type 2 validity periods; the current period has a null `valid_to`.

    Consecutive updates with the same status share a period, and a redelivered update counts once.
    """
    history = collapse_consecutive_runs(
        read_updates_with_status(spark, data_dir),
        "dr_no",
        EVENT_TIME_ORDER,
        "status_desc",
    ).select(
        "dr_no",
        col("run_no").cast("int").alias("period_no"),
        "status_desc",
        col("starts").alias("valid_from"),
        col("ends").alias("valid_to"),
        col("events").alias("updates"),
    )
    return write_parquet(
        history, f"{resolve_output_dir(spark, output_dir)}/status_history"
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between statuses and measure the calendar days spent in the previous status.

    `reopens` flags transitions from a closed status to an open one, which the closure rates don't show.
    """
    periods = collapse_consecutive_runs(
        read_updates_with_status(spark, data_dir),
        "dr_no",
        EVENT_TIME_ORDER,
        "status_desc",
    )
    is_outgoing = col("step") == col("run_no")
    # Each period ends one transition and starts the next. Grouping by transition number avoids a window per case.
    transitions = (
        periods.withColumn("step", explode(array(col("run_no") - 1, "run_no")))
        .filter(when(is_outgoing, col("ends").isNotNull()).otherwise(col("step") > 0))
        .groupBy("dr_no", "step")
        .agg(
            min_by("status_desc", "run_no").alias("from_status"),
            max_by("status_desc", "run_no").alias("to_status"),
            date_diff(F.max("starts").cast("date"), F.min("starts").cast("date")).alias(
                "days"
            ),
        )
    )
    return (
        quantiles.histogram(transitions, ["from_status", "to_status"], "days")
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("frequency").alias("transitions"),
            quantiles.percentile(50).alias("median_days"),
            quantiles.percentile(90).alias("p90_days"),
        )
        .withColumn("reopens", is_closed("from_status") & ~is_closed("to_status"))
    )


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each area's open and closed cases at the end of every month that the feed spans.

    A case is counted from its first update and may reopen. Instead of being exploded into one row per month, each
    case contributes only its deltas, and a running sum per area turns these into month-end totals.
    """
    updates = read_updates_with_status(spark, data_dir).withColumn(
        "month_start", truncate_to_month("changed_at")
    )
    closed_flag = is_closed().cast("int")
    prev_closed = lag(closed_flag).over(
        Window.partitionBy("dr_no").orderBy("month_start")
    )
    deltas = checkpoint(
        first_per_key(updates, ["dr_no", "month_start"], latest_update_first())
        .withColumns(
            {
                "new": prev_closed.isNull(),
                "closings": closed_flag - coalesce(prev_closed, lit(0)),
            }
        )
        .join(
            case_areas(read_incidents(spark, data_dir, "dr_no", "area_name")), "dr_no"
        )
        .groupBy("area_name", "month_start")
        .agg(count_if("new").alias("new_cases"), F.sum("closings").alias("closings"))
    )
    first_month, last_month = deltas.agg(
        F.min("month_start"), F.max("month_start")
    ).first()
    months = explode_months(lit(first_month).cast("date"), lit(last_month).cast("date"))
    cumulative_window = Window.partitionBy("area_name").orderBy("month_start")
    return (
        deltas.select("area_name")
        .distinct()
        .withColumn("month_start", months)
        .join(deltas, ["area_name", "month_start"], "left")
        .fillna(0, ["new_cases", "closings"])
        .select(
            "area_name",
            "month_start",
            F.sum(col("new_cases") - col("closings"))
            .over(cumulative_window)
            .alias("open_cases"),
            F.sum("closings").over(cumulative_window).alias("closed_cases"),
        )
    )


def case_areas(incidents: DataFrame) -> DataFrame:
    """Return the minimum non-null `area_name` per `dr_no`, omitting cases that have none."""
    with_area = incidents.select("dr_no", "area_name").filter(isnotnull("area_name"))
    return first_per_key(with_area, ["dr_no"], ["area_name"])
