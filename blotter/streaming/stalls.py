"""Streaming detection of open cases that have become inactive.

Each case's updates are bucketed into periods as long as the inactivity threshold, so a stall can only start at the
last update of a period and end at the first update of a later one. Only these two are kept in state per period. This
keeps state small for very active cases and makes redelivered updates idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lead,
    lit,
    make_dt_interval,
    struct,
)

from blotter.functions.clock import DAY, time_bucket, to_epoch_seconds
from blotter.functions.vocabulary import is_closed
from blotter.plans.cases.progress import EVENT_TIME_ORDER
from blotter.sources.catalog import STATUS_UPDATES
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.workspace import resolve_output_dir
from blotter.streaming.arrivals import read_arrivals
from blotter.streaming.runtime import stream_sink_table, run_foreach_batch

_KEY = ["dr_no", "period"]
_PERIODS_SCHEMA = (
    "dr_no string, period bigint, first_at timestamp_ntz, silent_since timestamp_ntz, update_id bigint, "
    "status_desc string, resumed_at timestamp_ntz, stalled boolean"
)


def stream_stalled_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    file_format: str = "parquet",
    days: int = 90,
) -> DataFrame:
    """Maintain a table of open-status updates followed by more than `days` of inactivity, and when each case resumed.

    The current time is the latest event time across all cases. A late update shortens or retracts the stall it falls
    within. `days` must not change between runs that share an output directory.
    """
    updates_df = read_arrivals(spark, data_dir, [STATUS_UPDATES], file_format).filter(
        isnotnull("status_desc")
    )
    periods_df = (
        updates_df.groupBy(
            "dr_no",
            time_bucket(to_epoch_seconds("changed_at"), days * DAY - 1).alias("period"),
        )
        .agg(
            F.min("changed_at").alias("first_at"),
            F.max(struct(*EVENT_TIME_ORDER, "status_desc")).alias("last"),
        )
        .select(*_KEY, "first_at", "last.*")
        .withColumnRenamed("changed_at", "silent_since")
    )
    folder = f"{resolve_output_dir(spark, output_dir)}/stalled_cases"
    table = stream_sink_table(spark, folder, _PERIODS_SCHEMA, _KEY)
    run_foreach_batch(
        periods_df, "update", partial(_upsert_stalls, table, days), folder, every
    )
    return (
        table.read()
        .filter("stalled")
        .select("update_id", "dr_no", "status_desc", "silent_since", "resumed_at")
    )


def _upsert_stalls(
    table: KeyedTable, days: int, changed: DataFrame, load_name: str
) -> None:
    """Atomically upsert all periods of the changed cases, plus any newly stalled periods of other cases."""
    existing_df = table.read()
    changed = changed.persist()
    try:
        latest_df = (
            existing_df.select("silent_since")
            .union(changed.select("silent_since"))
            .select(F.max("silent_since"))
        )
        max_event_time = lit(
            latest_df.select(latest_df[0].cast("string")).first()[0]
        ).cast("timestamp_ntz")
        idle_time = coalesce("resumed_at", max_event_time) - col("silent_since")
        is_stalled = ~is_closed() & (idle_time > make_dt_interval(lit(days)))

        case_ids_df = changed.select("dr_no").distinct()
        unchanged_df = (
            existing_df.join(case_ids_df, "dr_no", "left_semi")
            .join(changed, _KEY, "left_anti")
            .select(changed.columns)
        )
        resumed_at = lead("first_at").over(
            Window.partitionBy("dr_no").orderBy("period")
        )
        recomputed_df = changed.union(unchanged_df).withColumn("resumed_at", resumed_at)
        newly_stalled_df = (
            existing_df.filter(is_stalled & ~col("stalled"))
            .join(case_ids_df, "dr_no", "left_anti")
            .drop("stalled")
        )
        table.upsert(
            recomputed_df.unionByName(newly_stalled_df).withColumn(
                "stalled", is_stalled
            ),
            load_name,
        )
    finally:
        changed.unpersist()
