"""Maintain a table of each case's current status."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, struct

from blotter.functions.vocabulary import is_closed
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import first_per_key
from blotter.plans.cases.progress import (
    EVENT_TIME_ORDER,
    latest_update_first,
    read_updates_with_status,
)
from blotter.session import run_concurrently
from blotter.sources.catalog import LATER_EXTRACT
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint, resolve_output_dir
from blotter.sources.writers import append_new


def apply_status_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2020-01-01",),
) -> DataFrame:
    """Apply the status update feed to the case status table.

    If the table doesn't exist, it is initialized from the extracts. The feed is split into batches by arrival time at
    the ISO timestamps in `cutoffs`. The latest update by event time is kept regardless of its batch, so batches can
    be replayed or applied out of order. Updates for unknown reports are quarantined instead of inserted.
    """
    folder = resolve_output_dir(spark, output_dir)
    table = case_status_table(spark, folder)
    if not table.load_names():
        table.replace(
            _initial_case_statuses(
                read_incidents(spark, data_dir, "dr_no", "status_desc")
            ),
            "extracts",
        )
    updates_df = read_updates_with_status(spark, data_dir)
    cutoff_filters = [
        col("received_at") < lit(cutoff).cast("timestamp_ntz")
        for cutoff in sorted(cutoffs)
    ]
    for before_start, before_end in pairwise([lit(False), *cutoff_filters, lit(True)]):
        upsert_status_updates(
            table,
            updates_df.filter(before_end & ~before_start),
            f"{folder}/unknown_report_updates",
        )
    return table.read().select(
        "dr_no", "status_desc", is_closed().alias("closed"), "update_id", "changed_at"
    )


def case_status_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the case status table. `update_id` and `changed_at` are null for statuses taken from the extracts."""
    schema = (
        "dr_no string, status_desc string, update_id bigint, changed_at timestamp_ntz"
    )
    return KeyedTable(spark, f"{folder}/case_statuses", schema, key=["dr_no"])


def upsert_status_updates(
    table: KeyedTable, updates_df: DataFrame, quarantine_path: str
) -> None:
    """Upsert each case's latest update if it is newer than the existing row, and quarantine unmatched updates."""
    latest_df = checkpoint(first_per_key(updates_df, ["dr_no"], latest_update_first()))
    matched_df = table.read().join(
        broadcast_if_small(latest_df.select("dr_no")), "dr_no", "left_semi"
    )
    existing_df = matched_df.select("dr_no", struct(*EVENT_TIME_ORDER).alias("stored"))
    joined_df = checkpoint(latest_df.join(existing_df, "dr_no", "left"))
    # Nulls sort first inside a struct, so any update is newer than a row that has never been updated.
    newer_df = joined_df.filter(struct(*EVENT_TIME_ORDER) > col("stored"))
    unmatched_keys_df = broadcast_if_small(
        joined_df.filter(col("stored").isNull()).select("dr_no")
    )
    unmatched_df = (
        updates_df.join(unmatched_keys_df, "dr_no", "left_semi")
        .select(updates_df.columns)
        .distinct()
    )
    writes = [
        partial(table.upsert, newer_df, "updates"),
        partial(append_new, unmatched_df, quarantine_path, ["update_id"]),
    ]
    run_concurrently(table.spark, writes)


def _initial_case_statuses(incidents_df: DataFrame) -> DataFrame:
    """Return each report's minimum status in the later extract, or in the earlier one if it only appears there."""
    priority_order = [
        col("extract_name") != LATER_EXTRACT.name,
        asc_nulls_last("status_desc"),
    ]
    return first_per_key(incidents_df, ["dr_no"], priority_order).withColumns(
        {
            "update_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp_ntz"),
        }
    )
