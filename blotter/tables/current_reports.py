"""Maintain a table with one current row per report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, struct, when

from blotter.operators.ranking import first_per_key
from blotter.sources.catalog import EARLIER_EXTRACT, INCIDENT_COLUMNS, LATER_EXTRACT
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.readers import read_table
from blotter.sources.workspace import resolve_output_dir

_VALUE_COLUMNS = [column for column in INCIDENT_COLUMNS if column != "dr_no"]


def merge_extracts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the later extract into the current reports table.

    If the table doesn't exist, it is initialized from the earlier extract. Returns every report with its
    `merge_action`: `inserted`, `updated`, `unchanged`, or `kept` if it is absent from the later extract.
    """
    table = current_reports_table(spark, resolve_output_dir(spark, output_dir))
    if not table.load_names():
        merge_extract(
            table, read_table(spark, data_dir, EARLIER_EXTRACT), EARLIER_EXTRACT.name
        )
    return merge_extract(
        table, read_table(spark, data_dir, LATER_EXTRACT), LATER_EXTRACT.name
    )


def current_reports_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the current reports table. Each row records the last merge that included it and the action taken."""
    schema = f"{EARLIER_EXTRACT.schema}, merge_action string, merge_no int"
    return KeyedTable(spark, f"{folder}/current_reports", schema, key=["dr_no"])


def merge_extract(
    table: KeyedTable, extract_df: DataFrame, extract_name: str
) -> DataFrame:
    """Upsert an extract, overwriting all columns of matched reports, and return the table with `merge_action`.

    The extract is deduplicated by keeping each report's first row, ordered by all value columns ascending, nulls last.
    """
    merge_no = len(table.load_names())
    incoming_df = first_per_key(
        extract_df, ["dr_no"], [asc_nulls_last(column) for column in _VALUE_COLUMNS]
    )
    action = lit("inserted")
    if merge_no:
        # The semi-join avoids shuffling a large table when the extract is small.
        matched_df = table.read().join(
            extract_df.select("dr_no").distinct(), "dr_no", "left_semi"
        )
        existing_df = matched_df.select(
            "dr_no", struct(*_VALUE_COLUMNS).alias("stored")
        )
        incoming_df = incoming_df.join(existing_df, "dr_no", "left")
        action = (
            when(col("stored").isNull(), action)
            .when(col("stored") == struct(*_VALUE_COLUMNS), "unchanged")
            .otherwise("updated")
        )
    table.upsert(
        incoming_df.withColumns({"merge_action": action, "merge_no": lit(merge_no)}),
        extract_name,
    )
    current_action = when(col("merge_no") == merge_no, col("merge_action")).otherwise(
        "kept"
    )
    return table.read().select(*INCIDENT_COLUMNS, current_action.alias("merge_action"))
