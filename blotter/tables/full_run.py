"""Resumable end-to-end batch pipeline, from the raw files to the four main reports."""

import logging
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from blotter.plans.closure.counts import CLOSURE_COLUMNS
from blotter.plans.closure.top_areas import unrounded_top_areas
from blotter.plans.income.per_person import (
    INCOME_COLUMNS,
    HOUSEHOLD_SIZE_COLUMNS,
    income_per_person_parquet,
)
from blotter.plans.methods.weapons import WEAPON_COLUMNS
from blotter.plans.stations.distance import weapon_distances
from blotter.plans.victims.age_bands import VICTIM_COLUMNS, victim_age_bands
from blotter.session import run_concurrently, temporary_settings
from blotter.sources import files
from blotter.sources.catalog import CENSUS, EXTRACTS, INCOME, Table
from blotter.sources.readers import conform_to_schema
from blotter.sources.workspace import resolve_run_dir
from blotter.sources.writers import write_parquet
from blotter.tables.conversion import (
    CONVERSION_SETTINGS,
    RAW_SOURCES,
    convert_source,
    read_for_conversion,
)

log = logging.getLogger(__name__)

REPORTS = {
    "victim_age_bands": victim_age_bands,
    "closure_top_areas": unrounded_top_areas,
    "income_per_person": income_per_person_parquet,
    "weapon_incident_distance": weapon_distances,
}

# Columns the reports require from each source. Sources not listed here require all their columns.
_REQUIRED_COLUMNS = {
    **{
        extract.name: sorted({*VICTIM_COLUMNS, *CLOSURE_COLUMNS, *WEAPON_COLUMNS})
        for extract in EXTRACTS
    },
    INCOME.name: INCOME_COLUMNS,
    CENSUS.name: HOUSEHOLD_SIZE_COLUMNS,
}

_MANIFEST_SCHEMA = pa.schema(
    [
        pa.field("output_name", pa.string(), nullable=False),
        pa.field("row_count", pa.int64(), nullable=False),
        pa.field("written_in", pa.int32(), nullable=False),
    ]
)


class _CompletionMarker(NamedTuple):
    """Fields parsed from a marker named `<output>.<attempt>.<row count>`. Legacy markers omit the row count."""

    attempt: int
    row_count: int | None = None


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Convert the raw files and write the four main reports. Reusing a `run_id` resumes that run.

    Nothing is written unless every source has the required headers. Each completed output gets a marker, and outputs
    without one are rewritten from scratch. `stop_after` names the last report to write.
    Returns a manifest of completed outputs, each with its `row_count` and attempt number (`written_in`).
    """
    if stop_after not in (None, *REPORTS):
        raise ValueError(f"stop_after must be one of {', '.join(REPORTS)}")
    folder = resolve_run_dir(spark, output_dir, "all_reports", run_id)
    completed = _read_completion_markers(spark, folder)
    attempt = max((marker.attempt for marker in completed.values()), default=0) + 1
    row_counts = {}

    def write_and_count(name: str, df: DataFrame, path: str) -> DataFrame:
        observation = Observation()
        written_df = write_parquet(
            df.observe(observation, count("*").alias("row_count")), path
        )
        row_counts[name] = observation.get["row_count"]
        return written_df

    def mark_complete(name: str) -> None:
        files.create_marker(
            spark, f"{folder}/_finished/{name}.{attempt}.{row_counts[name]}"
        )
        log.info("Finished %s", name)

    def convert_table(table: Table) -> None:
        convert_source(
            spark, data_dir, table, folder, partial(write_and_count, table.name)
        )
        mark_complete(table.name)

    def write_report(name: str, df: DataFrame) -> None:
        write_and_count(name, df, f"{folder}/{name}.parquet")
        mark_complete(name)

    pending_tables = [table for table in RAW_SOURCES if table.name not in completed]
    raw_dfs = run_concurrently(
        spark,
        [
            partial(read_for_conversion, spark, data_dir, table)
            for table in pending_tables
        ],
    )
    for table, raw_df in zip(pending_tables, raw_dfs):
        conform_to_schema(raw_df, table, _REQUIRED_COLUMNS.get(table.name, ()))
    with temporary_settings(spark, CONVERSION_SETTINGS):
        run_concurrently(
            spark, [partial(convert_table, table) for table in pending_tables]
        )

    report_names = (
        list(REPORTS)[: list(REPORTS).index(stop_after) + 1] if stop_after else REPORTS
    )
    run_concurrently(
        spark,
        [
            partial(write_report, name, REPORTS[name](spark, folder))
            for name in report_names
            if name not in completed
        ],
    )
    return _build_manifest(spark, folder)


def _read_completion_markers(
    spark: SparkSession, folder: str
) -> dict[str, _CompletionMarker]:
    markers = (
        marker.split(".") for marker in files.list_markers(spark, f"{folder}/_finished")
    )
    return {name: _CompletionMarker(*map(int, fields)) for name, *fields in markers}


def _build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest from the completion markers. An output is only read if its marker has no row count."""

    def count_rows(name: str, marker: _CompletionMarker) -> int:
        return (
            spark.read.parquet(f"{folder}/{name}.parquet").count()
            if marker.row_count is None
            else marker.row_count
        )

    outputs = [
        {
            "output_name": name,
            "row_count": count_rows(name, marker),
            "written_in": marker.attempt,
        }
        for name, marker in _read_completion_markers(spark, folder).items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(outputs, _MANIFEST_SCHEMA))
