"""Purge juvenile cases from the archived incidents and status updates once their retention period has expired.

A purge first persists a write-ahead plan: the expired cases and the rows to retain in each affected year partition.
Only then are those partitions overwritten, so a purge interrupted at any point can be completed by the next run.
"""

import logging
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, greatest, lit

from blotter.functions.parsing import parse_date, parse_time
from blotter.functions.vocabulary import JUVENILE_STATUSES
from blotter.operators.joins import KeyFilter
from blotter.session import run_concurrently
from blotter.sources import files
from blotter.sources.catalog import EARLIER_EXTRACT, STATUS_UPDATES
from blotter.sources.readers import read_incidents, read_table
from blotter.sources.workspace import resolve_output_dir
from blotter.sources.writers import append_new, copy_partitions, write_parquet

log = logging.getLogger(__name__)

_SCHEMAS = {"incidents": EARLIER_EXTRACT.schema, "updates": STATUS_UPDATES.schema}
_UNKNOWN_YEAR = 0


def purge_juvenile_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: str = "2021-01-01",
) -> DataFrame:
    """Delete juvenile cases with no activity since `cutoff` from the archived incidents and status updates.

    If the archive doesn't exist, both tables are first copied from the sources, partitioned by year. Cases are never
    partially deleted, and those with no valid timestamp are retained. Only affected partitions are rewritten, and
    `erased_cases` logs each case once. Returns every case ever archived, its `erased` flag and remaining row counts.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/case_archive"
    if not files.exists(spark, f"{folder}/_stored"):
        _archive_sources(spark, data_dir, folder)
    for plan in {*files.list_markers(spark, f"{folder}/_planned")} - {
        *files.list_markers(spark, f"{folder}/_done")
    }:
        _apply_purge_plan(spark, folder, plan)

    plan = uuid.uuid4().hex
    _write_purge_plan(read_archive(spark, folder), cutoff, f"{folder}/_plans/{plan}")
    files.create_marker(spark, f"{folder}/_planned/{plan}")
    _apply_purge_plan(spark, folder, plan)
    files.remove(spark, f"{folder}/_plans/{plan}")
    for stale_plan in files.list_markers(spark, f"{folder}/_plans"):
        log.warning(
            "A purge that stopped left copies of rows in %s/_plans/%s; remove them",
            folder,
            stale_plan,
        )

    remaining = _cases(read_archive(spark, folder)).withColumn("erased", lit(False))
    erased = spark.read.parquet(f"{folder}/erased_cases").select(
        "dr_no", lit(True), lit(0), lit(0)
    )
    return remaining.select("dr_no", "erased", "incident_rows", "update_rows").union(
        erased
    )


def read_archive(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the archived `incidents` and `updates`. The `year` partition column is 0 for rows with no valid time."""
    readers = {
        name: spark.read.schema(f"{schema}, year int")
        for name, schema in _SCHEMAS.items()
    }
    return {
        name: reader.parquet(f"{folder}/{name}") for name, reader in readers.items()
    }


def _archive_sources(spark: SparkSession, data_dir: str, folder: str) -> None:
    sources = {
        "incidents": (
            read_incidents(spark, data_dir).drop("extract_name"),
            parse_date("date_occ"),
        ),
        "updates": (read_table(spark, data_dir, STATUS_UPDATES), col("changed_at")),
    }
    for name, (df, time_col) in sources.items():
        write_parquet(
            df.withColumn("year", coalesce(F.year(time_col), lit(_UNKNOWN_YEAR))),
            f"{folder}/{name}",
            ["year"],
        )
    files.create_marker(spark, f"{folder}/_stored")


def _cases(tables: Mapping[str, DataFrame]) -> DataFrame:
    activity_time = greatest(parse_time("date_occ"), parse_time("date_rptd"))
    incidents = tables["incidents"].select(
        "dr_no", "status_desc", activity_time.alias("at"), lit(True).alias("listed")
    )
    return (
        incidents.union(
            tables["updates"].select("dr_no", "status_desc", "changed_at", lit(False))
        )
        .groupBy("dr_no")
        .agg(
            bool_or(col("status_desc").isin(*JUVENILE_STATUSES)).alias("juvenile"),
            F.max("at").alias("last_activity"),
            count_if("listed").alias("incident_rows"),
            count_if(~col("listed")).alias("update_rows"),
        )
    )


def _write_purge_plan(
    tables: Mapping[str, DataFrame], cutoff: str, plan_dir: str
) -> None:
    expired = _cases(tables).filter(
        col("juvenile") & (col("last_activity") < lit(cutoff).cast("timestamp_ntz"))
    )
    cases = write_parquet(
        expired.drop("juvenile", "last_activity"), f"{plan_dir}/cases"
    )
    case_filter = KeyFilter(cases.select("dr_no"))
    for name, df in tables.items():
        affected_years = case_filter.listed(df).select("year").distinct()
        years = [
            year
            for (year,) in write_parquet(
                affected_years, f"{plan_dir}/{name}_years"
            ).collect()
        ]
        retained = case_filter.unlisted(df.filter(col("year").isin(years)))
        copy_partitions(retained, f"{plan_dir}/{name}", ["year"])


def _apply_purge_plan(spark: SparkSession, folder: str, plan: str) -> None:
    """Overwrite the affected year partitions and log the purged cases. This operation is idempotent."""
    plan_dir = f"{folder}/_plans/{plan}"
    overwrite_tasks = [
        partial(
            write_parquet,
            retained.filter(col("year") == year).drop("year"),
            f"{folder}/{name}/year={year}",
        )
        for name, retained in read_archive(spark, plan_dir).items()
        for (year,) in spark.read.parquet(f"{plan_dir}/{name}_years").collect()
    ]
    run_concurrently(spark, overwrite_tasks)
    append_new(
        spark.read.parquet(f"{plan_dir}/cases"), f"{folder}/erased_cases", ["dr_no"]
    )
    files.create_marker(spark, f"{folder}/_done/{plan}")
