"""Incident star schema for dashboards, with surrogate keys that are stable across loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.parsing import parse_date
from blotter.functions.text import canonical, null_if_empty
from blotter.functions.vocabulary import is_closed
from blotter.operators.joins import prepare_lookup
from blotter.operators.ranking import number_rows
from blotter.session import run_concurrently
from blotter.sources import files
from blotter.sources.catalog import EXTRACTS
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.readers import read_table
from blotter.sources.workspace import resolve_output_dir
from blotter.sources.writers import write_parquet

# Maps each dimension to its source column.
DIMENSIONS = {
    "area": "area_name",
    "offence": "crm_cd_desc",
    "premise": "premis_desc",
    "place": "address",
}


def build_incident_mart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load new extracts into the star schema and return the facts joined to their dimensions.

    Dimension members are uppercased with normalized whitespace; null and empty values map to a single null member.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/incident_mart"
    for extract in EXTRACTS:
        if extract.name not in _list_loaded_extracts(spark, folder):
            incidents_df = read_table(
                spark,
                data_dir,
                extract,
                "dr_no",
                "date_occ",
                "status_desc",
                *DIMENSIONS.values(),
            )
            load_extract(folder, incidents_df, extract.name)
    return read_mart(spark, folder)


def load_extract(folder: str, incidents_df: DataFrame, extract_name: str) -> None:
    """Load an extract's new dimension members, then its facts. Repeating or restarting a load is idempotent."""
    spark = incidents_df.sparkSession
    if extract_name in _list_loaded_extracts(spark, folder):
        return
    member_columns = {
        dimension: null_if_empty(canonical(column))
        for dimension, column in DIMENSIONS.items()
    }
    facts_df = incidents_df.withColumns(
        {"occurred_on": parse_date("date_occ"), "closed": is_closed(), **member_columns}
    )
    lookup_dfs = run_concurrently(
        spark,
        [
            partial(_add_members, folder, facts_df.select(dimension), extract_name)
            for dimension in DIMENSIONS
        ],
    )
    for dimension, lookup_df in zip(DIMENSIONS, lookup_dfs):
        facts_df = facts_df.join(
            lookup_df, col(dimension).eqNullSafe(col("member"))
        ).drop("member")
    keys = [f"{dimension}_key" for dimension in DIMENSIONS]
    write_parquet(
        facts_df.select("dr_no", "occurred_on", "closed", *keys),
        f"{folder}/facts/extract_name={extract_name}",
    )
    files.create_marker(spark, f"{folder}/_loaded/{extract_name}")


def read_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Read the facts from all completed loads, with each dimension's key and member."""
    partition_paths = [
        f"{folder}/facts/extract_name={name}"
        for name in _list_loaded_extracts(spark, folder)
    ]
    facts_df = spark.read.option("basePath", f"{folder}/facts").parquet(
        *partition_paths
    )
    columns = ["extract_name", "dr_no", "occurred_on", "closed"]
    for dimension in DIMENSIONS:
        dimension_df = (
            dimension_table(spark, folder, dimension)
            .read()
            .withColumnRenamed("member", dimension)
        )
        facts_df = facts_df.join(prepare_lookup(dimension_df), f"{dimension}_key")
        columns += dimension_df.columns
    return facts_df.select(columns)


def dimension_table(spark: SparkSession, folder: str, dimension: str) -> KeyedTable:
    """Return a dimension table with one row per `member` and the surrogate key `<dimension>_key`."""
    return KeyedTable(
        spark,
        f"{folder}/{dimension}",
        f"{dimension}_key bigint, member string",
        [f"{dimension}_key"],
    )


def _list_loaded_extracts(spark: SparkSession, folder: str) -> list[str]:
    return files.list_markers(spark, f"{folder}/_loaded")


def _add_members(folder: str, values: DataFrame, load_name: str) -> DataFrame:
    """Insert new members with the next sequential surrogate keys, and return the full dimension as a lookup."""
    table = dimension_table(values.sparkSession, folder, values.columns[0])
    existing_df = table.read()
    new_members_df = number_rows(
        values.toDF("member").distinct().subtract(existing_df.select("member")),
        ["member"],
    )
    table.upsert(
        new_members_df.withColumn(table.key[0], col("position") + existing_df.count()),
        load_name,
    )
    return prepare_lookup(table.read())
