"""Clean incident data once, upstream of all analyses, by casting columns or quarantining invalid rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count_if, size, split, when, year

from blotter.functions.geo import is_valid_point
from blotter.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_time,
)
from blotter.functions.text import concat_matching_names, tokens
from blotter.functions.vocabulary import CLOSED_STATUSES, OPEN_STATUSES, is_closed
from blotter.operators.parsed import with_computed
from blotter.session import run_concurrently
from blotter.sources.catalog import INCIDENT_COLUMNS
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import resolve_output_dir, materialize_to_parquet
from blotter.sources.writers import write_metrics, write_parquet


def typed_incidents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all rows of both extracts to one typed table, partitioned by year. Unparseable values become null."""
    required_columns = [
        column
        for column in INCIDENT_COLUMNS
        if column not in ("premis_desc", "address")
    ]
    parsed_df = read_incidents(spark, data_dir, *required_columns).withColumns(
        {
            "occurred_at": parse_time("date_occ"),
            "lat": parse_number("lat"),
            "lon": parse_number("lon"),
        }
    )
    typed_df = parsed_df.select(
        "extract_name",
        "dr_no",
        "occurred_at",
        year("occurred_at").alias("year"),
        parse_date("date_rptd").alias("reported_on"),
        "area_name",
        "crm_cd_desc",
        parse_integer("vict_age").alias("victim_age"),
        is_closed().alias("closed"),
        size(tokens("mocodes")).alias("code_count"),
        *[
            when(is_valid_point("lat", "lon"), col(axis)).alias(axis)
            for axis in ("lat", "lon")
        ],
    )
    return write_parquet(
        typed_df,
        f"{resolve_output_dir(spark, output_dir)}/typed_incidents",
        partition_by=["year"],
    )


def validate_incidents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split the extracts into a clean table and a quarantine table of rows that analyses would drop or misread.

    Also writes failure counts per rule. Returns the quarantined rows' extract name, report number and `failed_rules`.
    """
    folder = resolve_output_dir(spark, output_dir)
    validated_df = materialize_to_parquet(
        with_failed_rules(read_incidents(spark, data_dir))
    )
    is_valid = col("failed_rules") == ""
    outputs = {
        "clean_incidents": validated_df.filter(is_valid).drop("failed_rules"),
        "quarantined_incidents": validated_df.filter(~is_valid),
    }
    writes = [
        partial(write_parquet, df, f"{folder}/{name}") for name, df in outputs.items()
    ]
    _, quarantined_df = run_concurrently(spark, writes)
    failure_counts = [
        count_if(array_contains(split("failed_rules", ","), rule)).alias(rule)
        for rule in _validation_rules()
    ]
    write_metrics(quarantined_df.agg(*failure_counts), f"{folder}/rule_failures")
    return quarantined_df.select("extract_name", "dr_no", "failed_rules")


def with_failed_rules(incidents_df: DataFrame) -> DataFrame:
    """Add `failed_rules`: the comma-separated names of the rules a row fails, or an empty string if it is valid."""
    failed_rules = concat_matching_names(
        {
            rule: ~condition.eqNullSafe(True)
            for rule, condition in _validation_rules().items()
        }
    )
    parsed_df = with_computed(
        incidents_df, latitude=parse_number("lat"), longitude=parse_number("lon")
    )
    return with_computed(parsed_df, failed_rules=failed_rules).drop(
        "latitude", "longitude"
    )


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, by rule name. A null result counts as a failure."""
    return {
        "date": parse_date("date_occ").isNotNull(),
        "area": col("area_name") != "",
        "offence": col("crm_cd_desc") != "",
        "age": col("vict_age").isNull() | (parse_integer("vict_age") >= 0),
        "status": col("status_desc").isin(*CLOSED_STATUSES, *OPEN_STATUSES),
        "point": is_valid_point("latitude", "longitude"),
    }
