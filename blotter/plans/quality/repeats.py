"""Duplicate detection: reports with multiple records, and incidents filed under multiple report numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, upper

from blotter.functions.clock import MINUTE, to_epoch_seconds
from blotter.functions.parsing import parse_time
from blotter.functions.text import concat_matching_names
from blotter.operators.joins import KeyFilter
from blotter.operators.parsed import filter_valid_coordinates, filter_parsed
from blotter.operators.proximity import self_join_within_time, filter_pair_candidates
from blotter.sources.catalog import EARLIER_EXTRACT, INCIDENT_COLUMNS, LATER_EXTRACT
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint


def extract_row_count_aggs() -> tuple[Column, Column]:
    """Return the aggregate expressions `earlier_rows` and `later_rows`, which count the rows from each extract."""
    return (
        count_if(col("extract_name") == EARLIER_EXTRACT.name).alias("earlier_rows"),
        count_if(col("extract_name") == LATER_EXTRACT.name).alias("later_rows"),
    )


def reconcile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with multiple records, along with the columns whose raw values differ between them.

    Duplicates are rare, so duplicate report numbers are identified first, before any full rows are shuffled.
    """
    incidents = read_incidents(spark, data_dir)
    duplicate_keys = (
        incidents.groupBy("dr_no").count().filter(col("count") > 1).select("dr_no")
    )
    mismatch_conditions = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in INCIDENT_COLUMNS
        if name != "dr_no"
    }
    return (
        KeyFilter(checkpoint(duplicate_keys))
        .listed(incidents)
        .groupBy(*INCIDENT_COLUMNS)
        .agg(*extract_row_count_aggs())
        .groupBy("dr_no")
        .agg(
            F.sum("earlier_rows").alias("earlier_rows"),
            F.sum("later_rows").alias("later_rows"),
            count("*").alias("versions"),
            concat_matching_names(mismatch_conditions).alias("differing_columns"),
        )
    )


def double_filed_reports(
    spark: SparkSession, data_dir: str, *, minutes: int = 30
) -> DataFrame:
    """Find pairs of reports with the same coordinates, offence and victim age that occurred at most `minutes` apart."""
    incidents = read_incidents(
        spark, data_dir, "dr_no", "date_occ", "crm_cd_desc", "vict_age", "lat", "lon"
    )
    valid_incidents = filter_valid_coordinates(
        incidents.filter(isnotnull("crm_cd_desc"))
    )
    # Struct fields are compared null-safely, so two null ages match.
    match_key = struct("lat", "lon", upper("crm_cd_desc"), "vict_age").alias(
        "circumstances"
    )
    timestamped = filter_parsed(
        valid_incidents, second=to_epoch_seconds(parse_time("date_occ"))
    )
    records = timestamped.select("dr_no", "second", match_key)
    candidates = checkpoint(
        filter_pair_candidates(records, ["circumstances"], minutes * MINUTE)
    )
    return (
        self_join_within_time(candidates, "dr_no", ["circumstances"], minutes * MINUTE)
        .groupBy(col("dr_no").alias("dr_no_a"), col("other_dr_no").alias("dr_no_b"))
        .agg(F.min(F.abs(col("second") - col("other_second"))).alias("seconds_apart"))
    )
