"""Detect missing and inconsistent location data by comparing records that share an address or coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, trim

from blotter.functions.geo import is_valid_point
from blotter.functions.numeric import safe_percent
from blotter.functions.parsing import parse_number
from blotter.functions.text import canonical
from blotter.operators.joins import prepare_lookup
from blotter.operators.parsed import filter_valid_coordinates, with_computed
from blotter.sources.readers import read_incidents


def recover_missing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest replacements for missing or invalid coordinates, using the most frequent point at the same address.

    All distance and hotspot analyses drop records without valid coordinates. `agreement` is the percentage of the
    address's `located_listings` that match the suggested point.
    """
    incidents = read_incidents(
        spark, data_dir, "dr_no", "area_name", "address", "lat", "lon"
    )
    with_address = incidents.filter(
        col("area_name").isNotNull() & (trim("address") != "")
    )
    records = with_computed(
        with_address, lat=parse_number("lat"), lon=parse_number("lon")
    ).withColumns({"area": canonical("area_name"), "place": canonical("address")})
    has_valid_point = is_valid_point("lat", "lon").eqNullSafe(True)
    point_lookup = _mode_by_key(
        records.filter(has_valid_point), ["place", "area"], ["lat", "lon"]
    )
    return (
        records.filter(~has_valid_point)
        .select("dr_no", "area", "place")
        .distinct()
        .join(prepare_lookup(point_lookup), ["place", "area"])
        .select(
            "dr_no",
            "area",
            "place",
            "lat",
            "lon",
            col("listings").alias("located_listings"),
            "agreement",
        )
    )


def misfiled_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    min_listings: int = 5,
    min_agreement: float = 80
) -> DataFrame:
    """Find reports whose area differs from the most frequent area at their coordinates, ignoring case and spacing.

    These reports count towards the wrong area's closure rate and get distances to the wrong division's stations.
    """
    incidents = read_incidents(
        spark, data_dir, "dr_no", "area_name", "lat", "lon"
    ).filter(isnotnull("area_name"))
    records = filter_valid_coordinates(incidents).withColumn(
        "area", canonical("area_name")
    )
    conflicting_points = (
        _mode_by_key(records, ["lat", "lon"], ["area"])
        .filter(
            (col("listings") >= min_listings)
            & (col("agreement") >= min_agreement)
            & (col("agreement") < 100)
        )
        .withColumnsRenamed({"area": "usual_area", "listings": "point_listings"})
    )
    return (
        records.join(prepare_lookup(conflicting_points), ["lat", "lon"])
        .filter(col("area") != col("usual_area"))
        .select(
            "dr_no", "lat", "lon", "area", "usual_area", "point_listings", "agreement"
        )
        .distinct()
    )


def _mode_by_key(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's mode (lowest on ties), row count (`listings`) and percentage matching the mode (`agreement`)."""
    return (
        df.groupBy(*key_cols, *value_cols)
        .count()
        .groupBy(*key_cols)
        .agg(
            *[
                F.min(struct(-col("count"), *value_cols))[name].alias(name)
                for name in value_cols
            ],
            F.sum("count").alias("listings"),
            safe_percent(F.max("count"), F.sum("count")).alias("agreement"),
        )
    )
