"""Distances from incidents to the nearest station in their own division.

Areas are joined to divisions on the upper-cased, untrimmed name. Stations in other divisions are ignored even when
closer; see `siting` for cross-division analyses.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    format_string,
    get,
    lit,
    percentile_approx,
    size,
    struct,
    transform,
    trim,
    upper,
    when,
)

from blotter.functions.geo import haversine_m, is_valid_point
from blotter.functions.numeric import bucketize
from blotter.functions.parsing import parse_number
from blotter.functions.vocabulary import WEAPON_KEYWORDS
from blotter.operators.parsed import filter_valid_coordinates, with_computed
from blotter.operators.ranking import first_per_key
from blotter.plans.closure.counts import case_count_aggs, with_close_rate
from blotter.plans.methods.weapons import read_located_weapon_uses
from blotter.sources.catalog import STATIONS
from blotter.sources.readers import read_incidents, read_table
from blotter.sources.workspace import checkpoint, resolve_run_dir
from blotter.sources.writers import log_lines, write_csv

_UNKNOWN_DISTANCE = float("inf")

# Maximum station counts, overall and per division, for unrolling the distance expressions so that they use codegen.
_FEW_STATIONS, _FEW_IN_DIVISION = 1_000, 8


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stations with `station_id`, upper-cased `division`, and `lat` and `lon` (null if not numeric)."""
    stations = read_table(spark, data_dir, STATIONS).withColumn(
        "division", upper("division")
    )
    return with_computed(stations, lat=parse_number("y"), lon=parse_number("x")).drop(
        "x", "y"
    )


def read_located_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stations that have valid coordinates."""
    return read_stations(spark, data_dir).filter(is_valid_point("lat", "lon"))


def with_nearest_division_station(
    incidents: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add `division` and its nearest station's `station_id` and `distance_m` to a batch or streaming DataFrame.

    Rows whose division has no station are dropped. Stations without coordinates rank last, with a null distance, and
    ties go to the lowest id. Stations are collected into one array per division, which avoids join fan-out and
    re-aggregation. Spark broadcasts the arrays as long as the station file is below the broadcast threshold.
    """

    def to_distance_struct(station: Column) -> Column:
        distance_m = coalesce(
            haversine_m("lat", "lon", station["lat"], station["lon"]),
            lit(_UNKNOWN_DISTANCE),
        )
        return struct(
            distance_m.alias("metres"), station["station_id"].alias("station_id")
        )

    candidates = collect_list(struct("station_id", "lat", "lon")).alias("options")
    stations_by_division = stations.groupBy("division").agg(candidates)
    station_rows = stations.select("division").limit(_FEW_STATIONS + 1).collect()
    max_per_division = max(Counter(station_rows).values(), default=1)
    if len(station_rows) <= _FEW_STATIONS and max_per_division <= _FEW_IN_DIVISION:
        distances = array(
            [
                when(size("options") > i, to_distance_struct(get("options", i)))
                for i in range(max_per_division)
            ]
        )
    else:
        distances = transform("options", to_distance_struct)
    distance_m = col("nearest.metres")
    return (
        incidents.join(stations_by_division, upper("area_name") == col("division"))
        .withColumn("nearest", array_min(distances))
        .select(
            "*",
            "nearest.station_id",
            when(distance_m < _UNKNOWN_DISTANCE, distance_m).alias("distance_m"),
        )
        .drop("options", "nearest")
    )


def weapon_incident_distance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Write each division's weapon incident count and mean distance to its nearest station as CSV.

    Each report is counted once. Divisions whose stations have no coordinates are included with a null mean.
    """
    division_stats = weapon_distances(spark, data_dir, keywords)
    summary = checkpoint(
        division_stats.coalesce(1).sortWithinPartitions(
            desc("weapon_incidents"), "division"
        )
    )
    write_csv(
        summary, resolve_run_dir(spark, output_dir, "weapon_incident_distance", run_id)
    )
    mean_km = col("average_distance_km")
    formatted_km = when(mean_km.isNull(), "unknown").otherwise(
        format_string("%.3f", mean_km)
    )
    return log_lines(
        summary, format_string("%s %s %d", "division", formatted_km, "weapon_incidents")
    )


def weapon_distances(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Compute the result of `weapon_incident_distance` without writing it."""
    reports = _deduplicate_report_locations(
        read_located_weapon_uses(spark, data_dir, keywords)
    )
    return (
        with_nearest_division_station(reports, read_stations(spark, data_dir))
        .groupBy("division")
        .agg(
            (avg("distance_m") / 1000).alias("average_distance_km"),
            count("*").alias("weapon_incidents"),
        )
    )


def own_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest same-division station and its distance in metres for each report with coordinates."""
    incidents = read_incidents(spark, data_dir, "dr_no", "area_name", "lat", "lon")
    reports = _deduplicate_report_locations(
        filter_valid_coordinates(incidents, on_globe_only=False)
    )
    distances = with_nearest_division_station(reports, read_stations(spark, data_dir))
    return distances.select("dr_no", "division", "station_id", "distance_m")


def closure_by_station_distance(
    spark: SparkSession, data_dir: str, *, edges_km: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Compute the closure rate by division and station distance bucket. `from_km` is the bucket's lower bound."""
    bucket = bucketize("km", edges_km, [0, *edges_km]).alias("from_km")
    return with_close_rate(
        _read_station_distances(spark, data_dir, "status_desc")
        .groupBy("division", bucket)
        .agg(*case_count_aggs())
    )


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 distances to the nearest station per division, without sorting the incidents.

    The rank error of each estimate is at most the division's row count divided by `accuracy`.
    """
    percentiles = (50, 90, 99)
    quantiles = percentile_approx("km", [p / 100 for p in percentiles], accuracy)
    return (
        _read_station_distances(spark, data_dir)
        .groupBy("division")
        .agg(
            count("*").alias("incident_rows"),
            *[quantiles[i].alias(f"p{p}_km") for i, p in enumerate(percentiles)],
        )
    )


def areas_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas for which no station distance can be computed, with the reason and affected incident counts.

    The reason is `no_coordinates` if the area's stations lack coordinates, `spacing` if a station would match after
    trimming leading and trailing spaces, and `no_station` otherwise.
    """
    stations = read_stations(spark, data_dir)
    divisions = stations.groupBy(col("division").alias("area")).agg(
        bool_or(col("lat").isNotNull() & col("lon").isNotNull()).alias("located")
    )
    trimmed_divisions = stations.select(trim("division").alias("trimmed")).distinct()
    reason = (
        when(col("located").isNotNull(), "no_coordinates")
        .when(col("trimmed").isNotNull(), "spacing")
        .otherwise("no_station")
    )
    return (
        read_incidents(spark, data_dir, "dr_no", "area_name")
        .withColumn("area", upper("area_name"))
        .join(divisions, "area", "left")
        .filter(~col("located").eqNullSafe(True))
        .groupBy("area", "located")
        .agg(
            count("*").alias("incident_rows"), count_distinct("dr_no").alias("reports")
        )
        .join(trimmed_divisions, trim("area") == col("trimmed"), "left")
        .select("area", reason.alias("reason"), "incident_rows", "reports")
    )


def _deduplicate_report_locations(incidents: DataFrame) -> DataFrame:
    """Keep one location per report, chosen by a deterministic sort order because amendments have no timestamp."""
    locations = incidents.select("dr_no", "area_name", "lat", "lon")
    return first_per_key(
        locations, ["dr_no"], [asc_nulls_last("area_name"), "lat", "lon"]
    )


def _read_station_distances(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read records with the distance (`km`) to their nearest same-division station. Both need valid coordinates."""
    incidents = filter_valid_coordinates(
        read_incidents(spark, data_dir, "area_name", "lat", "lon", *extra_cols)
    )
    distances = with_nearest_division_station(
        incidents, read_located_stations(spark, data_dir)
    )
    return distances.withColumn("km", col("distance_m") / 1000)
