"""Station catchment analysis and location optimisation, based on distance alone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    upper,
    when,
)

from blotter.functions.geo import haversine_m
from blotter.operators.geometric_median import geometric_medians
from blotter.operators.nearest import with_nearest_site
from blotter.operators.parsed import filter_valid_coordinates
from blotter.plans.stations.distance import read_located_stations
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint, materialize_loop_state


def nearest_station_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to the nearest station in any division, and count total and cross-division rows per station."""
    stations = materialize_loop_state(read_located_stations(spark, data_dir))
    incidents = filter_valid_coordinates(
        read_incidents(spark, data_dir, "area_name", "lat", "lon")
    )
    points = incidents.groupBy(upper("area_name").alias("area"), "lat", "lon").agg(
        count("*").alias("weight")
    )
    same_division_weight = when(
        col("area") == col("division"), col("weight")
    ).otherwise(0)
    catchments = (
        with_nearest_site(points, stations, "station_id")
        .join(
            stations.withColumnsRenamed({"lat": "station_lat", "lon": "station_lon"}),
            "station_id",
        )
        .groupBy("station_id")
        .agg(
            F.sum("weight").alias("incident_rows"),
            F.sum(col("weight") - same_division_weight).alias("foreign_rows"),
            (F.sum(_distance_km_to("station") * col("weight")) / F.sum("weight")).alias(
                "mean_km"
            ),
        )
    )
    all_stations = stations.select("station_id", "division").join(
        catchments, "station_id", "left"
    )
    return all_stations.fillna(0, ["incident_rows", "foreign_rows"])


def station_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the added distance to each station's incidents if it closed, and identify its main fallback station.

    Each record is assigned to the nearest station in any division and falls back to the second nearest. Outages are
    modelled one station at a time. `relief_station_id` is the most frequent fallback, and `relief_rows` is the number
    of records reassigned to it.
    """
    stations = materialize_loop_state(
        read_located_stations(spark, data_dir).select("station_id", "lat", "lon")
    )
    incidents = filter_valid_coordinates(read_incidents(spark, data_dir, "lat", "lon"))
    assignments = with_nearest_site(
        incidents.groupBy("lat", "lon").count(), stations, "station_id"
    )
    if stations.count() > 1:
        assignments = with_nearest_site(
            assignments,
            stations.toDF("fallback", "lat", "lon"),
            "fallback",
            other_than="station_id",
        )
    else:
        assignments = assignments.withColumn("fallback", lit(None).cast("bigint"))

    row_count = col("count")
    extra_km = _distance_km_to("fallback") - _distance_km_to("station")
    top_fallback = min_by(
        struct("fallback", row_count),
        when(isnotnull("fallback"), struct(-row_count, "fallback")),
    )
    impacts = (
        assignments.join(
            stations.toDF("station_id", "station_lat", "station_lon"), "station_id"
        )
        .join(
            stations.toDF("fallback", "fallback_lat", "fallback_lon"),
            "fallback",
            "left",
        )
        .groupBy("station_id", "fallback")
        .agg(
            F.sum(row_count).alias("count"),
            F.sum(_distance_km_to("station") * row_count).alias("km"),
            F.sum(extra_km * row_count).alias("extra_km"),
            F.max(extra_km).alias("max_extra_km"),
        )
        .groupBy("station_id")
        .agg(
            F.sum(row_count).alias("incident_rows"),
            (F.sum("km") / F.sum(row_count)).alias("mean_km"),
            (F.sum("extra_km") / F.sum(row_count)).alias("mean_extra_km"),
            F.max("max_extra_km").alias("max_extra_km"),
            top_fallback["fallback"].alias("relief_station_id"),
            top_fallback["count"].alias("relief_rows"),
        )
    )
    return (
        stations.select("station_id")
        .join(impacts, "station_id", "left")
        .fillna(0, ["incident_rows", "relief_rows"])
    )


def relocate_stations(
    spark: SparkSession, data_dir: str, *, moves: int = 10
) -> DataFrame:
    """Optimise station locations with `moves` iterations of k-means, initialised from the existing stations.

    Each iteration moves a station to the mean latitude and longitude of the records nearest to it; a station with an
    empty cluster doesn't move. Records are pre-aggregated into weighted points, which each iteration scans without a
    shuffle.
    """
    incidents = filter_valid_coordinates(read_incidents(spark, data_dir, "lat", "lon"))
    points = checkpoint(
        incidents.groupBy("lat", "lon").agg(count("*").alias("incident_rows"))
    )
    stations = read_located_stations(spark, data_dir).drop("division")
    centroids = stations.withColumn("incident_rows", lit(0).cast("bigint"))

    weight = col("incident_rows")
    # Each centroid is added to its own cluster with zero weight, so an empty cluster keeps its coordinates via max().
    centroid_aggs = [
        coalesce(
            try_divide(F.sum(col(axis) * weight), F.sum(weight)), F.max(axis)
        ).alias(axis)
        for axis in ("lat", "lon")
    ]
    for _ in range(moves):
        centroids = materialize_loop_state(centroids)
        assignments = with_nearest_site(points, centroids, "station_id")
        clusters = assignments.unionByName(
            centroids.withColumn("incident_rows", lit(0))
        ).groupBy("station_id")
        centroids = clusters.agg(*centroid_aggs, F.sum(weight).alias("incident_rows"))
    return centroids


def best_station_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's geometric median, which minimises the mean distance to its records, to well within 0.1%."""
    incidents = read_incidents(spark, data_dir, "area_name", "lat", "lon").filter(
        isnotnull("area_name")
    )
    points = filter_valid_coordinates(incidents).groupBy(
        upper("area_name").alias("area"), "lat", "lon"
    )
    medians = geometric_medians(
        checkpoint(points.agg(count("*").alias("weight"))), "area"
    )
    mean_km = (col("mean_m") / 1000).alias("mean_km")
    return medians.select(
        "area", col("weight").alias("incident_rows"), "site_lat", "site_lon", mean_km
    )


def _distance_km_to(prefix: str) -> Column:
    return haversine_m("lat", "lon", f"{prefix}_lat", f"{prefix}_lon") / 1000
