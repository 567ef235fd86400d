"""Kernel density estimation of incidents per square kilometre."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from blotter.functions.geo import EARTH_RADIUS_M, haversine_m
from blotter.operators.parsed import filter_valid_coordinates, with_computed
from blotter.operators.ranking import first_per_key
from blotter.session import get_shuffle_partitions
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import resolve_output_dir
from blotter.sources.writers import write_parquet


def incident_density_map(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bandwidth_km: float = 0.5,
    cells_per_degree: int = 500,
    blank_below: float = 0.01,
) -> DataFrame:
    """Estimate reports per square kilometre with a quartic kernel and write the heat-map layer as Parquet.

    Each report is counted once, at its lowest (lat, lon). Reports are pre-aggregated by point, so the kernel's cost
    depends only on the number of distinct points. Cells with a density below `blank_below` are dropped.
    """
    incidents = filter_valid_coordinates(
        read_incidents(spark, data_dir, "dr_no", "lat", "lon")
    )
    points = (
        first_per_key(incidents, ["dr_no"], ["lat", "lon"])
        .groupBy("lat", "lon")
        .count()
    )
    # Repartition explicitly: each point explodes into dozens of cells, which AQE can't predict when coalescing.
    cells = _explode_cells_in_radius(
        points.repartition(get_shuffle_partitions(spark)),
        bandwidth_km,
        cells_per_degree,
    )

    cell_centre = [
        (col(axis) + 0.5) / cells_per_degree for axis in ("cell_row", "cell_col")
    ]
    kernel = (
        3
        / (math.pi * bandwidth_km**2)
        * F.pow(1 - F.pow(col("km") / bandwidth_km, 2), 2)
    )
    density_map = (
        with_computed(cells, km=haversine_m("lat", "lon", *cell_centre) / 1000)
        .filter(col("km") < bandwidth_km)
        .groupBy("cell_row", "cell_col")
        .agg(F.sum(col("count") * kernel).alias("density"))
        .filter(col("density") >= blank_below)
    )
    return write_parquet(
        density_map, f"{resolve_output_dir(spark, output_dir)}/density_map"
    )


def _explode_cells_in_radius(
    points: DataFrame, radius_km: float, cells_per_degree: int
) -> DataFrame:
    """Explode each point into one row per cell in its radius's bounding box, handling the antimeridian and poles."""

    def to_cell_index(degrees: Column) -> Column:
        return floor(degrees * cells_per_degree).cast("int")

    lat = col("lat")
    lon = col("lon")
    cells_per_90_deg = 90 * cells_per_degree
    lat_delta = math.degrees(1000 * radius_km / EARTH_RADIUS_M)
    non_polar_lon_delta = F.degrees(
        asin(math.sin(math.radians(lat_delta)) / cos(radians(lat)))
    )
    lon_delta = when(F.abs(lat) + lat_delta < 90, non_polar_lon_delta).otherwise(180)
    row_indices = sequence(
        greatest(to_cell_index(lat - lat_delta), lit(-cells_per_90_deg)),
        least(to_cell_index(lat + lat_delta), lit(cells_per_90_deg - 1)),
    )
    min_col = to_cell_index(lon - lon_delta)
    return (
        points.withColumn("cell_row", explode(row_indices))
        .withColumn(
            "cell_col",
            explode(
                sequence(
                    min_col,
                    least(
                        to_cell_index(lon + lon_delta),
                        min_col + 4 * cells_per_90_deg - 1,
                    ),
                )
            ),
        )
        .withColumn(
            "cell_col",
            pmod(col("cell_col") + 2 * cells_per_90_deg, 4 * cells_per_90_deg)
            - 2 * cells_per_90_deg,
        )
    )
