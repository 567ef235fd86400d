"""Spatial and temporal proximity joins, implemented as equi-joins.

Skewed keys, where many rows share a location and time bucket, are split into blocks across tasks. Detecting them
reads the inputs twice, so the inputs should be materialised.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
    xxhash64,
)

from blotter.functions.clock import time_bucket
from blotter.functions.geo import EARTH_RADIUS_M, haversine_m, unit_vector
from blotter.operators.joins import prepare_lookup
from blotter.operators.skew import join_in_blocks

# Tile side length in search radii. Smaller tiles replicate each row more; larger ones yield more false candidates.
_TILE_SIDE = 4


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name not in `keep`, to disambiguate the two sides of a self-join."""
    return df.toDF(*[name if name in keep else prefix + name for name in df.columns])


def join_nearby(
    df: DataFrame,
    sites: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Join each row to the sites within `radius_m` that match on the `on` columns and satisfy `where`.

    Both sides must have a valid `lat` and `lon`; site columns are returned with a `site_` prefix. The globe is divided
    into latitude bands, and each band into as many square tiles as fit around it. A site is assigned to one tile and
    a row is replicated to the few that its radius overlaps, including across the poles and the antimeridian, so every
    pair is produced exactly once.
    """
    radius_deg = math.degrees(radius_m / EARTH_RADIUS_M) + 1e-9
    tile_deg = _TILE_SIDE * radius_deg
    tiles_in_band = greatest(
        floor(cos(radians((col("_belt") + 0.5) * tile_deg)) * 360 / tile_deg), lit(1)
    )

    def tile_index(lon: Column) -> Column:
        return floor(lon / 360 * tiles_in_band)

    lat, lon = col("lat"), col("lon")
    lon_delta = degrees(asin(math.sin(math.radians(radius_deg)) / cos(radians(lat))))
    lon_radius = when(F.abs(lat) + 2 * radius_deg < 90, lon_delta).otherwise(180)
    west_tile = tile_index(lon - lon_radius)
    tiled_rows = (
        df.withColumn(
            "_belt",
            explode(
                sequence(
                    floor((lat - radius_deg) / tile_deg),
                    floor((lat + radius_deg) / tile_deg),
                )
            ),
        )
        .withColumn(
            "_tile",
            explode(
                sequence(
                    west_tile,
                    least(tile_index(lon + lon_radius), west_tile + tiles_in_band - 1),
                )
            ),
        )
        .withColumn("_tile", pmod("_tile", tiles_in_band))
    )
    tiled_sites = (
        prefix_columns(sites, "site_", keep=on)
        .withColumn("_belt", floor(col("site_lat") / tile_deg))
        .withColumn("_tile", pmod(tile_index(col("site_lon")), tiles_in_band))
    )
    return (
        join_in_blocks(tiled_rows, tiled_sites, ["_tile", "_belt", *on])
        .filter(F.abs(lat - col("site_lat")) <= radius_deg)
        .filter(lit(True) if where is None else where)
        .filter(haversine_m("lat", "lon", "site_lat", "site_lon") <= radius_m)
        .drop("_tile", "_belt")
    )


def clique_cell(radius_m: float) -> dict[str, Column]:
    """Return the 3D grid cell containing `lat` and `lon`, sized so that any two points in it are within `radius_m`."""
    cell_size = radius_m / EARTH_RADIUS_M / 2 + 1e-18
    return {
        f"cube_{axis}": floor(coord / cell_size)
        for axis, coord in zip("xyz", unit_vector("lat", "lon"))
    }


def self_join_within_time(
    df: DataFrame, id_col: str, on: Sequence[str], seconds: int
) -> DataFrame:
    """Pair rows with different `id_col` that match on the `on` columns and whose `second` is at most `seconds` apart.

    Each pair is returned once, with the greater ID's columns prefixed `other_`. The time bucket is part of the join
    key, so a frequent value of `on` is spread across buckets and each row is only compared with rows near it in time.
    """
    bucket_size = 2 * seconds + 1
    other_df = prefix_columns(df, "other_", keep=on).withColumn(
        "_period", time_bucket("other_second", bucket_size)
    )
    return (
        join_in_blocks(
            df.withColumn("_period", _explode_time_buckets(seconds, bucket_size)),
            other_df,
            ["_period", *on],
        )
        .filter(col(id_col) < col(f"other_{id_col}"))
        .filter(F.abs(col("second") - col("other_second")) <= seconds)
        .drop("_period")
    )


def filter_pair_candidates(df: DataFrame, on: Sequence[str], seconds: int) -> DataFrame:
    """Pre-filter to the distinct rows that may match in `self_join_within_time`. Useful when pairs are rare.

    No pair is lost. Buckets with more than one row are found by shuffling key hashes instead of full rows.
    """
    bucketed = df.withColumn(
        "_period", _explode_time_buckets(seconds, 16 * seconds + 1)
    )
    hashed = bucketed.withColumn("_meeting", xxhash64("_period", *on))
    shared_hashes = (
        hashed.groupBy("_meeting").count().filter(col("count") > 1).select("_meeting")
    )
    return (
        hashed.join(prepare_lookup(shared_hashes), "_meeting", "left_semi")
        .select(df.columns)
        .distinct()
    )


def _explode_time_buckets(seconds: int, bucket_size: int) -> Column:
    second = col("second")
    return explode(
        sequence(
            time_bucket(second - seconds, bucket_size),
            time_bucket(second + seconds, bucket_size),
        )
    )
