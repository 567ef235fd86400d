"""Points and distances on a spherical Earth. Coordinates are doubles, in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, nanvl, pi, radians, sin, sqrt

from blotter.functions import ColumnOrName, as_column

# Mean Earth radius, used for all published distances.
EARTH_RADIUS_M = 6_371_000


def is_valid_point(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that both coordinates are in range and non-zero. The sources use 0 as a sentinel for 'unknown'."""
    lat, lon = as_column(lat), as_column(lon)
    return (lat != 0) & (lon != 0) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def haversine_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres. The result is null if any coordinate is null, and never NaN."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    lon_term = cos(radians(lat_a)) * cos(radians(lat_b)) * haversine(lon_a, lon_b)
    half_chord = sqrt(F.abs(haversine(lat_a, lat_b) + lon_term))
    # For antipodal points, rounding can push the half chord just above 1, where asin returns NaN.
    return nanvl(asin(half_chord), pi() / 2) * (2 * EARTH_RADIUS_M)


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a point to x, y and z on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    lat, lon = radians(lat), radians(lon)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def grid_cell(cells_per_degree: int) -> tuple[Column, Column]:
    """Return the grid indices `cell_row` and `cell_col` for the point in the `lat` and `lon` columns."""
    return (
        floor(col("lat") * cells_per_degree).cast("int").alias("cell_row"),
        floor(col("lon") * cells_per_degree).cast("int").alias("cell_col"),
    )
