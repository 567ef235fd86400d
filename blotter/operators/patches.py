"""Radius searches over dense point data, pre-aggregated by grid cell, for queries that only need aggregates.

A *patch* is the set of points in one small grid cell. Regardless of point density, a row matches at most a few
hundred patches. Patches fully inside its radius contribute their aggregates, and only those on the boundary are
expanded into individual points.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, hypot, struct, when

from blotter.functions.geo import EARTH_RADIUS_M, haversine_m
from blotter.operators.proximity import join_nearby, prefix_columns
from blotter.operators.skew import join_in_blocks
from blotter.sources.workspace import checkpoint

_CELLS_PER_RADIUS = 8
_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
# Safety margin, well above the floating-point error of a distance.
_MARGIN_M = 0.001


@dataclass(frozen=True)
class PatchSearch:
    """A search within `radius_m` over materialised `points`, which have one row per `on`, `lat` and `lon`.

    `totals` maps each remaining point column to its per-patch aggregate function. `where` references those columns
    with a `site_` prefix and is applied first to patches, then to their points; a patch that fails it is pruned.
    """

    points: DataFrame
    radius_m: float
    on: Sequence[str]
    totals: Mapping[str, Callable[[str], Column]]
    where: Column

    def patch(self) -> Column:
        """Return the grid cell containing `lat` and `lon`, as a struct of cell indices with the same names."""
        cell_size_deg = self._side_m / _METRES_PER_DEGREE
        return struct(
            [
                floor(col(axis) / cell_size_deg).cast("double").alias(axis)
                for axis in ("lat", "lon")
            ]
        )

    def patches_in_reach(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Join rows to each nearby `site_patch` and its aggregates, returning (interior, boundary) matches."""
        height, width = (F.max(axis) - F.min(axis) for axis in ("lat", "lon"))
        half_diagonal = hypot(height, width) / 2 * _METRES_PER_DEGREE
        patches = self.points.groupBy(*self.on, self.patch().alias("patch")).agg(
            *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in ("lat", "lon")),
            when(count("*") > 1, half_diagonal + _MARGIN_M)
            .otherwise(0.0)
            .alias("spread"),
            *(agg_fn(name).alias(name) for name, agg_fn in self.totals.items()),
        )
        signed_distance = (
            haversine_m("lat", "lon", "site_lat", "site_lon") - self.radius_m
        )
        spread = col("site_spread")
        matches = checkpoint(
            join_nearby(df, patches, self.radius_m + self._side_m, self.on, self.where)
            .filter(signed_distance <= spread)
            .withColumn("_inside", signed_distance <= -spread)
            .drop("site_lat", "site_lon", "site_spread")
        )
        return matches.filter("_inside").drop("_inside"), matches.filter(
            "NOT _inside"
        ).drop("_inside")

    def points_in_reach(self, boundary_matches: DataFrame) -> DataFrame:
        """Expand each boundary patch into its points that lie within the row's radius."""
        df = boundary_matches.drop(*(f"site_{name}" for name in self.totals))
        points = prefix_columns(
            self.points.withColumn("patch", self.patch()), "site_", keep=self.on
        )
        pairs = join_in_blocks(df, points, [*self.on, "site_patch"]).filter(self.where)
        return pairs.filter(
            haversine_m("lat", "lon", "site_lat", "site_lon") <= self.radius_m
        )

    @property
    def _side_m(self) -> float:
        return max(self.radius_m / _CELLS_PER_RADIUS, 4 * _MARGIN_M)
