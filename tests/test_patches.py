"""Test that patch-based radius search matches brute force with fewer distance calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from blotter.functions.geo import EARTH_RADIUS_M
from blotter.operators.patches import PatchSearch
from tests.support import assert_rows

METRES_PER_DEGREE = np.radians(EARTH_RADIUS_M)


def pairwise_distances(points):
    """Return the haversine distance matrix in metres for (lat, lon) points."""
    lat, lon = np.radians(points).T
    lon_term = (
        np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )


def run_radius_search(spark, points):
    """Return the patches fully within 200 metres of each point, and the matching points from boundary patches."""
    rows = [(n, *point) for n, point in enumerate(points.tolist())]
    df = spark.createDataFrame(rows, "n int, lat double, lon double")
    search = PatchSearch(
        df.select("lat", "lon", lit(1).alias("total")),
        200,
        [],
        {"total": F.sum},
        lit(True),
    )
    interior_df, boundary_df = search.patches_in_reach(df)
    return interior_df.select("n", "site_total"), search.points_in_reach(
        boundary_df
    ).select("n", "site_total")


@pytest.mark.parametrize("centre", [(0.0, 0.0), (-70.0, 180.0)])
def test_totals_match_brute_force(spark, as_if_large, centre):
    points = (
        centre
        + np.random.default_rng(1).uniform(-200, 200, (700, 2)) / METRES_PER_DEGREE
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    interior_df, boundary_df = run_radius_search(spark, points)
    expected = (pairwise_distances(points) <= 200).sum(axis=1).tolist()
    assert_rows(
        interior_df.union(boundary_df).groupBy("n").sum("site_total"),
        list(enumerate(expected)),
    )


def test_dense_cluster_skips_pairwise_distance_checks(spark):
    interior_df, boundary_df = run_radius_search(
        spark,
        34 + np.random.default_rng(2).uniform(0, 45, (8_000, 2)) / METRES_PER_DEGREE,
    )
    row_count, pair_count = interior_df.agg(count("*"), F.sum("site_total")).first()
    assert boundary_df.isEmpty() and row_count <= 9 * 8_000 and pair_count == 8_000**2
