"""Weighted geometric median per group: the point that minimises the mean great-circle distance.

Iterating over the raw points would take dozens of passes. Instead, each pass aggregates a group into a bounded-size
summary on a log-polar grid around the current estimate: fine near it, where detail affects the median, and coarse far
away. A task finds the summary's global optimum, and the next pass computes the exact mean distance at that estimate
while building a refined summary around it. All groups usually converge in two or three passes.
"""

import math
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    floor,
    log1p,
    percentile_approx,
    radians,
    sin,
)

from blotter.functions.geo import EARTH_RADIUS_M, haversine_m, unit_vector
from blotter.operators.joins import prepare_lookup, broadcast_if_small
from blotter.operators.parsed import with_computed
from blotter.operators.sphere import to_degrees, to_vectors
from blotter.sources.workspace import checkpoint

# Cell size as a fraction of the cell's distance from the estimate. Covering 0.1 m to half the globe takes
# 383 rings of 126 sectors, so a summary never exceeds 50,000 rows.
_CELL_SPAN = 0.05
_INNER_RING_M = 0.1

# A group has converged when its predicted improvement is within this fraction of the mean plus the absolute tolerance.
_RELATIVE_GAIN = 2e-5
_ABSOLUTE_GAIN_M = 0.05


def geometric_medians(points: DataFrame, key: str, max_passes: int = 100) -> DataFrame:
    """Return the total `weight`, median (`site_lat`, `site_lon`) and exact `mean_m` per non-null string `key`.

    `points` must have `lat`, `lon` and an integer `weight`. It is scanned once per pass and should be materialised.
    Raises a RuntimeError if any group has not converged after `max_passes`.
    """
    axis_medians = [
        percentile_approx(axis, 0.5, 100).alias(f"site_{axis}")
        for axis in ("lat", "lon")
    ]
    estimates = prepare_lookup(points.groupBy(key).agg(*axis_medians))
    converged_dfs = []
    for _ in range(max_passes):
        results = checkpoint(
            _evaluate_candidate_sites(points.join(estimates, key), key)
        )
        converged_dfs.append(results.where("settled"))
        pending_df = results.where(~col("settled"))
        if pending_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs).select(
                key, "weight", "site_lat", "site_lon", "mean_m"
            )
        estimates = broadcast_if_small(
            pending_df.select(key, "next_lat", "next_lon").toDF(
                key, "site_lat", "site_lon"
            )
        )
    raise RuntimeError(
        f"{estimates.count()} sites were still improving after {max_passes} passes"
    )


def _evaluate_candidate_sites(points: DataFrame, key: str) -> DataFrame:
    site_lat = radians("site_lat")
    lat = radians("lat")
    delta_lon = radians(col("lon") - col("site_lon"))
    north = cos(site_lat) * sin(lat) - sin(site_lat) * cos(lat) * cos(delta_lon)
    sector = floor(atan2(sin(delta_lon) * cos(lat), north) / _CELL_SPAN)
    ring = floor(log1p(col("metres") / _INNER_RING_M) / _CELL_SPAN)
    measures = dict(zip("xyz", unit_vector("lat", "lon")), metres=col("metres"))
    summary = (
        with_computed(points, metres=haversine_m("lat", "lon", "site_lat", "site_lon"))
        .groupBy(
            key, "site_lat", "site_lon", ring.alias("ring"), sector.alias("sector")
        )
        .agg(
            F.sum("weight").alias("weight"),
            *[
                F.sum(value * col("weight")).alias(name)
                for name, value in measures.items()
            ],
        )
    )
    result_schema = (
        f"{key} string, site_lat double, site_lon double, weight bigint, mean_m double, "
        "next_lat double, next_lon double, settled boolean"
    )
    return summary.groupBy(key, "site_lat", "site_lon").applyInPandas(
        _solve_summary, result_schema
    )


def _solve_summary(
    group: tuple[str, float, float], summary: pd.DataFrame
) -> pd.DataFrame:
    _, site_lat, site_lon = group
    cells = summary[["x", "y", "z"]].to_numpy()
    cells = cells / np.linalg.norm(cells, axis=1, keepdims=True)
    total_weight = summary["weight"].sum()
    weights = summary["weight"].to_numpy() / total_weight
    estimate = to_vectors(site_lat, site_lon)[0]
    best_site, gain = _find_optimal_site(cells, weights, estimate)
    mean_m = summary["metres"].sum() / total_weight
    converged = gain * EARTH_RADIUS_M <= mean_m * _RELATIVE_GAIN + _ABSOLUTE_GAIN_M
    return pd.DataFrame(
        [(*group, total_weight, mean_m, *to_degrees(best_site), converged)]
    )


def _find_optimal_site(
    cells: np.ndarray, weights: np.ndarray, estimate: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the site that minimises the mean angular distance to the cells, and its improvement over `estimate`.

    Uses branch and bound: split the sphere into eight triangles, then subdivide any that could contain a better site
    into four, until none remain. This finds the global minimum regardless of the number of local minima.
    """
    best_site, (initial_mean,) = (
        estimate,
        _means_and_bounds(cells, weights, estimate[None], np.zeros(1))[0],
    )
    best_mean = initial_mean
    triangles = np.array([np.diag(signs) for signs in product((-1.0, 1.0), repeat=3)])
    while len(triangles):
        centres = _l2_normalise(triangles.sum(axis=1))
        radii = _chords_to_angles(triangles - centres[:, None]).max(axis=1)
        blocks = np.array_split(
            np.arange(len(centres)), math.ceil(len(centres) * len(cells) / 500_000)
        )
        means, bounds = np.hstack(
            [
                _means_and_bounds(cells, weights, centres[idx], radii[idx])
                for idx in blocks
            ]
        )
        if means.min() < best_mean:
            best_site = centres[means.argmin()]
            best_mean = means.min()
        can_improve = (
            bounds
            < best_mean
            - (best_mean * _RELATIVE_GAIN + _ABSOLUTE_GAIN_M / EARTH_RADIUS_M) / 2
        )
        a, b, c = triangles[can_improve].transpose(1, 0, 2)
        ab = _l2_normalise(a + b)
        bc = _l2_normalise(b + c)
        ca = _l2_normalise(c + a)
        triangles = np.hstack(
            [(a, ab, ca), (b, bc, ab), (c, ca, bc), (ab, bc, ca)]
        ).transpose(1, 0, 2)
    return best_site, initial_mean - best_mean


def _means_and_bounds(
    cells: np.ndarray, weights: np.ndarray, sites: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return each site's mean angular distance to the cells, and a lower bound on that mean within the site's radius.

    Angular distance is convex up to 90 degrees, so its tangent plane is a lower bound. Beyond that, the bound needs a
    curvature correction given by the cotangent of the angle.
    """
    chords = cells - sites[:, None]
    radii = radii[:, None]
    angles = _chords_to_angles(chords)
    directions = _l2_normalise(
        chords - np.einsum("sck,sk->sc", chords, sites)[..., None] * sites[:, None]
    )
    max_angles = np.clip(angles + radii, math.pi / 2, math.pi)
    curvature_terms = np.minimum(
        np.tan(max_angles - math.pi / 2) * radii**2 / 2, 2 * radii
    )
    means = angles @ weights
    gradient_norms = np.linalg.norm(weights @ directions, axis=1)
    return np.stack(
        [means, means - radii[:, 0] * gradient_norms - curvature_terms @ weights]
    )


def _chords_to_angles(chords: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(np.linalg.norm(chords, axis=-1) / 2, 1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)
