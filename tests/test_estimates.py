"""Test iterative and approximate jobs against brute-force reference results."""

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest

from blotter.plans.places.emerging import emerging_hotspots
from blotter.plans.stations.distance import approx_distance_quantiles
from blotter.plans.stations.siting import best_station_site, relocate_stations
from blotter.tables.sketches import approx_distinct_reports
from tests.support import (
    assert_rows,
    make_data_dir,
    great_circle_m,
    min_mean_distance,
    listing,
    query_views,
    format_raw_time,
    sample_dir,
    to_tuples,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.01")


def test_relocate_stations_matches_reference_k_means(spark, data_dir):
    points = np.array(
        query_views(data_dir, "SELECT latitude, longitude FROM parsed WHERE located")
    )
    stations = sorted(
        query_views(
            data_dir, "SELECT station_id, latitude, longitude FROM sites WHERE located"
        )
    )
    centroids = np.array([station[1:] for station in stations])
    for _ in range(10):
        nearest = great_circle_m(points[:, :1], points[:, 1:], *centroids.T).argmin(
            axis=1
        )
        for cluster in set(nearest):
            centroids[cluster] = points[nearest == cluster].mean(axis=0)
    expected = [
        (row[0], *centroids[n].tolist(), int((nearest == n).sum()))
        for n, row in enumerate(stations)
    ]
    assert_rows(relocate_stations(spark, data_dir), expected)


def test_best_station_site_is_within_tolerance_of_optimum(spark, data_dir):
    points_sql = "SELECT upper(area_name) area, latitude, longitude, count(*) n FROM parsed WHERE located GROUP BY ALL"
    area_points = dict(
        query_views(
            data_dir,
            f"SELECT area, list([latitude, longitude, n]) FROM ({points_sql}) GROUP BY ALL",
        )
    )
    sites = to_tuples(best_station_site(spark, data_dir))
    assert sorted(area for area, *_ in sites) == sorted(area_points.keys() - {None})
    for area, incident_rows, site_lat, site_lon, mean_km in sites:
        lat, lon, weight = np.array(area_points[area]).T
        assert incident_rows == weight.sum()
        assert mean_km * 1000 == pytest.approx(
            np.average(great_circle_m(site_lat, site_lon, lat, lon), weights=weight)
        )
        assert mean_km * 1000 <= min_mean_distance(lat, lon, weight) * 1.001 + 1, area


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    distances = dict(
        query_views(
            data_dir,
            "SELECT division, list(km ORDER BY km) FROM near_own_station GROUP BY ALL",
        )
    )
    estimates = to_tuples(approx_distance_quantiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (division, len(km)) for division, km in distances.items()
    }
    for division, n, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = max(math.floor((probability - 0.005) * n), 1)
            high = min(math.ceil((probability + 0.005) * n), n)
            assert (
                distances[division][low - 1] - 1e-6
                <= estimate
                <= distances[division][high - 1] + 1e-6
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query_views(
        data_dir,
        """SELECT area_name, year, count(DISTINCT dr_no), count(DISTINCT address) FROM parsed
           WHERE year IS NOT NULL AND area_name IS NOT NULL GROUP BY area_name, ROLLUP (year)""",
    )
    estimates = {
        row[:2]: row[2:] for row in to_tuples(approx_distinct_reports(spark, data_dir))
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    }


def test_emerging_hotspots_flags_local_but_not_regional_spike(spark, tmp_path):
    rng, rows = Random(1), []
    for month in range(18):
        start = datetime(2020 + month // 12, month % 12 + 1, 1)
        for cell in range(12):
            baseline = (2 + cell) * (4 if month == 14 else 1)
            for _ in range(
                baseline + rng.randint(-1, 1) + (25 if (month, cell) == (16, 3) else 0)
            ):
                time = format_raw_time(start + timedelta(hours=rng.randrange(600)))
                rows.append(
                    listing(
                        len(rows), date_occ=time, lat=f"34.{cell:02d}5", lon="-118.005"
                    )
                )
    flagged_df = emerging_hotspots(
        spark, make_data_dir(tmp_path, incidents_2020s=rows + rows[-1:] * 50)
    )
    assert_rows(
        flagged_df.select("month_start", "cell_row", "cell_col"),
        [(date(2021, 5, 1), 3403, -11801)],
    )
