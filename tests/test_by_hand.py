"""Test analysis jobs on small synthetic datasets with hand-computed results, including boundary cases."""

import itertools
import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np

from blotter.functions.parsing import STANDARD_TIME_FORMAT
from blotter.jobs import JOBS
from blotter.sources.catalog import EARLIER_EXTRACT, LATER_EXTRACT
from blotter.sources.readers import DataFolder
from tests.support import (
    assert_rows,
    make_data_dir,
    great_circle_m,
    listing,
    format_raw_time,
    write_raw_csv,
    read_output_lines,
    read_output_metrics,
)

START = datetime(2021, 3, 2)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
KM_PER_DEGREE = 6_371 * math.pi / 180


def run_job(spark, tmp_path, job_name, listings=(), updates=(), stations=(), **options):
    data_dir = make_data_dir(
        tmp_path / "data",
        incidents_2020s=listings,
        status_updates=updates,
        stations=stations,
    )
    return JOBS[job_name](spark, data_dir, **options)


def make_status_updates(*events):
    """Build status updates from (report number, status, days after START) tuples, with no arrival lag."""
    return [
        (n, dr_no, status, *[START + days * DAY] * 2)
        for n, (dr_no, status, days) in enumerate(events)
    ]


def make_burglary(dr_no, time_offset, metres_north=0.0, lon=-118, mocodes="0100"):
    point = {"lat": repr(34 + metres_north / 1000 / KM_PER_DEGREE), "lon": str(lon)}
    return listing(
        dr_no,
        crm_cd_desc="BURGLARY",
        date_occ=format_raw_time(START + time_offset),
        mocodes=mocodes,
        **point,
    )


# Well-separated pairs: at the distance and time limits, just past each, simultaneous, and with different MO codes.
BURGLARY_PAIRS = [
    *(
        make_burglary(f"{name} 1", 0 * DAY, lon=lon)
        for lon, name in enumerate(["edge", "far", "late", "same", "other"], 1)
    ),
    make_burglary("edge 2", 14 * DAY, 199.999, lon=1),
    make_burglary("far 2", DAY, 200.001, lon=2),
    make_burglary("late 2", 14 * DAY + SECOND, lon=3),
    make_burglary("same 2", 0 * DAY, lon=4),
    make_burglary("other 2", DAY, lon=5, mocodes="0200"),
]


def test_near_repeat_precursor_is_strictly_earlier_and_within_limits(spark, tmp_path):
    result_df = run_job(spark, tmp_path, "near_repeat_burglaries", BURGLARY_PAIRS * 2)
    assert_rows(
        result_df,
        [("edge 2", 1, "edge 1", 14 * 86_400), ("other 2", 1, "other 1", 86_400)],
    )


def test_near_repeats_handle_dense_cluster_with_skewed_location(
    spark, as_if_large, tmp_path
):
    rng = Random(1)
    seconds = sorted(rng.sample(range(20 * 86_400), 1_500))
    rows = [
        make_burglary(n, offset * SECOND, rng.uniform(0, 45) * (n % 3 > 0))
        for n, offset in enumerate(seconds)
    ]
    expected = [
        (
            str(n),
            sum(offset - 14 * 86_400 <= other for other in seconds[:n]),
            str(n - 1),
            offset - seconds[n - 1],
        )
        for n, offset in enumerate(seconds)
    ]
    assert_rows(run_job(spark, tmp_path, "near_repeat_burglaries", rows), expected[1:])


def test_series_require_shared_mo_code_and_connect_chains_and_hubs(
    spark, as_if_large, tmp_path
):
    chain = [make_burglary(f"chain {n:03d}", 13 * n * DAY, 190 * n) for n in range(300)]
    spokes = [
        make_burglary(f"hub {n:03d}", DAY, lon=9, mocodes=str(n)) for n in range(200)
    ]
    hub = make_burglary(
        "hub centre", DAY, lon=9, mocodes=" ".join(map(str, range(200)))
    )
    expected = [
        (f"{name} {n}", f"{name} 1", 2) for name in ("edge", "same") for n in (1, 2)
    ]
    expected += [
        (row["dr_no"], rows[0]["dr_no"], len(rows))
        for rows in (chain, [*spokes, hub])
        for row in rows
    ]
    assert_rows(
        run_job(
            spark, tmp_path, "burglary_series", [*BURGLARY_PAIRS, *chain, *spokes, hub]
        ),
        expected,
    )


def make_burglary_clusters():
    """Return (report number, hour, metres north) tuples in tight clusters spaced near the 200-metre limit."""
    rng = Random(5)
    return [
        (f"{n:03d}", rng.randrange(1_200), 211 * (n % 40) + rng.uniform(0, 16))
        for n in range(480)
    ]


def test_near_repeats_match_brute_force_at_radius_boundary(
    spark, as_if_large, tmp_path
):
    burglaries = make_burglary_clusters()
    expected = []
    for dr_no, hour, north in burglaries:
        earlier = [
            (hour - h, other)
            for other, h, n in burglaries
            if 0 < hour - h <= 14 * 24 and abs(north - n) <= 200
        ]
        if earlier:
            expected.append(
                (dr_no, len(earlier), min(earlier)[1], min(earlier)[0] * 3_600)
            )
    rows = [
        make_burglary(dr_no, 3_600 * hour * SECOND, north)
        for dr_no, hour, north in burglaries
    ]
    assert_rows(run_job(spark, tmp_path, "near_repeat_burglaries", rows), expected)


def test_series_match_brute_force_at_radius_boundary(spark, as_if_large, tmp_path):
    burglaries = make_burglary_clusters()
    series = {dr_no: {dr_no} for dr_no, _, _ in burglaries}
    for (left, hour, north), (right, h, n) in itertools.combinations(burglaries, 2):
        if abs(hour - h) <= 14 * 24 and abs(north - n) <= 200:
            merged = series[left] | series[right]
            series |= dict.fromkeys(merged, merged)
    expected = [
        (dr_no, min(members), len(members))
        for dr_no, members in series.items()
        if len(members) > 1
    ]
    assert 12 < max(map(len, series.values())) < 480
    rows = [
        make_burglary(dr_no, 3_600 * hour * SECOND, north)
        for dr_no, hour, north in burglaries
    ]
    assert_rows(run_job(spark, tmp_path, "burglary_series", rows), expected)


def test_hotspot_regions_connect_diagonally_and_split_at_low_count_cell(
    spark, as_if_large, tmp_path
):
    def make_cell_listings(row, col, num_reports):
        centre = {"lat": str((row + 0.5) / 500), "lon": str((col + 0.5) / 500)}
        return [listing(f"{row} {col} {n}", **centre) for n in range(num_reports)]

    diagonal = [(n, n, 1 if n == 200 else 6) for n in range(250)]
    square = [(900 + n // 3, n % 3, 7) for n in range(9)]
    background = [(2_000, 2 * n, 1) for n in range(600)]
    rows = [
        row
        for cell in (*diagonal, *square, *background)
        for row in make_cell_listings(*cell)
    ]
    expected = [(0, 0, 200, 1_200, 6), (201, 201, 49, 294, 6), (900, 0, 9, 63, 7)]
    assert_rows(run_job(spark, tmp_path, "hotspot_regions", rows), expected)


def test_double_filed_reports_are_at_most_thirty_minutes_apart(spark, tmp_path):
    def make_report(dr_no, seconds, **overrides):
        return listing(
            dr_no,
            **{
                "date_occ": format_raw_time(START + seconds * SECOND),
                "vict_age": None,
                **overrides,
            },
        )

    rows = [
        make_report(1, 0),
        make_report(1, 0),
        make_report(2, 1_800, crm_cd_desc="theft", lat="34.00"),
        make_report(3, 3_601),
    ]
    rows += [make_report(4, 0, vict_age="30"), make_report(5, 0, lat="34.0001")]
    assert_rows(
        run_job(spark, tmp_path, "double_filed_reports", rows), [("1", "2", 1_800)]
    )


def test_backlog_tracks_closures_and_reopenings_across_months_without_updates(
    spark, tmp_path
):
    reopened = [("1", "UNK", 0), ("1", "Juv Other", 35), ("1", "UNK", 100)]
    updates = make_status_updates(*reopened, ("2", "UNK", 1), ("2", "Juv Other", 2))
    counts_by_month = {3: (1, 1), 4: (0, 2), 5: (0, 2), 6: (1, 1)}
    expected = [
        ("Harbour", date(2021, month, 1), *counts)
        for month, counts in counts_by_month.items()
    ]
    assert_rows(
        run_job(
            spark,
            tmp_path,
            "open_case_backlog",
            [listing(1), listing(2), listing(3)],
            updates,
        ),
        expected,
    )


def test_censored_case_is_at_risk_only_while_observed(spark, tmp_path):
    # Of four cases, one closes on day 5. One is censored after 10 days when the feed ends, which leaves two at
    # risk when another closes on day 20.
    rows = [
        listing(1),
        listing(2, date_rptd=format_raw_time(START + 40 * DAY)),
        listing(3),
        listing(4),
    ]
    updates = make_status_updates(
        ("1", "Juv Other", 5),
        ("2", "UNK", 41),
        ("3", "Juv Other", 20),
        ("4", "UNK", 50),
    )
    expected = [
        ("Harbour", 4, days, percent)
        for days, percent in {4: 100.0, 5: 75.0, 19: 75.0, 20: 37.5}.items()
    ]
    assert_rows(
        run_job(
            spark, tmp_path, "closure_survival", rows, updates, horizons=(4, 5, 19, 20)
        ),
        expected,
    )


def test_transitions_skip_repeated_statuses_and_flag_reopenings(spark, tmp_path):
    reopened = [
        ("1", "UNK", 0),
        ("1", "UNK", 2),
        ("1", "Juv Other", 4),
        ("1", None, 5),
        ("1", "UNK", 7),
    ]
    updates = make_status_updates(*reopened, ("2", "UNK", 0), ("2", "Juv Other", 10))
    expected = [
        ("UNK", "Juv Other", 2, 4, 10, False),
        ("Juv Other", "UNK", 1, 3, 3, True),
    ]
    assert_rows(
        run_job(spark, tmp_path, "status_transitions", updates=updates * 2), expected
    )


def test_closure_rates_are_adjusted_for_offence_mix(spark, tmp_path):
    # The region closes 80% of brawls and 20% of frauds, so Fen beats its expected rate despite a lower raw rate.
    cases = {
        ("Fen", "BRAWL"): (2, 2),
        ("Fen", "FRAUD"): (2, 8),
        ("Hill", "brawl"): (6, 8),
        ("Hill", "FRAUD"): (0, 2),
    }
    rows = [
        listing(
            n,
            area_name=area,
            crm_cd_desc=offence,
            status_desc="Juv Other" if n < closed else "UNK",
        )
        for (area, offence), (closed, total) in cases.items()
        for n in range(total)
    ]
    z_score = 0.8 / math.sqrt(10 * 0.8 * 0.2)
    expected = [
        ("Fen", 10, 4, 40.0, 32.0, z_score),
        ("Hill", 10, 6, 60.0, 68.0, -z_score),
    ]
    assert_rows(run_job(spark, tmp_path, "adjusted_closure_rates", rows), expected)


def test_missing_point_is_imputed_with_mode_for_address_and_area(spark, tmp_path):
    rows = [
        listing(1),
        listing(2),
        listing(3),
        listing(4, lat="33"),
        listing(5, lat="0", address=" 100  main st"),
    ]
    rows += [
        listing(6, lat=None, area_name="Hill"),
        listing(7, lat=None, address="2 MILL LN"),
    ]
    expected = [("5", "HARBOUR", "100 MAIN ST", 34.0, -118.0, 4, 75.0)]
    assert_rows(run_job(spark, tmp_path, "recover_missing_points", rows), expected)


def test_misfiled_areas_require_minimum_listing_count_and_agreement(spark, tmp_path):
    areas = {
        "1": ["Fen", "fen ", "Fen", "Fen", "Hill"],
        "2": ["Fen"] * 3 + ["Hill"],
        "3": ["Fen"] * 7 + ["Hill"] * 2,
    }
    rows = [
        listing(f"{lat}-{n}", lat=lat, area_name=area)
        for lat in areas
        for n, area in enumerate(areas[lat])
    ]
    assert_rows(
        run_job(spark, tmp_path, "misfiled_areas", rows),
        [("1-4", 1.0, -118.0, "HILL", "FEN", 5, 80.0)],
    )


def test_lag_is_measured_against_strictly_earlier_arrivals(spark, tmp_path):
    times = [(10, 10), (2, 10), (9, 11), (3, 40), (41, 40)]
    updates = [
        (n, "1", None, START + entry * DAY, START + arrival * DAY)
        for n, (entry, arrival) in enumerate(times)
    ]
    march = (date(2021, 3, 1), 3, 2 * 86_400, 8 * 86_400, 8 * 86_400, 86_400, 0, 0, 0)
    april = (
        date(2021, 4, 1),
        2,
        -86_400,
        37 * 86_400,
        37 * 86_400,
        7 * 86_400,
        1,
        0,
        0,
    )
    assert_rows(
        run_job(spark, tmp_path, "feed_lateness", updates=updates * 2), [march, april]
    )


def test_station_outage_falls_back_to_second_nearest_station_if_any(spark, tmp_path):
    stations = [
        (station_id, "ANY", "-118", str(lat))
        for station_id, lat in ((1, 30), (2, 34), (3, 37))
    ]
    rows = [listing(n, lat=str(lat)) for n, lat in enumerate([33, 35, 35])]
    km = KM_PER_DEGREE
    idle_stations = [
        (station_id, 0, None, None, None, None, 0) for station_id in (1, 3)
    ]
    impact_df = run_job(
        spark, tmp_path, "station_outage_impact", rows, stations=stations
    )
    assert_rows(impact_df, [*idle_stations, (2, 3, km, 4 / 3 * km, 2 * km, 3, 2)])
    single_station_df = run_job(
        spark, tmp_path / "alone", "station_outage_impact", rows, stations=stations[1:2]
    )
    assert_rows(single_station_df, [(2, 3, km, None, None, None, 0)])


def test_density_matches_brute_force_kernel_sum_over_global_grid(spark, tmp_path):
    points = [
        (34.0, -118.0),
        (34.0, -118.0),
        (35.2, -117.1),
        (-16.5, 180.0),
        (89.3, 10.0),
        (-86.0, -179.0),
    ]
    rows = [
        listing(n, lat=str(lat), lon=str(lon)) for n, (lat, lon) in enumerate(points)
    ] + [listing(0, lat="50")]
    cell_row, cell_col = np.mgrid[-90:90, -180:180].reshape(2, -1)
    scaled_dists = [
        np.minimum(great_circle_m(*point, cell_row + 0.5, cell_col + 0.5) / 300_000, 1)
        for point in points
    ]
    density = sum(3 / (math.pi * 300**2) * (1 - dist**2) ** 2 for dist in scaled_dists)
    density_df = run_job(
        spark,
        tmp_path,
        "incident_density_map",
        rows,
        bandwidth_km=300,
        cells_per_degree=1,
        blank_below=1e-7,
    )
    expected = [
        cell
        for cell in zip(cell_row.tolist(), cell_col.tolist(), (1e7 * density).tolist())
        if cell[2] >= 1
    ]
    assert_rows(density_df.withColumn("density", density_df.density * 1e7), expected)


def test_small_groups_are_generalised_by_level_and_remainder_suppressed(
    spark, tmp_path
):
    overrides = [
        {},
        {},
        {"date_occ": "4/1/2021 1:00:00 AM"},
        {"date_occ": "5/1/2021 1:00:00 AM"},
    ]
    overrides += [
        {"area_name": "Fen"},
        {"area_name": None},
        {"vict_age": "9"},
        {"vict_age": "?"},
        {"crm_cd_desc": None},
    ]
    rows = [listing(n, **values) for n, values in enumerate(overrides)]
    release_df = run_job(
        spark,
        tmp_path,
        "public_victim_counts",
        rows * 2,
        output_dir=str(tmp_path),
        min_reports=2,
    )
    groups = [
        ("adults", "HARBOUR", 2021, 3),
        ("adults", "HARBOUR", 2021, None),
        ("adults", None, 2021, None),
    ]
    assert_rows(
        release_df,
        [
            (n, "THEFT", *group, 2)
            for n, group in enumerate([*groups, (None, None, 2021, None)], 1)
        ],
    )
    assert len(read_output_lines(tmp_path / "public_victim_counts")) == 5
    assert list(read_output_metrics(tmp_path / "release_coverage").values()) == [
        2,
        2,
        2,
        2,
        1,
    ]


def test_closure_rankings_support_custom_paths_time_formats_and_statuses(
    spark, tmp_path
):
    # The first valid timestamp falls in a daylight saving gap in the session time zone.
    valid_rows = [
        listing(1, area_name="Fen", date_occ=time)
        for time in ("2021-03-14T02:30:00", "03/09/2021")
    ]
    invalid_times = [
        "2021-02-30T01:00:00",
        "2021-03-09t17:05:00",
        "2021-03-09T24:00:00",
        "3/9/2021",
        "03/09/0000",
    ]
    earlier_rows = [
        listing(2, status_desc="Adult Other"),
        listing(3, area_name="Hill", status_desc="Juv Arrest"),
    ]
    write_raw_csv(
        tmp_path / "old/dump.txt",
        EARLIER_EXTRACT,
        [*earlier_rows, listing(4, area_name="")],
    )
    write_raw_csv(
        tmp_path / "new export",
        LATER_EXTRACT,
        [*valid_rows, *(listing(5, date_occ=t) for t in invalid_times)],
    )
    sources = DataFolder(
        paths={
            "incidents_2010s": f"{tmp_path}/old",
            "incidents_2020s": f"{tmp_path}/new export",
        }
    )
    formats = [STANDARD_TIME_FORMAT, "yyyy-MM-dd'T'HH:mm:ss", "MM/dd/yyyy"]
    rules = {"time_formats": formats, "closed_statuses": ["Adult Arrest", "Juv Arrest"]}

    expected = [
        (2021, "Harbour", 1, 100.0, 1, 1, 0.0, 3),
        (2021, "Hill", 1, 100.0, 2, 1, 100.0, 1),
    ]
    expected += [(2021, "Fen", 0, None, None, 2, 0.0, 2)]
    assert_rows(JOBS["closure_rule_impact"](spark, sources, **rules), expected)
    for job in ("closure_top_areas_rounded", "closure_top_areas_sql"):
        assert_rows(
            JOBS[job](spark, sources, **rules).select("area_name", "rank"),
            [(r[1], r[-1]) for r in expected],
        )
    assert_rows(
        JOBS["closure_top_areas"](spark, sources, **rules), [(2021, 1, "Hill", 100.0)]
    )
