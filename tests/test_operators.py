"""Test every execution path of the operators against brute-force results."""

from collections import Counter
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    sort_array,
    spark_partition_id,
)

from blotter.operators import quantiles
from blotter.operators.components import connected_components
from blotter.operators.frequencies import heavy_hitters
from blotter.operators.geometric_median import geometric_medians
from blotter.operators.itemsets import frequent_itemsets
from blotter.operators.nearest import with_nearest_site
from blotter.operators.proximity import join_nearby, self_join_within_time
from blotter.operators.ranking import number_rows, running_total
from blotter.operators.runs import collapse_consecutive_runs, sessionise
from blotter.operators.similarity import similar_pairs
from blotter.operators.skew import join_in_blocks, join_many_to_many
from blotter.session import temporary_settings
from tests.support import assert_rows, great_circle_m, min_mean_distance, to_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table([list(values) for values in zip(*rows)], names=list(columns))
    )


def random_points(
    rng, count, spread, centres=((34.0, -118.0), (-10.0, 180.0), (89.99, 0.0))
):
    """Generate points around the centres: by default a mid-latitude location, the antimeridian and a pole."""
    offsets = (
        (rng.choice(centres), rng.gauss(0, spread), rng.gauss(0, spread))
        for _ in range(count)
    )
    return [
        (min(lat + dlat, 90.0), (lon + dlon + 180) % 360 - 180)
        for (lat, lon), dlat, dlon in offsets
    ]


def test_rows_are_numbered_across_partitions(spark):
    rows = [(Random(n).choice([None, None, 5, n]), n) for n in range(500)]
    numbered_df = number_rows(
        make_df(spark, rows, "value", "id"), [asc_nulls_last("value"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assert to_tuples(numbered_df) == [
        (position, *row) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1


def test_running_total_accumulates_across_range_partitions_of_hot_key(spark):
    rows = [("busy" if n % 10 else f"quiet {n % 40}", n, n % 7) for n in range(400)]
    expected = [
        (*row, sum(other[2] for other in rows[: row[1]] if other[0] == row[0]))
        for row in rows
    ]
    assert_rows(
        running_total(
            make_df(spark, rows, "key", "id", "value"), "key", ["id"], "value"
        ),
        expected,
    )


def test_order_statistics_from_histogram(spark):
    groups = {"odd": [5, 1, 1, 9, 2], "even": [4, 1, None, 2, 10], "none": [None]}
    df = make_df(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name",
        "days",
    )
    agg_exprs = [
        quantiles.percentile(50),
        quantiles.percentile(80),
        quantiles.median(),
        quantiles.mean(),
    ]
    result_df = (
        quantiles.histogram(df, ["name"], "days").groupBy("name").agg(*agg_exprs)
    )
    assert_rows(
        result_df,
        [
            ("odd", 2, 5, 2.0, 3.6),
            ("even", 2, 10, 3.0, 4.25),
            ("none", None, None, None, None),
        ],
    )


@pytest.mark.parametrize("split_above", [1_000, 20, 0])
def test_collapse_consecutive_runs_is_independent_of_split_threshold(
    spark, split_above
):
    rng = Random(split_above)
    events = [("busy", rng.randrange(30), n, rng.choice("aaab")) for n in range(300)]
    events += [("constant", 7, n, "a") for n in range(300, 600)]
    events += [
        (f"quiet {rng.randrange(20)}", rng.randrange(5), n, rng.choice("ab"))
        for n in range(600, 660)
    ]
    expected = []
    for key, key_events in groupby(sorted(events), key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[3])]
        for run_no, (run, next_run) in enumerate(pairwise([*runs, None]), start=1):
            expected.append(
                (
                    key,
                    run_no,
                    run[0][3],
                    run[0][1],
                    next_run and next_run[0][1],
                    len(run),
                )
            )
    with_duplicates_df = make_df(
        spark, events + events[::7], "key", "time", "id", "value"
    )
    assert_rows(
        collapse_consecutive_runs(
            with_duplicates_df, "key", ["time", "id"], "value", split_above
        ),
        expected,
    )


@pytest.mark.parametrize("split_above", [1_000, 50])
def test_sessionise_is_independent_of_split_threshold(spark, split_above):
    rng = Random(2)
    events = sorted(
        (rng.choice("aaaabc"), rng.randrange(-600, 600)) for _ in range(250)
    )
    expected = [(*events[0], 0)]
    for (prev_key, prev_second), (key, second) in pairwise(events):
        expected.append(
            (
                key,
                second,
                expected[-1][2] + (second - prev_second > 10) if key == prev_key else 0,
            )
        )
    with_null_times_df = make_df(
        spark, [*events, ("a", None), ("b", None)], "key", "second"
    )
    assert_rows(
        sessionise(with_null_times_df, ["key"], col("second"), 10, split_above),
        expected,
    )


@pytest.mark.parametrize("radius_m", [0, 200, 900, 2_000_000, 9_000_000])
def test_nearby_points_are_paired_once(spark, radius_m):
    points = [
        (n, *point)
        for n, point in enumerate(random_points(Random(3), 120, spread=0.002))
    ]
    df = make_df(spark, points, "id", "lat", "lon")
    expected = [
        (a[0], b[0])
        for a in points
        for b in points
        if great_circle_m(*a[1:], *b[1:]) <= radius_m
    ]
    assert_rows(join_nearby(df, df, radius_m).select("id", "site_id"), expected)


def count_pairs_by_task(pairs_df, other_id_col):
    """Return the number of pairs each task produced and a checksum over all pairs."""
    stats = to_tuples(
        pairs_df.groupBy(spark_partition_id()).agg(
            F.count("*"), F.sum(col("id") * col(other_id_col))
        )
    )
    return [count for _, count, _ in stats], sum(checksum for *_, checksum in stats)


def test_join_nearby_distributes_skewed_tile_across_tasks(spark):
    lat, lon = np.array(
        random_points(Random(9), 2_000, 0.0002, [(34.0035, -118.0035)])
    ).T
    df = make_df(spark, list(zip(range(2_000), lat, lon)), "id", "lat", "lon")
    left_ids, right_ids = np.nonzero(
        great_circle_m(lat[:, None], lon[:, None], lat, lon) <= 60
    )
    counts, checksum = count_pairs_by_task(join_nearby(df, df, 60), "site_id")
    assert (sum(counts), checksum) == (len(left_ids), left_ids @ right_ids)
    assert len(counts) == 3 and max(counts) < 0.6 * len(left_ids)


def test_self_join_distributes_skewed_time_bucket_across_tasks(spark):
    seconds = np.arange(2_500) % 100
    df = make_df(
        spark,
        [(n, "same", second) for n, second in enumerate(seconds)],
        "id",
        "key",
        "second",
    )
    left_ids, right_ids = np.nonzero(np.triu(abs(seconds[:, None] - seconds) <= 60, 1))
    counts, checksum = count_pairs_by_task(
        self_join_within_time(df, "id", ["key"], 60), "other_id"
    )
    assert (sum(counts), checksum) == (len(left_ids), left_ids @ right_ids)
    assert len(counts) == 3 and max(counts) < 0.6 * len(left_ids)


@pytest.mark.parametrize("ship_up_to", [1_000, 5])
def test_nearest_site_is_found_at_any_distance(spark, ship_up_to):
    rng = Random(4)
    locations = random_points(rng, 15, spread=0.02)
    sites = [
        (100 - n, *location) for n, location in enumerate(locations + locations[:5])
    ]
    points = random_points(rng, 100, spread=0.02) + locations[:3] + [(36.0, -119.0)] * 2
    expected = [
        (*point, min((great_circle_m(*point, *site[1:]), site[0]) for site in sites)[1])
        for point in points
    ]
    points_df = make_df(spark, points, "lat", "lon")
    sites_df = make_df(spark, sites, "id", "lat", "lon")
    assert_rows(with_nearest_site(points_df, sites_df, "id", ship_up_to), expected)
    assert with_nearest_site(points_df, sites_df.limit(0), "id", ship_up_to).isEmpty()

    second_nearest = [
        (
            *row,
            sorted((great_circle_m(*row[:2], *site[1:]), site[0]) for site in sites)[1][
                1
            ],
        )
        for row in expected
    ]
    assigned_df = make_df(spark, expected, "lat", "lon", "first")
    assert_rows(
        with_nearest_site(assigned_df, sites_df, "id", ship_up_to, other_than="first"),
        second_nearest,
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 40])
def test_connected_components_of_long_chain_star_and_pairs(spark, edges_per_task):
    nodes = [f"n{number}" for number in Random(5).sample(range(1_000), 620)]
    chain = nodes[:400]
    star = nodes[400:600]
    pairs = list(zip(nodes[600::2], nodes[601::2]))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
        ("alone", "alone"),
    ]
    labelled_df = connected_components(
        make_df(spark, edges, "a", "b").repartition(5), edges_per_task
    )
    components_df = (
        labelled_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows(
        components_df, [(sorted(component),) for component in (chain, star, *pairs)]
    )


def test_frequent_itemsets_of_every_size(spark):
    rng = Random(6)
    baskets = [sorted(rng.sample("abcdefg", rng.randint(1, 5))) for _ in range(80)] + [
        list("abcdefgxyz")
    ]
    counts = Counter(
        " ".join(itemset)
        for items in baskets
        for size in range(1, 11)
        for itemset in combinations(items, size)
    )
    dfs_by_size = frequent_itemsets(
        make_df(spark, [(items,) for items in baskets], "items"), min_count=6
    )
    assert len(dfs_by_size) >= 4
    assert dict(row for df in dfs_by_size for row in to_tuples(df)) == {
        key: n for key, n in counts.items() if n >= 6
    }


@pytest.mark.parametrize(("min_similarity", "min_size"), [(0.8, 6), (0.6, 1), (1.0, 1)])
def test_similar_pairs_finds_all_matches_for_any_set_size(
    spark, min_similarity, min_size
):
    rng = Random(7)
    vocabulary = [f"c{number}" for number in range(200)]
    rows = []
    for size in (1, 3, 6, 7, 10, 14, 16, 40, 98, 110):
        base_items = rng.sample(vocabulary, size)
        for _ in range(10):
            max_edits = size // 6 + 1
            items = {
                *rng.sample(base_items, size - rng.randint(0, max_edits)),
                *vocabulary[: rng.randint(0, max_edits)],
            }
            rows.append((len(rows), rng.randrange(-15, 15), sorted(items)))
        rows.append((len(rows), *rows[-1][1:]))
    expected = [
        (id_a, id_b, similarity)
        for (id_a, time_a, items_a), (id_b, time_b, items_b) in combinations(rows, 2)
        if abs(time_a - time_b) <= 10 and min(len(items_a), len(items_b)) >= min_size
        if (similarity := len({*items_a} & {*items_b}) / len({*items_a, *items_b}))
        >= min_similarity
    ]
    assert len(expected) >= 9
    assert_rows(
        similar_pairs(
            make_df(spark, rows, "id", "second", "items"),
            "id",
            min_similarity,
            10,
            min_size,
        ),
        expected,
    )


def test_geometric_medians_are_within_tolerance_of_optimum(spark):
    rng = Random(8)
    town = [(34.0, -118.0)]
    groups = {
        "one point": [(34.0, -118.0, 9)],
        "two points": [(34.0, -118.0, 100), (34.5, -118.0, 101)],
        "on a line": [(34.0, -118.0 + n / 100, 1) for n in range(10)],
        "town": [
            (*point, rng.randint(1, 9)) for point in random_points(rng, 300, 0.03, town)
        ],
        "busy block": [
            (34.05, -118.05, 280),
            *[(*point, 1) for point in random_points(rng, 300, 0.03, town)],
        ],
        "far outlier": [
            (-34.0, 62.0, 3),
            *[(*point, 1) for point in random_points(rng, 50, 0.01, town)],
        ],
        "date line": [
            (*point, 1) for point in random_points(rng, 80, 0.05, [(-10.0, 180.0)])
        ],
        "pole": [(89.9, lon * 40.0 - 170, 1) for lon in range(9)],
        "antipodes": [(10.0, 20.0, 2), (-10.0, -160.0, 3)],
        **{
            f"worldwide {n}": [
                (rng.uniform(-80, 80), rng.uniform(-180, 180), 1) for _ in range(n)
            ]
            for n in (3, 7, 20, 60)
        },
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    medians = to_tuples(
        geometric_medians(make_df(spark, rows, "name", "lat", "lon", "weight"), "name")
    )
    assert sorted(name for name, *_ in medians) == sorted(groups)
    for name, total_weight, site_lat, site_lon, mean_m in medians:
        lat, lon, weight = np.array(groups[name]).T
        assert total_weight == weight.sum()
        assert mean_m == pytest.approx(
            great_circle_m(site_lat, site_lon, lat, lon) @ weight / total_weight,
            abs=0.2,
        )
        assert mean_m <= min_mean_distance(lat, lon, weight) * 1.001 + 1, name


def test_geometric_medians_raises_when_not_converged(spark):
    points = [("a", 34.0, -118.0, 9), ("a", 35.0, -117.0, 1), ("a", 36.0, -116.0, 1)]
    with pytest.raises(RuntimeError, match="still improving"):
        geometric_medians(
            make_df(spark, points, "name", "lat", "lon", "weight"), "name", max_passes=1
        )


def test_heavy_hitters_are_exact_across_partitions(spark):
    values = [
        (
            "spread"
            if n % 10 == 0
            else "late" if n > 878 else "almost" if n < 110 else str(n)
        )
        for n in range(1_000)
    ]
    result_df = heavy_hitters(
        make_df(spark, [(value,) for value in values], "place"), "place", one_in=10
    )
    assert_rows(result_df, [("spread", 100), ("late", 109)])


def test_join_many_to_many_distributes_hot_key_across_tasks(spark):
    left = [
        (key, n)
        for n, key in enumerate(["busy"] * 30 + ["quiet", "quiet", "left only", None])
    ]
    right = [
        (key, n)
        for n, key in enumerate(["busy"] * 20 + ["quiet", "right only"] + [None] * 20)
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined_df = join_many_to_many(
            make_df(spark, left, "key", "a").coalesce(1),
            make_df(spark, right, "key", "b"),
            "key",
            5,
        )
        assert_rows(
            joined_df,
            [
                (key, a, b)
                for key, a in left
                for right_key, b in right
                if key and key == right_key
            ],
        )
        tasks_df = (
            joined_df.withColumn("task", spark_partition_id())
            .filter("key = 'busy'")
            .select("task")
            .distinct()
        )
        assert tasks_df.count() == 3


def test_join_in_blocks_emits_each_pair_once_and_uses_all_tasks(spark):
    left = [
        (key, n)
        for n, key in enumerate(
            ["busy"] * 60 + ["tall"] * 30 + ["quiet", "left only"] + [None] * 9
        )
    ]
    right = [
        (key, n)
        for n, key in enumerate(
            ["busy"] * 40 + ["tall", "quiet"] + ["right only", None] * 9
        )
    ]
    joined_df = join_in_blocks(
        make_df(spark, left, "key", "a"),
        make_df(spark, right, "key", "b"),
        ["key"],
        block_rows=4,
    )
    assert_rows(
        joined_df,
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key and key == right_key
        ],
    )
    assert (
        joined_df.filter("key = 'busy'").select(spark_partition_id()).distinct().count()
        == 3
    )
