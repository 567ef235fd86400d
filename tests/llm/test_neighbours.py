"""Tests for approximate nearest neighbour search: high recall against brute force, with exact scores and ordering."""

import math

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.cosines import top_k_by_cosine
from blotter.llm.neighbours import build_index, nearest_neighbours, search
from blotter.llm.router import balanced_partition
from tests.llm.corpus import make_df, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, sample_dir

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(results, vectors, query_ids, k=5):
    """Return recall@k against brute-force search, asserting that scores and ranks are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results_by_query = results.toPandas().sort_values("rank").groupby("query_id")
    hits = 0
    assert sorted(results_by_query.groups) == list(query_ids)
    for query_id, neighbours in results_by_query:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        assert (
            neighbours["rank"].tolist() == list(range(1, k + 1))
            and neighbours.score.is_monotonic_decreasing
        )
        assert neighbours.score.tolist() == pytest.approx(
            cosines[neighbours.vec_id], abs=1e-14
        )
        hits += len(set(neighbours.vec_id) & set(np.argsort(-cosines)[:k]))
    return hits / k / len(query_ids)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_job_has_high_recall_on_sample_embeddings(spark, folder):
    rows = sorted(read_sample_rows(folder, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall_at_k(
            nearest_neighbours(spark, sample_dir(folder)),
            vectors,
            range(0, len(rows), 50),
        )
        >= 0.95
    )


def test_clustered_vectors_need_few_probes_even_outside_calibration_sample(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16)).repeat(100, axis=0) + 0.3 * rng.normal(
        size=(3_000, 16)
    )
    df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(df, sample_rows=900)
    assert (
        index.sizes.sum() == 3_000
        and len(index.router.within) == 30
        and index.sizes.max() <= 250
    )
    results = search(
        index, df.where("vec_id % 5 = 0"), measured_queries=150, block_bytes=40 * 16 * 8
    )
    assert results.first().probes <= 4
    assert recall_at_k(results, vectors, range(0, 3_000, 5)) >= 0.9


def test_partition_count_scales_with_data_and_reduces_probed_fraction(
    spark, as_if_large
):
    vectors = np.random.default_rng(3).normal(size=(6_000, 6))
    df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    probed_fractions = []
    for partition_rows, min_partitions, max_partitions in [
        (6_000, 17, 17),
        (30, 170, 289),
    ]:
        index = build_index(df, sample_rows=289, partition_rows=partition_rows)
        assert (
            index.sizes.sum() == 6_000
            and min_partitions <= len(index.sizes) <= max_partitions
        )
        results = search(index, df.where("vec_id % 10 = 0"), measured_queries=300)
        assert recall_at_k(results, vectors, range(0, 6_000, 10)) >= 0.9
        probed_fractions.append(results.first().probes / len(index.sizes))
    assert probed_fractions[1] < probed_fractions[0] / 2


def test_top_k_matches_brute_force_over_candidates_per_query():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(12, 5))[rng.integers(12, size=90)]
    table = pa.table({"vec_id": rng.permutation(90), "embedding": vectors.tolist()})
    blocks = [
        (rng.choice(20, 7, replace=False), members)
        for members in np.split(np.arange(90), [1, 3, 30, 60])
    ]
    results = top_k_by_cosine(table[:20], table, 4, blocks).to_pandas()
    ids = table["vec_id"].to_pylist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(20):
        candidates = [
            row
            for queries, members in blocks
            if query in queries
            for row in members
            if row != query
        ]
        candidates.sort(
            key=lambda row: (
                -round(unit_vectors[query] @ unit_vectors[row], 9),
                ids[row],
            )
        )
        assert results.vec_id[results.query_id == ids[query]].tolist() == [
            ids[row] for row in candidates[:4]
        ]


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark, as_if_large):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    results = search(
        build_index(df), df.where("vec_id IN (3, 300)"), k=3, block_bytes=25 * 8 * 8
    )
    expected = [(3, 1, 0), (3, 2, 6), (3, 3, 9), (300, 1, 0), (300, 2, 3), (300, 3, 6)]
    assert_rows(results.select("query_id", "rank", "vec_id"), expected)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (0, [1.0, 0.0]),
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 1.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    df = with_conflicting_columns(
        make_df(
            spark, [*valid, *enumerate(invalid, 50), (None, [1.0, 0.0])], VECTORS_SCHEMA
        )
    )
    results = search(build_index(df), df.where("vec_id = 0 OR vec_id >= 50"))
    assert_rows(
        results.select("query_id", "rank", "vec_id", "score"),
        [(0, 1, 1, 0.6), (0, 2, 3, 0.0), (0, 3, 2, -1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_no_candidates_returns_no_rows(spark, rows):
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    assert search(build_index(vectors), vectors).isEmpty()


def test_partitioning_colocates_cliques_and_stays_balanced():
    rng = np.random.default_rng(0)
    cliques = np.arange(200).reshape(20, 10)
    assignments = balanced_partition(
        cliques.repeat(10, axis=0), rng.permutation(200) % 2, 2, rng
    )
    assert 90 <= assignments.sum() <= 110
    assert (
        sum(len(set(partition_ids)) == 1 for partition_ids in assignments[cliques])
        >= 18
    )
