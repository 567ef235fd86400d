"""Tests that source mixing meets its targets and samples documents with the reported probabilities."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.llm.mixing import mix_sources, plan_mix, source_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_dir, to_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {
        source: 1.5 * sum(sizes.values()) * weights[source] / sum(weights.values())
        for source in sources
    }
    while over_cap := [
        source for source in weights if targets[source] > 2 * sizes[source]
    ]:
        excess = sum(targets[source] - 2 * sizes[source] for source in over_cap)
        targets |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }
        targets |= {
            source: targets[source] + excess * weights[source] / sum(weights.values())
            for source in weights
        }
    return targets


def test_job_meets_each_target_within_half_a_document(spark):
    sizes = Counter()
    for row in read_sample_rows("sf0.01", "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, sample_dir("sf0.01")).collect():
        rows_by_source[row.source].append(row)

    assert sum(map(len, rows_by_source.values())) == 1_000
    for source, target in redistributed_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert sum(row.probability * row.size for row in rows) == pytest.approx(
            target % sizes[source], abs=1e-6
        )


def test_redistributes_excess_and_sorts_null_source_last(spark):
    rows = [
        (1, generate_text(1, 10), "B"),
        (2, generate_text(2, 100), "a"),
        (3, generate_text(3, 45), "é"),
        (4, generate_text(4, 145), None),
    ]
    plan = plan_mix(make_df(spark, rows, DOCUMENTS_SCHEMA))
    assert_rows(
        plan.select("source", "target"),
        [("B", 20.0), ("a", 85.0), ("é", 90.0), (None, 255.0)],
    )


def test_sampling_is_weighted_by_importance_and_independent_of_partitioning(
    spark, as_if_large
):
    rows = [(doc_id, "one two", "all") for doc_id in range(6_000)]
    importance = F.pow(4, col("doc_id") % 3)

    def sample_doc_ids(num_partitions, seed):
        plan = plan_mix(
            make_df(spark, rows, DOCUMENTS_SCHEMA, num_partitions),
            {"all": 1},
            0.5,
            importance=importance,
            seed=seed,
        )
        return {
            doc_id
            for (doc_id,) in to_tuples(plan.filter("copies = 1").select("doc.doc_id"))
        }

    sampled_ids = sample_doc_ids(2, seed=0)
    counts_by_importance = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert len(sampled_ids) == 3_000 and counts_by_importance[2] == 2_000
    assert counts_by_importance[0] == pytest.approx(200, abs=40)
    assert sample_doc_ids(5, seed=0) == sampled_ids != sample_doc_ids(2, seed=1)


def test_upsampling_preserves_edge_case_rows_and_columns(spark, as_if_large):
    rows = [
        *((*row, None) for row in EDGE_CASE_DOCUMENTS),
        (1, None, "empty"),
        (2, generate_text(1, 50_000), "unwanted"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    mixed = mix_sources(docs, {None: 1, "empty": 1})
    assert mixed.columns == docs.columns
    assert_rows(mixed.select("doc_id", "text"), EDGE_CASE_DOCUMENTS * 2)


def test_duplicate_rows_can_be_partially_upsampled(spark):
    assert (
        mix_sources(
            make_df(spark, [(1, "a b", "s")] * 10, DOCUMENTS_SCHEMA), budget=1.3
        ).count()
        == 13
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "s"), (2, "", None)]])
def test_input_without_words_samples_nothing(spark, rows):
    assert to_tuples(
        plan_mix(make_df(spark, rows, DOCUMENTS_SCHEMA)).select(
            "size", "target", "copies"
        )
    ) == [(0, 0.0, 0)] * len(rows)
