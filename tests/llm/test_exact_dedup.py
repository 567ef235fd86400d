"""Tests that exact deduplication matches grouping by the full text, even when fingerprints collide."""

import pytest

from blotter.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    HASH_MODULUS,
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same_table, sample_dir

LONG_TEXT = generate_text(1, 400)
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, "a very common text") for doc_id in range(100, 140)),
    (None, "a very common text"),
    (1, LONG_TEXT),
    (2, LONG_TEXT),
    (3, LONG_TEXT[:-1] + "!"),
    (4, "\x00x"),
    (5, "x"),
    (6, "X"),
    (7, "x "),
]


def reference_exact_dedup(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for ids in ids_by_text.values():
        keep_id = max(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
        yield from (
            (doc_id, ids.count(doc_id), keep_id, len(ids), doc_id == keep_id)
            for doc_id in set(ids)
        )


def select_dedup_decisions(duplicates):
    return duplicates.select("doc.doc_id", "repeats", "keep_id", "group_size", "kept")


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_same_table(
        exact_duplicates(spark, data_dir),
        run_corpus_sql(data_dir, EXACT_DUPLICATES_SQL),
    )


def test_handles_edge_case_rows_and_multi_chunk_texts(spark, as_if_large):
    duplicates = find_exact_duplicates(
        with_conflicting_columns(make_df(spark, ROWS)), chunk_bytes=7, lane_size=4
    )
    assert_rows(select_dedup_decisions(duplicates), reference_exact_dedup(ROWS))


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rows = list(
        enumerate(
            [
                "same start a",
                "same start b",
                "same start c",
                "same start a",
                "same start b",
            ]
        )
    )
    assert_rows(
        select_dedup_decisions(
            find_exact_duplicates(make_df(spark, rows), chunk_bytes=5, modulus=1)
        ),
        reference_exact_dedup(rows),
    )


@pytest.mark.parametrize("chunk_bytes", [1, 13, 2**16])
def test_combined_chunk_hashes_equal_full_text_polynomial_hash(spark, chunk_bytes):
    expected = [
        (doc_id, int.from_bytes((text or "").encode()) % HASH_MODULUS)
        for doc_id, text in set(ROWS)
    ]
    assert_rows(
        compute_fingerprints(make_df(spark, ROWS), chunk_bytes).select(
            "doc.doc_id", "fingerprint"
        ),
        expected,
    )


def test_distinguishes_large_texts_differing_by_one_byte(spark):
    large_text = LONG_TEXT * 2_000
    rows = [
        (1, large_text),
        (2, large_text),
        (3, large_text[:3_000_000] + "?" + large_text[3_000_001:]),
    ]
    assert_rows(
        select_dedup_decisions(find_exact_duplicates(make_df(spark, rows))),
        reference_exact_dedup(rows),
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(make_df(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    extras = ["extra"] * len(CONFLICTING_COLUMNS)
    assert_rows(
        deduplicated.drop("text"),
        [(row[0], *extras) for row in reference_exact_dedup(ROWS) if row[-1]],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_df(spark, [])).isEmpty()
