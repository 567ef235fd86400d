"""SimHash near-deduplication matches a brute-force pairwise comparison of reference fingerprints."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from blotter.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
    simhash,
)
from blotter.llm.words import iter_word_chunks
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_dir, to_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(rows):
    """Yield each distinct row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}
    ]
    components = {value: {value} for _, value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other in fingerprints
            if other in components[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


@given(st.text("aB É\t\n\x0b\x1c\xa0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@given(st.text("ab \n", max_size=40), st.integers(1, 9))
def test_chunking_does_not_split_words(text, chunk_bytes):
    assert [
        word for chunk in iter_word_chunks(text.encode(), chunk_bytes) for word in chunk
    ] == text.encode().split()


def test_shingles_span_chunk_boundaries():
    text = " ".join(letter * 400_000 for letter in "abcdefghi")
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(1, 32), (2, 32), (2, 16), (3, 8)]
)
def test_grid_join_matches_brute_force_hamming_pairs(
    spark, as_if_large, max_distance, segments
):
    rng = random.Random(5)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(3))]
    boundary_bits = [0, 1, 2, 3, 30, 31, 32, 60, 61, 62, 63]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(boundary_bits, rng.randint(0, 4)))
        for _ in range(60)
    ]
    signed_fingerprints = {
        ((centre ^ mask) + 2**63) % 2**64 - 2**63
        for centre in centres
        for mask in flip_masks
    }
    expected = {
        (a, b)
        for a, b in combinations(sorted(signed_fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    fingerprints_df = make_df(
        spark, [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    assert (
        expected
        and set(
            to_tuples(
                find_hamming_pairs(
                    fingerprints_df, max_distance, segments, block_rows=3
                )
            )
        )
        == expected
    )


def test_job_matches_reference_on_sample_documents(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("sf0.001", "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_components(rows)
    ]
    assert_rows(near_duplicates(spark, sample_dir("sf0.001")), expected)


def test_handles_transitive_near_duplicates_and_edge_cases(spark, as_if_large):
    words = generate_text(3, 700).split()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, ""),
        *((i, " ".join(words[i:])) for i in range(40)),
    ]
    expected = list(reference_components(rows))
    fingerprint_by_id = {doc_id: value for doc_id, value, _ in expected}
    assert any(
        (value ^ fingerprint_by_id[component_id]).bit_count() > 2
        for doc_id, value, component_id in expected
        if doc_id in range(40)
    )

    docs_df = with_conflicting_columns(make_df(spark, rows))
    assert_rows(
        find_near_duplicates(docs_df).select("doc.doc_id", "component_id"),
        [(row[0], row[2]) for row in expected],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id, _, component_id in expected if doc_id == component_id],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()
