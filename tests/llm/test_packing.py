"""Packing preserves every token, respects capacity, and uses nearly as few sequences as sequential best fit."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm.packing import (
    pack_best_fit,
    packed_documents,
    packing_layout,
    training_sequences,
)
from blotter.llm.tokens import ID_TYPE, Encoder, default_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_dir, to_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_ways(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json, memory_bytes=500), Tokenizer.from_str(tokenizer_json)


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield from (
            (doc_id, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validated_sequence_lengths(packed_df, capacity):
    """Assert that chunks are contiguous from offset 0 and within capacity, then return their lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        to_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    return sorted(sorted(lengths, reverse=True) for lengths in sequences.values())


@settings(max_examples=500, deadline=None)
@example(["İ, \u0958. e\u0301, \u1100\u1161\u11a8 \u0344 a. "])
@given(
    st.lists(
        st.sampled_from(
            [*"aZ1 \t\n\x0b\x1c\xa0'.,éΣİ́", "'s", "<|endoftext|>", "\U0001f600"]
        ),
        max_size=25,
    )
)
def test_word_cache_preserves_token_ids(both_ways, characters):
    (encoder, tokenizer), text = both_ways, "".join(characters)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert [
        ids.tolist() for ids in encoder.encode([text.encode(), b"", text.encode()])
    ] == [expected, [], expected]


def test_job_matches_reference_on_sample_documents(spark, tokenizer):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("sf0.01", "documents")
    ]
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for doc_id, start, ids in reference_chunks(tokenizer, rows, 4096)
    ]
    packed_df = packed_documents(spark, sample_dir("sf0.01"))
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    assert len(
        validated_sequence_lengths(packed_df, 4096)
    ) <= 1.01 * count_best_fit_bins([row[3] for row in expected], 4096)


def test_packs_chunks_by_best_fit_decreasing(spark):
    chunks_df = make_df(
        spark, [(length,) for length in (80, 70, 60, 29, 25, 15)], "length int"
    )
    assert validated_sequence_lengths(pack_best_fit(chunks_df, 100), 100) == [
        [60, 25],
        [70, 29],
        [80, 15],
    ]


@pytest.mark.parametrize(
    "choices", [range(1, 101), [3], [34], [*[7] * 30, *range(10, 70)]]
)
def test_packs_equal_small_and_mixed_lengths_across_many_ranges(
    spark, as_if_large, choices
):
    lengths = random.Random(2).choices(choices, k=3_000)
    chunks_df = with_conflicting_columns(
        make_df(
            spark, [(length, "old") for length in lengths], "length int, offset string"
        )
    )
    sequences = validated_sequence_lengths(pack_best_fit(chunks_df, 100), 100)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert len(sequences) <= 1.02 * count_best_fit_bins(lengths, 100)


def test_sequences_preserve_token_ids_of_edge_case_and_long_documents(spark, tokenizer):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(1, 200_000)),
        (2, "a " * 63),
        (3, "a " * 64),
    ]
    actual = []
    for _, ids, doc_ids, offsets in to_tuples(
        training_sequences(with_conflicting_columns(make_df(spark, rows)), capacity=64)
    ):
        assert len(ids) <= 64 * ID_TYPE.itemsize
        actual += zip(
            doc_ids,
            (
                chunk.tolist()
                for chunk in np.split(np.frombuffer(ids, ID_TYPE), offsets[1:])
            ),
        )
    assert sorted(actual, key=repr) == sorted(
        ((row[0], row[2]) for row in reference_chunks(tokenizer, rows, 64)), key=repr
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 rows"):
        pack_best_fit(make_df(spark, [(5,), (length,)], "length int"), 100)


def test_handles_empty_input(spark):
    assert packing_layout(make_df(spark, [])).isEmpty()
