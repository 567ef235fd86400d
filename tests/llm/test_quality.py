"""Perplexities match a reference Kneser-Ney model, and thresholds separate junk from clean text."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from blotter.llm.documents import distinct_texts, to_keyed_utf8, read_corpus_table
from blotter.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    discounts,
    fit_model,
    ngram_probabilities,
)
from blotter.llm.ngrams import iter_ngram_batches
from blotter.llm.quality import (
    document_quality,
    drop_low_quality,
    score_quality,
    compute_perplexities,
    read_trusted_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_dir, to_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
NGRAM_ORDER = 4


def extract_ngrams(text):
    padded = b"\xfe" * (NGRAM_ORDER - 1) + text.encode() + b"\xff"
    return [
        padded[start : start + NGRAM_ORDER]
        for start in range(len(padded) - NGRAM_ORDER + 1)
    ]


class ReferenceNgramModel:
    def __init__(self, texts):
        occurrences = Counter(
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text)
            for start in range(NGRAM_ORDER)
        )
        continuation_counts = Counter(ngram[1:] for ngram in occurrences)
        self.after = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, raw_count in occurrences.items():
            count = (
                raw_count
                if len(ngram) == NGRAM_ORDER or ngram[0] == 0xFE
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram), count] += 1
        self.discounts = {
            n: (0, *discounts([counts_of_counts[n, count] for count in (1, 2, 3, 4)]))
            for n in range(1, NGRAM_ORDER + 1)
        }

    def probability(self, ngram):
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = self.after[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        discount_mass = sum(discount[min(count, 3)] for count in counts.values())
        return (
            (ngram_count - discount[min(ngram_count, 3)] + discount_mass * backoff_prob)
            / sum(counts.values())
            if counts
            else backoff_prob
        )

    def perplexity(self, text):
        ngrams = extract_ngrams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.fixture(scope="module")
def texts():
    return [row["text"] for row in read_sample_rows("sf0.001", "documents")][:30]


@pytest.fixture(scope="module")
def model(spark, texts):
    return fit_model(to_keyed_utf8(make_df(spark, enumerate(texts[:20]))), NGRAM_ORDER)


def test_discounts_match_hand_computed_values():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([5, 0, 1, 1]) == discounts([1, 1, 50, 1]) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("one_in", [1, 5_000, 10**6])
def test_perplexities_match_reference_regardless_of_joined_ngram_count(
    spark, as_if_large, texts, model, one_in
):
    reference_model = ReferenceNgramModel(texts[:20])
    rows = [*enumerate(texts[15:]), *EDGE_CASE_DOCUMENTS]
    assert reference_model.discounts[NGRAM_ORDER][1:] != FALLBACK_DISCOUNTS
    docs_df = with_conflicting_columns(
        make_df(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    scored_df = compute_perplexities(docs_df, model, NGRAM_ORDER, one_in).select(
        "doc.doc_id", "n_bytes", "perplexity"
    )
    assert_rows(scored_df.where("n_bytes = 0"), [(901, 0, None), (902, 0, None)])
    actual = to_tuples(scored_df.where("n_bytes > 0"))
    expected = {
        (doc_id, len(text.encode())): reference_model.perplexity(text)
        for doc_id, text in rows
        if text
    }
    assert len(actual) == len(expected)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, rel=1e-6)


def test_probabilities_sum_to_one_per_context(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b" th", b"\xfe\xfe\xfe", b"?!e", b"???")
    ]
    ngrams_df = make_df(
        spark,
        [(context << 8 | byte,) for context in contexts for byte in range(256)],
        "gram long",
    )
    sums_df = (
        ngram_probabilities(model, ngrams_df, NGRAM_ORDER)
        .groupBy(shiftright("gram", 8))
        .agg(F.sum("probability"))
    )
    assert_rows(sums_df, [(context, 1.0) for context in contexts])


def test_preserves_ngrams_across_batch_boundaries():
    texts = ["abcdefg" * 400_000, "", "é"]
    batches = list(iter_ngram_batches((text.encode() for text in texts), NGRAM_ORDER))
    assert [doc_indices.tolist() for _, _, doc_indices in batches] == [[0], [0, 1, 2]]
    expected = [
        int.from_bytes(ngram) for text in texts for ngram in extract_ngrams(text)
    ]
    assert [ngram for ngrams, _, _ in batches for ngram in ngrams.tolist()] == expected


def test_filter_agrees_with_labels_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    trusted_df = read_trusted_documents(spark, data_dir).where("doc_id % 2 = 0")
    scored_df = score_quality(
        read_corpus_table(spark, data_dir, "documents"), trusted_df
    )
    kept_by_id = dict(to_tuples(scored_df.select("doc.doc_id", "kept")))
    kept_by_label = defaultdict(list)
    for label in read_sample_rows("sf0.01", "labels"):
        if label["doc_id"] % 2 or not label["quality"]:
            kept_by_label[label["quality"]].append(kept_by_id[label["doc_id"]])
    assert sum(kept_by_label[1]) >= 0.97 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) <= 0.3 * len(kept_by_label[0])


def test_job_applies_per_language_threshold_to_every_document(spark):
    scored_pdf = document_quality(
        spark, sample_dir("sf0.001"), quantile=0.5, margin=1.0
    ).toPandas()
    assert sorted(scored_pdf.doc_id) == list(range(200))
    scored_pdf["text"] = scored_pdf.doc_id.map(
        {row["doc_id"]: row["text"] for row in read_sample_rows("sf0.001", "documents")}
    )
    for _, lang_pdf in scored_pdf.groupby("lang"):
        median = lang_pdf.drop_duplicates("text").perplexity.quantile(
            0.5, interpolation="lower"
        )
        assert lang_pdf.threshold.unique() == pytest.approx([median], rel=0.0011)
        assert (
            lang_pdf.kept.tolist()
            == (lang_pdf.perplexity <= lang_pdf.threshold).tolist()
        )
        assert lang_pdf.sort_values("perplexity").percentile.is_monotonic_increasing


def test_unseen_language_gets_its_own_threshold(spark):
    # The junk text is synthetic.
    junk = "$$$ ### ||| " * 20
    seen_lang_rows = [(doc_id, generate_text(doc_id, 80), "ka") for doc_id in range(10)]
    unseen_lang_rows = [
        (doc_id, generate_text(doc_id, 80).upper(), None) for doc_id in range(10, 20)
    ]
    rows = [
        *seen_lang_rows,
        seen_lang_rows[0],
        *unseen_lang_rows,
        (20, junk, "ka"),
        (None, junk, "ka"),
        (21, None, "ka"),
        (22, "", "none"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    filtered_df = drop_low_quality(
        docs_df, make_df(spark, [(0, generate_text(99, 3_000)), (1, None)])
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "lang"),
        [*seen_lang_rows, seen_lang_rows[0], *unseen_lang_rows],
    )


@pytest.mark.parametrize(
    ("junk_texts", "lang"), [(30, "ka"), (1, "lo")], ids=["source", "copies"]
)
def test_rejects_junk_making_up_a_third_of_rows(spark, junk_texts, lang):
    # The junk text is synthetic.
    junk = [
        "".join(random.Random(seed).choices("$#|%& ", k=300))
        for seed in range(junk_texts)
    ]
    clean = [
        (doc_id, generate_text(doc_id, 80), "ka" if doc_id < 50 else "lo")
        for doc_id in range(60)
    ]
    rows = [*clean, *((100 + i, junk[i % junk_texts], lang) for i in range(30))]
    assert_rows(
        drop_low_quality(
            make_df(spark, rows, DOCUMENTS_SCHEMA),
            make_df(spark, [(0, generate_text(99, 3_000))]),
        ),
        clean,
    )


def test_heavily_duplicated_trusted_text_does_not_affect_scoring(spark):
    def score_rows(rows):
        docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
        scored_df = score_quality(docs_df, docs_df.where("doc_id % 2 = 0"))
        return to_tuples(
            scored_df.select(
                "doc.doc_id", "perplexity", "percentile", "threshold", "kept"
            )
        )

    clean = [(doc_id, generate_text(doc_id, 300), "ka") for doc_id in range(50)]
    clean += [
        (doc_id, generate_text(doc_id, 300).upper(), "lo") for doc_id in range(50, 60)
    ]
    clean.append((60, generate_text(60, 8).upper(), "lo"))
    duplicates = [(doc_id, *clean[-1][1:]) for doc_id in range(100, 131)]
    with_duplicates = score_rows([*clean, *duplicates, clean[-1]])
    baseline = sorted(score_rows(clean))
    assert all(kept for *_, kept in with_duplicates)
    assert sorted(with_duplicates) == [
        *baseline,
        *((doc_id, *baseline[-1][1:]) for doc_id, *_ in duplicates),
    ]


def test_distinct_texts_deduplicates_regardless_of_doc_id(spark, as_if_large):
    rows = [*EDGE_CASE_DOCUMENTS, *((doc_id, "one of two") for doc_id in range(20))]
    distinct_df = distinct_texts(with_conflicting_columns(make_df(spark, rows)))
    assert sorted(text for (text,) in to_tuples(distinct_df)) == sorted(
        {(text or "").encode() for _, text in rows}
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text", "en"), (2, "other words", "en")]]
)
def test_keeps_all_documents_when_trusted_corpus_is_empty(spark, rows):
    scored_df = score_quality(
        make_df(spark, rows, DOCUMENTS_SCHEMA), make_df(spark, []), order=2
    )
    assert to_tuples(scored_df.select(F.round("perplexity"), "kept")) == [
        (256.0, True)
    ] * len(rows)
