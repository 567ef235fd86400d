"""Tests that licence scans find all base phrase positions and fuzzy-match notices. All documents are synthetic."""

import math
import random

import pytest

from blotter.llm.license_templates import Template
from blotter.llm.licenses import (
    BASE_LICENSE_POSITIONS_SQL,
    inverse_document_frequencies,
    license_report,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same_table, sample_dir, to_tuples

MIT_LICENSE_HEADER = (
    "/* Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and "
    'associated documentation files (the "Software"), to deal\n * in the Software without restriction */'
)


def run_license_report(spark, tmp_path, rows):
    with_conflicting_columns(make_df(spark, rows)).coalesce(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return license_report(spark, str(tmp_path))


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    report = license_report(spark, data_dir)
    assert_same_table(
        report.drop("labels", "score"),
        run_corpus_sql(data_dir, BASE_LICENSE_POSITIONS_SQL),
    )
    actual = set(to_tuples(report.select("base_labels", "labels", "score")))
    assert actual >= {
        ("", "", 0.0),
        ("gpl", "gpl,gpl-3.0", 1.0),
        ("cc-by", "cc-by,cc-by-nc", 1.0),
    }


def test_finds_all_phrase_positions_in_random_licence_terms(spark, tmp_path):
    rng = random.Random(4)
    words = [
        "cc",
        "by",
        "CC-BY",
        "mit",
        "MIT_license",
        "license",
        "licenseé",
        "apache",
        "gnu general",
        "public",
        "é",
    ]
    rows = [(i, " ".join(rng.choices(words, k=i))) for i in range(150)]
    report = run_license_report(
        spark,
        tmp_path,
        [*rows, (200, None), (201, generate_text(1, 200_000) + " MIT\n\nLicense")],
    )
    assert_same_table(
        report.drop("labels", "score"),
        run_corpus_sql(str(tmp_path), BASE_LICENSE_POSITIONS_SQL),
    )


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark, tmp_path):
    texts = [
        MIT_LICENSE_HEADER,
        generate_text(1, 50)
        + MIT_LICENSE_HEADER.replace("any person", "any natural person").replace(
            "associated", "related"
        ),
        MIT_LICENSE_HEADER.replace("free of charge", "for a charge"),
        " ".join(reversed(MIT_LICENSE_HEADER.split()))
        + " free of charge without restriction",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
    ]
    actual = sorted(
        to_tuples(
            run_license_report(spark, tmp_path, enumerate(texts)).select(
                "doc_id", "labels", "score"
            )
        )
    )
    assert [labels for _, labels, _ in actual] == ["mit", "mit", "", "", "lgpl-2.1"]
    assert actual[0][2] == 1 > actual[1][2] > 0.8


def test_rarer_words_have_higher_idf(spark):
    docs = make_df(spark, [(1, "The the GNU"), (2, "the"), (3, None)])
    idf = inverse_document_frequencies(docs, {b"the", b"gnu", b"x"})
    assert idf == pytest.approx(
        {b"the": math.log(5 / 3), b"gnu": math.log(5 / 2), b"x": math.log(5)}
    )


def test_returns_one_result_per_edge_case_row(spark):
    scanned = scan_licenses(
        make_df(spark, EDGE_CASE_DOCUMENTS), [Template("own", "listed twice")]
    )
    word_counts = [0, 0, 0, 4, 3, 3, 3, 4, 4]
    expected = [
        (doc_id, count, ["own"] * (doc_id == 904))
        for (doc_id, _), count in zip(EDGE_CASE_DOCUMENTS, word_counts)
    ]
    assert_rows(scanned.select("doc.doc_id", "n_words", "matches.label"), expected)


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="'own'"):
        scan_licenses(
            make_df(spark, []), [Template("own", "some words", ("other words",))]
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_license_report(spark, tmp_path, []).isEmpty()
