"""Each pipeline stage consumes the previous stage's output. All documents are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, to_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def make_data_dir(spark, data_dir, rows):
    with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        *((doc_id, 1, 0) for doc_id in range(10)),
        (0, 1, None),
        (None, 1, 0),
        (40, None, 0),
    ]
    make_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_reuses_completed_run(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 300), "ka", f"source {doc_id % 2}")
        for doc_id in range(30)
    ]
    junk = (40, "$$$ ### ||| " * 50, "ka", "source 0")
    exact_duplicate = (41, *clean[20][1:])
    near_duplicate = (42, clean[21][1].replace(" ", "  ", 1), "ka", "source 0")
    edge_cases = [(*row, None, None) for row in EDGE_CASE_DOCUMENTS]
    data_dir = make_data_dir(
        spark, tmp_path, [*clean, junk, exact_duplicate, near_duplicate, *edge_cases]
    )

    packed = to_tuples(
        corpus_pipeline.run(spark, data_dir, output_dir=f"{tmp_path}/out")
    )
    stages = [
        pq.read_table(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.column_names
        == pq.read_table(f"{data_dir}/documents.parquet").column_names
        for stage in stages
    )
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(stage["doc_id"].to_pylist()) for stage in stages
    )

    assert filtered.keys() >= {
        *range(30),
        41,
        42,
        None,
        904,
    } and not filtered.keys() & {40, 901, 902}
    assert filtered - exact_deduped == Counter([20, 904])
    assert exact_deduped - near_deduped == Counter([42])
    assert mixed.keys() <= near_deduped.keys() and {
        mixed[doc_id] for doc_id in range(0, 20, 2)
    } == {2}
    assert Counter(row[0] for row in packed) == mixed
    output_paths = sorted((tmp_path / "out").rglob("*"))
    assert_rows(
        corpus_pipeline.run(spark, data_dir, output_dir=f"{tmp_path}/out"), packed
    )
    assert sorted((tmp_path / "out").rglob("*")) == output_paths


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, make_data_dir(spark, tmp_path, [])).isEmpty()
