"""Document identity and helpers for applying per-document results to the input rows.

A *document* is identified by its `doc_id` and `text`. Null text is treated as empty, and a null id is a valid id that
sorts first. Rows with the same id but different text are different documents; rows that share both are duplicate rows
of one document. Operators read only the columns they require, so other columns may have any name.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import first_per_key
from blotter.sources.workspace import materialize_to_parquet

# Lookup tables up to this size are worth broadcasting to avoid shuffling the document text.
_TEXT_JOIN_BROADCAST_BYTES = 16 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build the `doc` key: a non-null struct of id and text hash that sorts by `doc_id`."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("tag"),
    ).alias("doc")


def to_keyed_utf8(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select each row's `doc` key, any extra columns, and its text as `utf8` bytes."""
    return docs.select(
        document_key(), *extra_cols, text_or_empty().cast("binary").alias("utf8")
    )


def map_texts(
    docs: DataFrame, func: Callable[[bytes], tuple[Any, ...]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each row's UTF-8 text without a shuffle, returning `doc` and the columns in `schema_ddl`."""
    texts = to_keyed_utf8(docs)
    result_schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(result_schema)
    column_names = ["doc", *result_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(
                [func(text.as_py()) for text in batch["utf8"]], arrow_type
            )
            yield pa.record_batch([batch["doc"], *results.flatten()], column_names)

    return texts.mapInArrow(
        map_batches, StructType([texts.schema["doc"], *result_schema])
    )


def with_text_join_hint(materialized: DataFrame) -> DataFrame:
    """Hint a materialized DataFrame for a join with document text: broadcast if small, otherwise sort-merge."""
    return broadcast_if_small(materialized, _TEXT_JOIN_BROADCAST_BYTES)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct texts as `utf8` bytes. Only texts that share a hash are compared in full."""
    texts = to_keyed_utf8(docs).select("doc.tag", "utf8")
    shared_hashes = with_text_join_hint(
        materialize_to_parquet(
            texts.groupBy("tag").count().where(col("count") > 1).select("tag")
        )
    )
    deduplicated = (
        texts.join(shared_hashes, "tag", "left_semi").select("utf8").distinct()
    )
    return (
        texts.join(shared_hashes, "tag", "left_anti").select("utf8").union(deduplicated)
    )


def to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Select each row's `doc` key and pack its columns into a `row` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the original rows whose `doc` key is not in `excluded`."""
    keys = with_text_join_hint(materialize_to_parquet(excluded.select("doc")))
    return to_keyed_structs(docs).join(keys, "doc", "left_anti").select("row.*")


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter and deduplicate rows using each `doc`'s `kept` flag and `repeats` (row count) in `decisions`.

    Only documents with duplicate rows go through deduplication, which keeps the row with the lowest hash.
    """
    changes = materialize_to_parquet(
        decisions.where(~col("kept") | (col("repeats") > 1)).select("doc", "kept")
    )
    rows = to_keyed_structs(docs)
    duplicate_keys = changes.where("kept")
    retained_rows = rows.join(with_text_join_hint(changes), "doc", "left_anti")
    if not duplicate_keys.isEmpty():
        duplicate_rows = rows.join(
            with_text_join_hint(duplicate_keys), "doc", "left_semi"
        )
        retained_rows = retained_rows.union(
            first_per_key(
                duplicate_rows, ["doc"], [xxhash64(col("row").cast("string"))]
            )
        )
    return retained_rows.select("row.*")
