"""Value counts and heavy hitter detection."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit

from blotter.operators.joins import prepare_lookup
from blotter.sources.workspace import checkpoint

_BATCHES_PER_CHUNK = 100


def value_counts(df: DataFrame) -> DataFrame:
    """Return the `frequency` of each `value`, cast to string, per `column_name`.

    Exact distinct counts, modes and most other column statistics can be derived from the result. Each column also gets
    a null placeholder with frequency 0, so that it appears even if the table is empty.
    """
    ordinals = [str(ordinal) for ordinal in range(len(df.columns))]
    counts = (
        df.toDF(*ordinals)
        .select([col(ordinal).cast("string") for ordinal in ordinals])
        .unpivot([], ordinals, "place", "value")
        .groupBy("place", "value")
        .agg(count("*").alias("frequency"))
    )
    col_names = lit(df.columns)
    placeholders = df.sparkSession.tvf.explode(col_names).select(
        "col", lit(None), lit(0)
    )
    named_df = counts.select(
        get(col_names, col("place").cast("int")).alias("column_name"),
        "value",
        "frequency",
    )
    return named_df.union(placeholders)


def heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return the values of a non-null string column found in at least 1/`one_in` of rows, with exact `frequency`.

    A heavy hitter must meet the same threshold in at least one chunk, and each chunk has at most `one_in` such values.
    The first scan collects candidates per chunk and the second counts only those, so rare values are never shuffled.
    """
    values = df.select(col(column).alias("value"))
    chunk_stats = checkpoint(
        values.mapInArrow(
            partial(_find_local_candidates, one_in),
            "candidates array<string>, size bigint",
        )
    )
    candidates = chunk_stats.select(explode("candidates").alias("value")).distinct()
    return (
        values.join(prepare_lookup(candidates), "value", "left_semi")
        .groupBy(col("value").alias(column))
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") * one_in >= chunk_stats.select(F.sum("size")).scalar())
    )


def _find_local_candidates(
    one_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        values = pa.Table.from_batches(chunk)["value"]
        distinct_values, counts = values.value_counts().flatten()
        candidates = distinct_values.filter(
            pc.greater_equal(pc.multiply(counts, one_in), len(values))
        )
        candidate_list = pa.ListArray.from_arrays([0, len(candidates)], candidates)
        yield pa.record_batch({"candidates": candidate_list, "size": [len(values)]})
