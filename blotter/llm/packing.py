"""Pack documents into fixed-length training sequences with bulk-synchronous best-fit bin packing.

Each iteration range-sorts the pending pieces and open gaps together by descending size and scans them in that order.
A piece is matched to the smallest gap that fits it. If a larger piece has taken that gap, it gets the next free one,
so conflicts are resolved by rank. This is equivalent to bracket matching: gaps open, pieces close, and a piece matches
the most recent gap at the same depth. Depths are prefix sums, which all range partitions compute in parallel. Each gap
then shrinks by the size of its assigned pieces. About ten iterations are enough for a corpus of any size.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from blotter.llm.documents import read_corpus_table
from blotter.llm.tokens import default_tokenizer, token_pieces
from blotter.sources.workspace import checkpoint, materialize_to_parquet


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path,
        capacity,
        end_id,
    )


def packing_layout(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Return the `token_pieces` of all rows with their `sequence_id` and `offset`, replacing `ids` with `ids_crc32`."""
    pieces = token_pieces(docs, tokenizer_path or default_tokenizer(), capacity, end_id)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def training_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Return one row per `sequence_id` with its binary `ids` and the `doc_ids` and `offsets` of its pieces."""
    packed_df = pack_best_fit(
        token_pieces(docs, tokenizer_path or default_tokenizer(), capacity, end_id),
        capacity,
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    pieces: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, replacing any existing columns with those names.

    Sequences are filled contiguously from offset 0, up to `capacity`. Duplicate rows are packed independently, and
    empty input returns no rows. Raises ValueError if a length is null, below 1 or above the capacity. The iterations
    process only ids and lengths, so rows can carry large payloads.
    """
    spark = pieces.sparkSession
    # Materialize the generated ids so that they stay stable across later reads.
    id_and_size_cols = monotonically_increasing_id().alias("item"), col(
        length_col
    ).cast("long").alias("size")
    items = materialize_to_parquet(
        pieces.select(*id_and_size_cols, struct("*").alias("row"))
    )

    # A pending piece has an `item`, a gap has a `sequence_id`, and an assigned piece has both plus an `offset`.
    null_long = lit(None).cast("long")
    state = items.select(
        "item", "size", null_long.alias("sequence_id"), null_long.alias("offset")
    )
    assigned_dfs, n_sequences = [], 0
    while True:
        assigned_dfs.append(state.filter(isnotnull("offset")).drop("size"))
        state = state.filter(isnull("offset")).drop("offset")
        pending_counts, gap_counts = _counts_by_size(state, capacity)
        if not pending_counts.any():
            break
        min_length, max_length = np.flatnonzero(pending_counts)[[0, -1]].tolist()
        n_new = _min_new_sequences(pending_counts, gap_counts)
        new_sequences = spark.range(n_sequences, n_sequences + n_new).select(
            null_long, lit(capacity).cast("long"), "id"
        )
        n_sequences += n_new
        matched_df = _match_pieces_to_slots(
            _with_slots(
                state.filter(col("size") >= min_length).union(new_sequences), max_length
            )
        )
        state = materialize_to_parquet(_update_gaps(matched_df, capacity))

    assignments = reduce(DataFrame.unionByName, assigned_dfs)
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return items.join(assignments, "item").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def _counts_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the pending pieces and open gaps of each size up to `capacity`."""
    size = when(col("size").between(1, capacity), col("size")).otherwise(0)
    counts = np.zeros((capacity + 1, 2), np.int64)
    for size, *size_counts in (
        state.groupBy(size).agg(count("item"), count("sequence_id")).collect()
    ):
        counts[size] = size_counts
    if counts[0, 0]:
        raise ValueError(f"{counts[0, 0]} rows have no length from 1 to {capacity}")
    return counts[:, 0], counts[:, 1]


def _min_new_sequences(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given that a piece only fits gaps of at least its size."""
    capacity = len(pending_counts) - 1
    sizes = np.arange(len(pending_counts))
    piece_suffix_sums, gap_suffix_sums, excess_suffix_sums = (
        np.cumsum(counts[::-1])[::-1]
        for counts in (
            pending_counts,
            gap_counts,
            (pending_counts - gap_counts) * sizes,
        )
    )
    count_bounds = [
        -(
            (gap_suffix_sums[size::size].sum() - piece_suffix_sums[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(pending_counts)
    ]
    return int(max(0, -(-excess_suffix_sums.max() // capacity), *count_bounds))


def _with_slots(state: DataFrame, max_length: int) -> DataFrame:
    """Explode each gap into one slot per `max_length` that fits, so short pieces don't need an iteration each."""
    n_slots = greatest(floor(col("size") / max_length), lit(1))
    return state.withColumn("slot", explode(sequence(lit(0), n_slots - 1)))


def _match_pieces_to_slots(state: DataFrame) -> DataFrame:
    """Match pieces to slots, giving each matched piece the gap's `sequence_id` and the gap's size as `room`."""
    sort_keys = [desc("size"), asc_nulls_first("item"), "sequence_id", "slot"]
    position_cols = {
        "part": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(state.orderBy(*sort_keys).withColumns(position_cols))
    sorted_df = sorted_df.withColumn("step", when(isnull("item"), 1).otherwise(-1))

    # A run is the pieces, or gaps, of one size in one range partition. There are at most 2 * capacity + partitions.
    run_keys = ["part", "size", "step"]
    runs = (
        sorted_df.groupBy(*run_keys)
        .agg(F.min("position").alias("first"), F.sum("step").alias("change"))
        .coalesce(1)
    )
    depth_at_start = F.sum("change").over(
        Window.partitionBy(isnull("first")).orderBy("first")
    ) - col("change")
    run_starts = runs.select(*run_keys, "first", depth_at_start.alias("depth_at_start"))
    depth_before = col("depth_at_start") + col("step") * (
        col("position") - col("first")
    )
    with_depth_df = sorted_df.join(broadcast(run_starts), run_keys).withColumn(
        "depth", depth_before + greatest("step", lit(0))
    )

    # Each size occurs at most twice per depth, so these window partitions are bounded too.
    previous = lag(struct("sequence_id", "size")).over(
        Window.partitionBy("depth").orderBy("position")
    )
    sequence_id = coalesce("sequence_id", previous["sequence_id"]).alias("sequence_id")
    return with_depth_df.select(
        "item", "size", "slot", sequence_id, previous["size"].alias("room")
    ).filter("slot = 0")


def _update_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to the pieces matched to each gap, and shrink the gap by their total size."""
    gap_window = Window.partitionBy(coalesce("sequence_id", -1 - col("item"))).orderBy(
        asc_nulls_last("item")
    )
    is_gap = isnull("item")
    cumulative_size = F.sum(when(is_gap, 0).otherwise(col("size"))).over(gap_window)
    return matched_df.select(
        "item",
        when(is_gap, col("size") - cumulative_size)
        .otherwise(col("size"))
        .alias("size"),
        "sequence_id",
        when(
            ~is_gap & isnotnull("sequence_id"),
            capacity - col("room") + cumulative_size - col("size"),
        ).alias("offset"),
    )
