"""Detect skewed keys that are too large for one task, so that their rows can be handled separately."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from blotter.operators.joins import prepare_lookup, broadcast_if_small
from blotter.session import get_shuffle_partitions
from blotter.sources.workspace import checkpoint


@dataclass(frozen=True)
class SkewedKeys:
    """Skewed keys, identified by hash. A hash collision only causes another key to be treated as skewed too."""

    columns: Sequence[str]
    hashes: DataFrame

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` by key into (unskewed, skewed) rows."""
        is_skewed = xxhash64(*self.columns) == col("_busy_key")
        return df.join(self.hashes, is_skewed, "left_anti"), df.join(
            self.hashes, is_skewed, "left_semi"
        )


def find_skewed_keys(
    df: DataFrame, columns: Sequence[str], threshold: int
) -> SkewedKeys | None:
    """Return the keys with over `threshold` rows, or None if there are none. Only hashes and counts are shuffled."""
    counts = df.groupBy(xxhash64(*columns).alias("_busy_key")).count()
    hashes = checkpoint(counts.filter(col("count") > threshold).drop("count"))
    return None if hashes.isEmpty() else SkewedKeys(columns, broadcast_if_small(hashes))


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, skew_threshold: int = 100
) -> DataFrame:
    """Inner-join two DataFrames, preserving parallelism when a key repeats on both sides.

    Adaptive execution detects skew by join input size, so it misses a key whose few megabytes fan out into billions
    of pairs. For keys with more than `skew_threshold` right rows, the left rows are therefore repartitioned
    round-robin and the right rows are joined to them as a lookup.
    """
    skewed_keys = find_skewed_keys(right.filter(isnotnull(key)), [key], skew_threshold)
    if skewed_keys is None:
        return left.join(right, key)
    (unskewed_left, skewed_left), (unskewed_right, skewed_right) = skewed_keys.split(
        left
    ), skewed_keys.split(right)
    repartitioned_left = skewed_left.repartition(
        get_shuffle_partitions(left.sparkSession)
    )
    return unskewed_left.join(unskewed_right, key).union(
        repartitioned_left.join(prepare_lookup(skewed_right), key)
    )


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_rows: int = 500,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner-join distinct rows, salting both sides to spread a skewed key's pairs across tasks.

    A key with more than `block_rows` rows on either side gets a hash-based salt per side: `_band` on the left and
    `_stripe` on the right. Each side is replicated across the other's salts, so every combination is a block with its
    own join key and each pair is still produced exactly once. Pass `key_counts` to skip counting the rows: it holds
    the potentially skewed keys, with estimated `left_rows` and `right_rows`.

    Uses a sort-merge join. The inputs are often exploded, which Spark's size estimates ignore, so it might otherwise
    broadcast a side that is many times larger than estimated.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    if key_counts is None:
        tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
            right.select(*keys, lit(False))
        )
        count_aggs = count_if("_left").alias("left_rows"), count_if(
            ~col("_left")
        ).alias("right_rows")
        key_counts = tagged_keys.groupBy(*keys).agg(*count_aggs)
    grids = checkpoint(
        _block_grids(key_counts, keys, block_rows, most_blocks=8 * num_partitions)
    )
    if grids.isEmpty():
        return left.join(right.hint("merge"), list(keys))

    grids, salted_keys = broadcast_if_small(grids), [*keys, "_band", "_stripe"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), coalesce(salt_col, lit(1)))
        other_salts = explode(sequence(lit(0), coalesce(other_salt_col, lit(1)) - 1))
        with_grid = df.join(grids, list(keys), "left")
        salted = with_grid.select(
            *df.columns, salt.alias(salt_col), other_salts.alias(other_salt_col)
        )
        # An explicit partition count stops adaptive execution from coalescing this small input back into one task.
        return salted.repartition(num_partitions, *salted_keys)

    pairs = add_salt(left, "_band", "_stripe").join(
        add_salt(right, "_stripe", "_band").hint("merge"), salted_keys
    )
    return pairs.drop("_band", "_stripe")


def _block_grids(
    key_counts: DataFrame, keys: Sequence[str], block_rows: int, most_blocks: int
) -> DataFrame:
    """Compute each skewed key's salt count per side. Beyond `most_blocks`, blocks grow in size instead of number."""
    left_needed, right_needed = (
        ceil(col(side) / block_rows) for side in ("left_rows", "right_rows")
    )
    left_salts = least(
        left_needed,
        ceil(most_blocks / least(right_needed, lit(math.isqrt(most_blocks)))),
    )
    right_salts = least(right_needed, ceil(most_blocks / left_salts))
    return key_counts.filter(left_needed * right_needed > 1).select(
        *keys, left_salts.alias("_band"), right_salts.alias("_stripe")
    )
