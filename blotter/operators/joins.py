"""Helpers for joining a large DataFrame to a computed lookup table whose size grows with the data."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from blotter.session import get_size_setting_bytes
from blotter.sources.workspace import checkpoint

# A Bloom filter with four keys per 64-bit word has a false positive rate of about 0.5%. Its size is capped at eight
# million keys. Beyond that the rate rises, which increases the shuffle size but doesn't affect results.
_KEYS_PER_WORD = 4
_MOST_WORDS = 2**21


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Checkpoint the right side of a many-to-one join and choose a join strategy from its measured size.

    Spark can't estimate the size of an aggregate, and learns it only after it has started shuffling the large side.
    It also can't split a skewed join that reads directly from an aggregate. Checkpointing solves both problems: a
    small lookup is broadcast, and otherwise adaptive query execution splits a hot key's rows across tasks.
    """
    return broadcast_if_small(checkpoint(lookup))


def broadcast_if_small(df: DataFrame, min_threshold_bytes: int = 0) -> DataFrame:
    """Mark stored rows for broadcast if they measure no more than `spark.sql.autoBroadcastJoinThreshold`.

    `worth_bytes` raises that limit where the other side is unusually costly to shuffle, unless broadcasts are off.
    """
    threshold = get_size_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if threshold < 0:
        return df
    _, size_bytes = _measure_size(df)
    return (
        broadcast(df)
        if size_bytes <= max(threshold, min_threshold_bytes)
        else df.hint("merge")
    )


class KeyFilter:
    """Filter a large, wide DataFrame by materialised keys that match a small fraction of its rows.

    The key columns must have the same names and types on both sides. If the keys are too large to broadcast, a plain
    join would shuffle every row, so a bounded-size Bloom filter is broadcast instead. Only the rows that pass it are
    shuffled for the exact join against the keys.
    """

    def __init__(self, keys: DataFrame):
        self._columns = keys.columns
        self._lookup = broadcast_if_small(keys)
        self._filter = None
        num_keys, size_bytes = _measure_size(keys)
        if (
            0
            <= get_size_setting_bytes(
                keys.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
            )
            < size_bytes
        ):
            key_hash = xxhash64(*self._columns)
            positions = [
                shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
                for shift in (0, 6, 12, 18)
            ]
            bit_masks = [
                call_function("shiftleft", lit(1).cast("long"), position)
                for position in positions
            ]
            self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
            self._word = shiftrightunsigned(key_hash, 24) % min(
                math.ceil(num_keys / _KEYS_PER_WORD), _MOST_WORDS
            )
            self._filter = checkpoint(
                keys.groupBy(self._word.alias("_word")).agg(
                    bit_or(self._bits).alias("_bits")
                )
            )

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join)."""
        candidates = df if self._filter is None else self._sifted(df, passing=True)
        return candidates.join(self._lookup, self._columns, "left_semi").select(
            df.columns
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join). May scan `df` twice."""
        candidates = df if self._filter is None else self._sifted(df, passing=True)
        unmatched_df = candidates.join(self._lookup, self._columns, "left_anti").select(
            df.columns
        )
        return (
            unmatched_df
            if self._filter is None
            else self._sifted(df, passing=False).union(unmatched_df)
        )

    def _sifted(self, df: DataFrame, passing: bool) -> DataFrame:
        might_contain = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        joined_df = df.join(broadcast(self._filter), self._word == col("_word"), "left")
        return joined_df.filter(might_contain if passing else ~might_contain).select(
            df.columns
        )


def _measure_size(df: DataFrame) -> tuple[int, int]:
    count, size_bytes = df.agg(
        F.count("*"), F.sum(sum(map(_estimate_field_bytes, df.schema.fields), lit(8)))
    ).first()
    return count, size_bytes or 0


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return lit(8)
    return coalesce(octet_length(col(field.name).cast("string")), lit(0)) + 8
