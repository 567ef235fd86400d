"""Ranking, top-N selection, row numbering and running totals."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from blotter.functions import ColumnOrName
from blotter.sources.workspace import checkpoint


def rank_within(keys: Sequence[str], order: Sequence[ColumnOrName]) -> Column:
    """Number each group's rows from 1. Each group is sorted by a single task, so use this on aggregated rows."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `rank`.

    Spark applies the limit in every task before the shuffle (`WindowGroupLimit`, for limits up to 1,000), so a
    group of any size shuffles at most `limit` rows per task.
    """
    return df.withColumn("rank", rank_within(keys, order)).filter(col("rank") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order`. Reduces before the shuffle, like `top_per_group`."""
    return (
        df.withColumn("_place", rank_within(keys, order))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def number_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally and add a consecutive, 1-based `position`. The order must have no ties.

    Each sorted partition numbers its own rows, and only per-partition statistics are collected to compute the global
    offsets. The result stays partitioned and sorted by position.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part")
        .agg(F.min("_id").alias("first_id"), count("*").alias("size"))
        .collect()
    )
    starts = accumulate((row.size for row in partition_stats), initial=1)
    offsets = pa.table(
        {
            "_part": pa.array([row["_part"] for row in partition_stats], pa.int32()),
            "_shift": pa.array(
                [start - row.first_id for row, start in zip(partition_stats, starts)],
                pa.int64(),
            ),
        }
    )
    offsets_df = broadcast(df.sparkSession.createDataFrame(offsets))
    position = (col("_id") + col("_shift")).alias("position")
    return sorted_df.join(offsets_df, "_part").select(position, *df.columns)


def running_total(
    df: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add `total_before`, the sum of `value_col` over the preceding rows with the same non-null key.

    Rows are range-partitioned by key and order, so a key can be of any size. Each partition computes a local running
    sum, offset by the key's total in the preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(key, *order).withColumn("_part", spark_partition_id())
    )

    def sum_preceding(keys: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value_col).over(window) - col(value_col)

    totals = partitioned.groupBy(key, "_part").agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        key, "_part", sum_preceding([key], ["_part"]).alias("_start")
    )
    total_before = col("_start") + sum_preceding([key, "_part"], order)
    return partitioned.join(offsets, [key, "_part"]).select(
        *df.columns, total_before.alias("total_before")
    )
