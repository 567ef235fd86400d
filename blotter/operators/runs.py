"""Group each key's events into runs of equal values (gaps and islands) or into sessions.

A window per key is the cheapest approach, but it puts all of a key's events in one task. Keys with more than
`skew_threshold` events therefore use a costlier plan that splits them across tasks and gives the same result. For
the other keys, the partition count scales with the event count, so the sort size per task doesn't grow with the input.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
)

from blotter.functions.clock import time_bucket
from blotter.operators.joins import prepare_lookup
from blotter.operators.parsed import filter_parsed
from blotter.operators.skew import find_skewed_keys
from blotter.session import get_shuffle_partitions
from blotter.sources.workspace import checkpoint

_EVENTS_PER_TASK = 100_000
_EVENTS_PER_SORT = 250_000

Transform = Callable[[DataFrame], DataFrame]


def collapse_consecutive_runs(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    skew_threshold: int = _EVENTS_PER_TASK,
) -> DataFrame:
    """Collapse each key's consecutive events with the same non-null `value_col` into one row per run.

    Returns the key, `run_no` (from 1), the value, `starts` (the first order column of the run's first event), `ends`
    (the start of the next run, null for the last) and `events`. Duplicate events count once; the order must have no
    other ties.
    """

    def collapse_unskewed(df: DataFrame) -> DataFrame:
        return _collapse_runs_per_group(df.distinct(), [key], order, value_col)

    def collapse_skewed(df: DataFrame) -> DataFrame:
        sliced = checkpoint(
            df.distinct()
            .repartitionByRange(key, *order)
            .withColumn("slice", spark_partition_id())
        )
        return _renumber_runs_across_slices(
            checkpoint(
                _collapse_runs_per_group(sliced, [key, "slice"], order, value_col)
            ),
            key,
            value_col,
        )

    return _route_by_key_size(
        events.select(key, *order, value_col),
        [key],
        skew_threshold,
        collapse_unskewed,
        collapse_skewed,
    )


def sessionise(
    events: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    max_gap: int,
    skew_threshold: int = _EVENTS_PER_TASK,
    summarise: Transform = lambda df: df,
) -> DataFrame:
    """Add `episode`, a per-key session number that increments after each gap of more than `max_gap` seconds.

    Keys must be non-null. `event_time` is in seconds and is added as the `second` column; events without one are
    dropped.

    `summarise` may aggregate the result within keys. Most keys are then aggregated by the task that sorted them,
    whereas a downstream aggregation would reshuffle all events if even one key is skewed.
    """

    def session_number(start_col: str, end_col: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(start_col)
        return (
            count_if(col(start_col) - lag(end_col).over(window) > max_gap)
            .over(window)
            .alias("episode")
        )

    def sessionise_unskewed(df: DataFrame) -> DataFrame:
        return summarise(
            filter_parsed(df, second=event_time).select(
                "*", session_number("second", "second")
            )
        )

    def sessionise_skewed(df: DataFrame) -> DataFrame:
        """Sort only one row per key and time bucket, since a bucket of `max_gap` seconds can't span two sessions."""
        df = filter_parsed(df, second=event_time).withColumn(
            "period", time_bucket("second", max_gap)
        )
        buckets = df.groupBy(*keys, "period").agg(
            F.min("second").alias("first"), F.max("second").alias("last")
        )
        bucket_sessions = buckets.select(
            *keys, "period", session_number("first", "last")
        )
        return summarise(
            df.join(prepare_lookup(bucket_sessions), [*keys, "period"]).drop("period")
        )

    return _route_by_key_size(
        events, keys, skew_threshold, sessionise_unskewed, sessionise_skewed
    )


def _route_by_key_size(
    events: DataFrame,
    keys: Sequence[str],
    skew_threshold: int,
    unskewed_fn: Transform,
    skewed_fn: Transform,
) -> DataFrame:
    skewed_keys = find_skewed_keys(events, keys, skew_threshold)
    num_partitions = _num_sort_partitions(events)
    if skewed_keys is None:
        return unskewed_fn(events.repartition(num_partitions, *keys))
    unskewed_events, skewed_events = skewed_keys.split(events)
    return unskewed_fn(unskewed_events.repartition(num_partitions, *keys)).unionByName(
        skewed_fn(skewed_events)
    )


def _num_sort_partitions(events: DataFrame) -> int:
    """Choose a partition count by row count, as AQE only coalesces a window's partitions, and by compressed size."""
    spark = events.sparkSession
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(events.count() / _EVENTS_PER_SORT))


def _collapse_runs_per_group(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = events.withColumns(
        {
            "place": row_number().over(window),
            "past_last": count("*").over(unbounded_window) + 1,
            "repeats": col(value_col).eqNullSafe(lag(value_col).over(window)),
        }
    ).filter(~col("repeats"))
    return run_starts.select(
        *keys,
        row_number().over(window).cast("long").alias("run_no"),
        value_col,
        col(order[0]).alias("starts"),
        lead(order[0]).over(window).alias("ends"),
        (coalesce(lead("place").over(window), "past_last") - col("place")).alias(
            "events"
        ),
    )


def _renumber_runs_across_slices(
    runs: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Renumber runs across consecutive slices, merging runs that were split at a slice boundary."""
    slice_window = Window.partitionBy(key).orderBy("slice")
    slice_offsets = (
        runs.groupBy(key, "slice")
        .agg(
            min_by(value_col, "run_no").alias("first_value"),
            max_by(value_col, "run_no").alias("last_value"),
            F.min("starts").alias("starts"),
            count("*").alias("runs"),
        )
        .withColumn(
            "continued",
            col("first_value")
            .eqNullSafe(lag("last_value").over(slice_window))
            .cast("int"),
        )
        .select(
            key,
            "slice",
            (
                F.sum(col("runs") - col("continued")).over(slice_window) - col("runs")
            ).alias("shift"),
            lead("starts").over(slice_window).alias("next_slice_starts"),
        )
    )
    return (
        runs.join(prepare_lookup(slice_offsets), [key, "slice"])
        .groupBy(key, (col("run_no") + col("shift")).alias("run_no"), value_col)
        .agg(
            F.min("starts").alias("starts"),
            max_by(coalesce("ends", "next_slice_starts"), "slice").alias("ends"),
            F.sum("events").alias("events"),
        )
    )
