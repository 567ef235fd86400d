"""Shared streaming utilities: deduplication and exactly-once sinks."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, spark_partition_id, unhex
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.packed import PACKED, pack, unpack
from blotter.session import get_shuffle_partitions, temporary_settings
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.writers import read_back

# Keep unbounded state in RocksDB instead of on the heap. Each micro-batch uploads only its changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing suits a long-running query's many small batches, but each restart replays the log row by row.
# An availableNow query uploads RocksDB's new files instead, which the next run can open without a replay.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Retention period for the files of a superseded load, so that active readers can finish.
_READER_GRACE_SECONDS = 3_600


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a stream without a watermark, so duplicates are dropped however late they arrive.

    Rows are identified by `key`, or by a hash of all columns if no key is given; no other row data is kept in state.
    Spark's streaming deduplication has no map-side step, so a heavily duplicated row would skew a single task. Rows
    are therefore first deduplicated with a salt derived from their input partition, so that at most one copy per
    salt bucket reaches the final deduplication.
    """
    if key:
        return _deduplicate_with_salt(stream_df, key).dropDuplicates(list(key))
    digest = unhex(sha2(PACKED, 256))
    pre_deduped_df = _deduplicate_with_salt(
        pack(stream_df).withColumn("_digest", digest), ["_digest"]
    )
    # Digests don't compress, so recompute the column after the second shuffle instead of shuffling it.
    repartitioned_df = (
        pre_deduped_df.drop("_digest").repartition(digest).withColumn("_digest", digest)
    )
    return unpack(repartitioned_df.dropDuplicates(["_digest"]), stream_df.dtypes)


def append_to_table(
    df: DataFrame, folder: str, interval: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to the Parquet table `<folder>/table`, whose commit log hides uncommitted batches.

    Rows are written by the task that holds their state, without another shuffle. Each micro-batch therefore adds up
    to one file per shuffle partition to every output directory it writes to.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", f"{folder}/table")
        .partitionBy(*partition_by)
    )
    _run_query(df.sparkSession, writer, folder, interval)
    return read_back(df, f"{folder}/table")


def upsert_into_table(
    agg_df: DataFrame, key: Sequence[str], folder: str, interval: str | None
) -> DataFrame:
    """Upsert an aggregation's changed rows into the keyed table `<folder>/table` after each micro-batch.

    The rows are totals, not increments, so replaying a batch after a crash is idempotent.
    """
    table = stream_sink_table(agg_df.sparkSession, folder, agg_df.schema.toDDL(), key)
    run_foreach_batch(agg_df, "update", table.upsert, folder, interval)
    return table.read()


def publish_table(
    agg_df: DataFrame,
    folder: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply `transform` to a small aggregation and atomically overwrite `<folder>/table` after each micro-batch."""
    table = stream_sink_table(
        agg_df.sparkSession, folder, transform(agg_df).schema.toDDL(), key=()
    )
    run_foreach_batch(
        agg_df,
        "complete",
        lambda df, name: table.replace(transform(df), name),
        folder,
        interval,
    )
    return table.read()


def stream_sink_table(
    spark: SparkSession, folder: str, schema: str, key: Sequence[str]
) -> KeyedTable:
    """Return the keyed sink table `<folder>/table`, which expires superseded loads while the stream runs."""
    return KeyedTable(
        spark, f"{folder}/table", schema, key, expire_after_s=_READER_GRACE_SECONDS
    )


def run_foreach_batch(
    agg_df: DataFrame,
    mode: str,
    write: Callable[[DataFrame, str], None],
    folder: str,
    interval: str | None,
) -> None:
    """Run a streaming aggregation in the given output mode, calling `write` with each micro-batch and a load name."""
    writer = agg_df.writeStream.outputMode(mode).foreachBatch(
        lambda df, batch_id: write(df, f"batch-{batch_id}")
    )
    _run_query(agg_df.sparkSession, writer, folder, interval)


def _deduplicate_with_salt(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    salted_df = stream_df.withColumn(
        "_lane", spark_partition_id() % _num_salt_buckets(stream_df.sparkSession)
    )
    return salted_df.dropDuplicates([*key, "_lane"]).drop("_lane")


def _num_salt_buckets(spark: SparkSession) -> int:
    return max(2, math.isqrt(get_shuffle_partitions(spark)))


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> None:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    settings = {
        **_ROCKSDB_STATE_SETTINGS,
        _CHANGELOG_CHECKPOINTING_KEY: "true" if interval else "false",
    }
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    with temporary_settings(spark, missing_settings):
        query = writer.option("checkpointLocation", f"{folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
