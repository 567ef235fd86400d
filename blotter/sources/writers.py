"""Write results as Parquet, CSV, text and log lines."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import struct, to_json

from blotter.functions import ColumnOrName
from blotter.operators.joins import prepare_lookup
from blotter.session import temporary_settings
from blotter.sources import files
from blotter.sources.catalog import Table
from blotter.sources.readers import column_titled
from blotter.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Use RFC 4180 quoting and keep whitespace; by default Spark escapes with a backslash and trims values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Overrides session-level dynamic partition overwrite. The uppercase value works in every JVM locale.
_STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "STATIC"}

# A task writes to this many partitions concurrently before falling back to sorting its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def with_raw_headers(rows: DataFrame, table: Table) -> DataFrame:
    """Rename the table's columns to their raw file headers."""
    return rows.toDF(*[table.headers.get(column, column) for column in rows.columns])


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire dataset at `path` and return the stored rows."""
    _rebalanced_writer(rows, partition_by).parquet(path, "overwrite")
    return read_back(rows, path)


def copy_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the dataset at `path` with rows read from an identically partitioned dataset.

    The rows are already grouped by partition, so the tasks that read them can write them without a shuffle.
    """
    with temporary_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        rows.write.options(**_STATIC_OVERWRITE_OPTIONS).partitionBy(
            *partition_by
        ).parquet(path, "overwrite")


def append_new(
    rows: DataFrame, path: str, key: Sequence[str], within: DataFrame | None = None
) -> DataFrame:
    """Append rows whose non-null key isn't already in the Parquet dataset, and return all stored rows.

    `within` optionally lists the incoming values of some key columns. Only existing rows with those values enter the
    anti-join, so a small load doesn't shuffle the keys of a large dataset.

    Each call writes its own `load_id` partition. In a shared directory, its commit would also publish any
    uncommitted files left by an earlier call that was killed.
    """
    if files.exists(rows.sparkSession, path):
        existing_df = read_back(rows, path)
        if within is not None:
            existing_df = existing_df.join(
                prepare_lookup(within.distinct()), within.columns, "left_semi"
            )
        rows = rows.join(existing_df, list(key), "left_anti").select(rows.columns)
    rows.write.parquet(f"{path}/load_id={uuid.uuid4()}")
    return read_back(rows, path)


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet dataset at `path` with the schema and column order of `rows`. The dataset may be empty."""
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(column_titled, rows.columns))
    )


def write_csv(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write UTF-8 CSV with a header in every file. `mode` is `overwrite`, `append` or `error`."""
    _rebalanced_writer(rows, partition_by).csv(path, mode, **_CSV_OPTIONS)


def write_lines(
    df: DataFrame,
    line: Column,
    order: Sequence[ColumnOrName],
    path: str,
    mode: str = "error",
) -> None:
    """Write a small result, such as a top ten, as a single sorted text file. By default `path` must not exist."""
    df.coalesce(1).sortWithinPartitions(*order).select(line).write.mode(mode).text(path)


def log_lines(df: DataFrame, line: Column) -> DataFrame:
    """Log each row of a small DataFrame in order and return it. Checkpoints when logging to avoid recomputation."""
    if log.isEnabledFor(logging.INFO):
        df = checkpoint(df)
        for (text,) in df.select(line).toLocalIterator():
            log.info("%s", text)
    return df


def write_metrics(metrics_df: DataFrame, path: str) -> None:
    """Log a small DataFrame of run metrics and write it as JSON."""
    log_lines(metrics_df, to_json(struct("*"))).write.json(
        path, "overwrite", ignoreNullFields=False
    )


def _rebalanced_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that rebalances partitioned output, so file counts follow partition size, not task count."""
    rebalanced_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    return rebalanced_df.write.options(**_STATIC_OVERWRITE_OPTIONS).partitionBy(
        *partition_by
    )
