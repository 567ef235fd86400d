"""A merge-on-read Parquet table with one current row per key, supporting upserts without a full rewrite.

Each load writes to a new numbered directory and then creates an empty commit marker of the same name in `_finished`.
Readers only see committed directories, so an interrupted load leaves the table unchanged. Write cost scales with the
size of the change, not the size of the table. Only one writer at a time is supported.
"""

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from blotter.operators.ranking import first_per_key
from blotter.sources import files
from blotter.sources.writers import write_parquet

# A snapshot supersedes all earlier loads, a delta none, and `since-<number>` those it compacts, from that number on.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_SINCE = "since-"


class _Load(NamedTuple):
    number: str
    kind: str
    name: str

    @property
    def folder(self) -> str:
        return ".".join(self)

    @property
    def replaces_from(self) -> str:
        return {_SNAPSHOT: "", _CHANGES: self.number}.get(
            self.kind, self.kind.removeprefix(_SINCE)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at `path`. Upserted keys must be non-null and unique within a load.

    Once `compact_after` deltas have accumulated, the newest are compacted into one. An older load is included only
    when their combined size reaches its own, so each row is rewritten a logarithmic number of times. The snapshot of a
    partitioned table is never compacted, so unchanged partitions are not rewritten.

    If `expire_after_s` is set, loads written by this instance are deleted, with their commit markers, that many seconds
    after being superseded. Loads from earlier runs are never deleted; see `superseded_folders`.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    compact_after: int = 24
    expire_after_s: float | None = None
    _own_loads: dict[_Load, float | None] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def load_names(self) -> list[str]:
        """Return the names of all committed loads, oldest first. A load that triggered a compaction appears twice."""
        return [load.name for load in self._loads()]

    def read(self) -> DataFrame:
        """Return the current rows. Later loads don't affect the returned DataFrame.

        Deltas are merged onto the latest snapshot. While they are small, Spark doesn't need to shuffle the snapshot.
        """
        if not (live_loads := self._live_loads()):
            return self.spark.createDataFrame([], self.schema)
        return self._overlaid(live_loads)

    def replace(self, df: DataFrame, load_name: str) -> None:
        """Replace the entire contents of the table with `df`."""
        self._commit(df, _SNAPSHOT, load_name)

    def upsert(self, df: DataFrame, load_name: str) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key."""
        live_loads = self._live_loads()
        self._commit(df, _CHANGES if live_loads else _SNAPSHOT, load_name)
        if len(live_loads) >= self.compact_after:
            self._compact(load_name)

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer use. A retention job may delete them once old readers finish."""
        live_loads = self._live_loads()
        return [
            f"{self.path}/{load.folder}"
            for load in self._loads()
            if load not in live_loads
        ]

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _loads(self) -> list[_Load]:
        return [
            _Load(*name.split(".", 2))
            for name in files.list_markers(self.spark, f"{self.path}/_finished")
        ]

    def _live_loads(self) -> list[_Load]:
        live_loads = []
        for load in self._loads():
            live_loads = [
                *(
                    previous
                    for previous in live_loads
                    if previous.number < load.replaces_from
                ),
                load,
            ]
        return live_loads

    def _overlaid(self, loads: list[_Load]) -> DataFrame:
        base_df, *delta_dfs = map(self._rows_of, loads)
        if not delta_dfs:
            return base_df
        updates_df = reduce(
            DataFrame.union,
            [df.withColumn("_load", lit(i)) for i, df in enumerate(delta_dfs)],
        )
        latest_df = (
            first_per_key(updates_df, self.key, [desc("_load")])
            if len(delta_dfs) > 1
            else updates_df
        )
        return latest_df.drop("_load").unionByName(
            base_df.join(updates_df, list(self.key), "left_anti")
        )

    def _compact(self, name: str) -> None:
        live_loads = self._live_loads()
        sizes = [
            files.total_bytes(self.spark, f"{self.path}/{load.folder}")
            for load in live_loads
        ]
        min_index = 1 if self.partition_by else 0
        start_index = max(len(live_loads) - 2, min_index)
        while start_index > min_index and sizes[start_index - 1] <= sum(
            sizes[start_index:]
        ):
            start_index -= 1
        kind = (
            _SINCE + live_loads[start_index].replaces_from if start_index else _SNAPSHOT
        )
        self._commit(self._overlaid(live_loads[start_index:]), kind, name)

    def _expire_own_loads(self) -> None:
        now = time.monotonic()
        for load in self._own_loads.keys() - set(self._live_loads()):
            superseded_at = self._own_loads[load] = self._own_loads[load] or now
            if now - superseded_at >= self.expire_after_s:
                files.remove(self.spark, f"{self.path}/{load.folder}")
                files.remove(self.spark, f"{self.path}/_finished/{load.folder}")
                del self._own_loads[load]

    def _rows_of(self, load: _Load) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/{load.folder}")
            .select(self._columns)
        )

    def _commit(self, df: DataFrame, kind: str, name: str) -> None:
        if not re.fullmatch(files.MARKER_NAME_PATTERN, name):
            raise ValueError(
                f"A load's name may hold only letters, digits, dots, dashes and underscores: {name!r}"
            )
        version = max((int(load.number) for load in self._loads()), default=0) + 1
        load = _Load(f"{version:010d}", kind, name)
        write_parquet(
            df.select(self._columns), f"{self.path}/{load.folder}", self.partition_by
        )
        files.create_marker(self.spark, f"{self.path}/_finished/{load.folder}")
        if self.expire_after_s is not None:
            self._own_loads[load] = None
            self._expire_own_loads()
