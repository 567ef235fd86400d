"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from blotter.session import build_session, temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.support import make_data_dir, write_raw_files

# On a local filesystem, the default streaming checkpoint file manager spawns a process for every file.
LOCAL_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.streaming.checkpointFileManagerClass": LOCAL_CHECKPOINT_FILE_MANAGER,
        "spark.log.level": "ERROR",
        "spark.driver.memory": "3g",
        # The suite runs many short queries, which don't benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return build_session("blotter tests", "local[4]", settings)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def raw_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the edge-case tables as raw CSV and text files."""
    return write_raw_files(
        tmp_path_factory.mktemp("raw"), generate_edge_case_tables(seed=1)
    )
