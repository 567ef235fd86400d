"""The shared work folder, named by `spark.checkpoint.dir`.

Intermediate results go there instead of into executor memory or onto executor disks, so a job carries on when an
executor is lost. Jobs that are given no output folder write there too.
"""

import atexit
import logging
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def get_work_dir(spark: SparkSession) -> str:
    """Return the configured work directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    work_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if work_dir is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        work_dir = tempfile.mkdtemp(prefix="blotter-")
        atexit.register(shutil.rmtree, work_dir, ignore_errors=True)
        log.info(
            "spark.checkpoint.dir is not set, so %s serves as the work folder until this process ends",
            work_dir,
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir)
    return work_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the work directory."""
    return f"{get_work_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new path in the work directory if it is None."""
    if output_dir is None:
        output_dir = new_scratch_dir(spark, "output")
        log.info("Writing to %s", output_dir)
    return output_dir.rstrip("/")


def resolve_run_dir(
    spark: SparkSession, output_dir: str | None, job_name: str, run_id: str | None
) -> str:
    """Return `<output_dir>/<job_name>_<run_id>`. `run_id` defaults to the Spark application ID."""
    run_id = run_id or spark.sparkContext.applicationId
    if "/" in run_id:
        raise ValueError(
            f"A run id is part of a folder's name and cannot contain a slash: {run_id!r}"
        )
    return f"{resolve_output_dir(spark, output_dir)}/{job_name}_{run_id}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the work directory, preserving partitioning and row order."""
    get_work_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet in the work directory and read it back.

    Use this instead of `checkpoint` for iterative joins. A checkpoint inherits the size estimate of the plan it
    truncates, and an estimate multiplied on every iteration soon takes longer to compute than the iteration itself.
    """
    path = new_scratch_dir(df.sparkSession, "scratch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_loop_state(df: DataFrame, local_up_to: int = 1_000) -> DataFrame:
    """Materialize loop state as a local relation if it has at most `local_up_to` rows, otherwise as Parquet."""
    first_rows = df.limit(local_up_to + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(first_rows)
        if len(first_rows) <= local_up_to
        else materialize_to_parquet(df)
    )
