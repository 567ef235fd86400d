"""File and marker utilities for any file system Spark is configured to use: local, HDFS or an object store."""

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

MARKER_NAME_PATTERN = r"\w[\w.-]*"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists. Creation is atomic, so the file can serve as a commit marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted marker names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, `{a,b}`. Thousands of separate Py4J calls would take seconds.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(
        re.findall(
            rf"/{re.escape(hadoop_path.getName())}/({MARKER_NAME_PATTERN})[,}}]",
            listing,
        )
    )


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller wrote during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def change_file_extensions(
    spark: SparkSession, folder: str, old: str, new: str
) -> None:
    """Change the extension of newly written files from `old` to `new` to match their actual format."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    path_class = _java_class(spark, "org.apache.hadoop.fs.Path")

    def rename(name: str) -> None:
        if not fs.rename(
            path_class(hadoop_path, name),
            path_class(hadoop_path, name.removesuffix(old) + new),
        ):
            raise OSError(f"Cannot rename {name} in {folder}")

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                rename,
                [name for name in list_markers(spark, folder) if name.endswith(old)],
            )
        )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
