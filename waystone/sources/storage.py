"""File system helpers built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that all Spark components resolve it the same way."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def write_number(path: str) -> int:
    """Parse the version number from a commit directory name such as `000004_2025-07-03`."""
    return int(path.rpartition("/")[2].partition("_")[0])


def list_committed_writes(spark: SparkSession, location: str) -> list[str]:
    """List the numbered subdirectories of `location` that have a `_SUCCESS` marker, oldest first."""
    markers = glob_paths(spark, f"{location}/[0-9]*/_SUCCESS")
    return sorted(
        (marker.removesuffix("/_SUCCESS") for marker in markers), key=write_number
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _iter_footers(spark: SparkSession, path: str) -> Iterator:
    """Lazily yield the footers of the Parquet files at or under `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    files = file_system.listFiles(hadoop_path, True)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    while files.hasNext():
        file_path = files.next().getPath()
        if not file_path.getName().startswith(("_", ".")):
            yield reader.readFooter(file_system.getConf(), file_path)


def has_row_groups(spark: SparkSession, path: str, min_count: int) -> bool:
    """Return whether the Parquet files at or under `path` have at least `min_count` row groups in total."""
    counts = (footer.getBlocks().size() for footer in _iter_footers(spark, path))
    return any(total >= min_count for total in accumulate(counts, initial=0))


def column_names(spark: SparkSession, path: str) -> set[str]:
    """Return the top-level column names of the first Parquet file at or under `path`.

    Unlike schema inference, this does not trigger a Spark job.
    """
    footer = next(_iter_footers(spark, path), None)
    columns = (
        footer.getFileMetaData().getSchema().getColumns().toString() if footer else ""
    )
    return set(re.findall(r"\[(\w+)[,\]]", columns))


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def remove_write(spark: SparkSession, path: str) -> None:
    """Delete an output directory written by the caller.

    The `_SUCCESS` marker is deleted first, so readers never treat a partially deleted directory as committed.
    """
    for target_path in (f"{path}/_SUCCESS", path):
        file_system, hadoop_path = _get_fs_and_path(spark, target_path)
        file_system.delete(hadoop_path, True)
