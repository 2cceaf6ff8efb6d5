"""Helpers for inspecting physical plans and collecting execution metrics."""

import io
from collections.abc import Callable
from contextlib import redirect_stdout, suppress
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of `explain` in formatted mode."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def capture_write_plans(job: Callable[[], object]) -> str:
    """Run a job and return the formatted plans of all its Parquet writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **options) -> None:
        df = writer._df
        # Get the plan from the JVM, because capturing stdout would mix up the plans of concurrent steps.
        plans.append(
            df.sparkSession._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        job()
    return "\n".join(plans)


def measure_task_skew(df: DataFrame) -> tuple[int, float]:
    """Return the total row count and the fraction of rows in the largest partition."""
    total_rows, max_partition_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    return total_rows, max_partition_rows / total_rows


def get_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes a local session has read from files."""
    fs_statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(statistics.getBytesRead() for statistics in fs_statistics)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Return the total size of a job's shuffle files in a local session, recorded after each write before cleanup."""
    block_manager = (
        getattr(spark._jvm, "org.apache.spark.SparkEnv")
        .get()
        .blockManager()
        .diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]
    sizes = {}
    original_write = DataFrameWriter.parquet

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def record_sizes() -> None:
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size

    existing_files = list_shuffle_files()
    with patch.object(
        DataFrameWriter,
        "parquet",
        lambda *args, **options: original_write(*args, **options) or record_sizes(),
    ):
        job().write.format("noop").mode("append").save()
    record_sizes()
    return sum(sizes.values())
