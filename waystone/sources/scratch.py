"""Materialize intermediate DataFrames on shared storage.

Reused results and the output of each loop iteration are written under the cluster's
`spark.checkpoint.dir`. Unlike cached blocks, these files survive executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from waystone.sources import storage

_application_folders: dict[str, str] = {}
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()


def resolve_scratch_root(checkpoint_dir: str | None, master: str) -> str:
    """Return the configured checkpoint directory. Falls back to the system temp directory in local mode only."""
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    sc = spark.sparkContext
    with _lock:
        app_id = sc.applicationId
        if app_id not in _application_folders:
            checkpoint_dir = (
                spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
            )
            app_dir = f"{resolve_scratch_root(checkpoint_dir, sc.master)}/waystone-{uuid.uuid4().hex}"
            storage.create_temp_folder(spark, app_dir)
            _application_folders[app_id] = app_dir
        return f"{_application_folders[app_id]}/{prefix}-{uuid.uuid4().hex}"


def staged(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `df` in scratch space and read it back, so that it is computed only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    staged_df = spark.read.schema(df.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def stage_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Stage `df` bucketed by `key`, so grouping by it needs no shuffle. Each task writes one file per bucket."""
    spark = df.sparkSession
    table_name = f"waystone_{uuid.uuid4().hex}"
    path = storage.qualify_path(spark, new_scratch_path(spark, "staged"))
    try:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=path
        )
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it does not delete the files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def release_staged(df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by `staged`, which must not be read again. No-op for other DataFrames."""
    if path := _staged_paths.pop(df, None):
        storage.remove_write(df.sparkSession, path)


def stage_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `df` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    staged_df = staged(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage `df` and return it with its row count."""
    staged_df, metrics = stage_with_metrics(df, row_count=count(lit(1)))
    return staged_df, metrics["row_count"]
