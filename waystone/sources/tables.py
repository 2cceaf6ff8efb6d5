"""Read tables from a data directory using their declared schemas.

A table is either a Parquet file or directory named `<name>.parquet`, or a published table in `<name>/`. A
warehouse's `raw` directory is therefore also a valid data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waystone.sources import schemas, storage
from waystone.sources.parquet import read_validated_parquet, repartition_for_parallelism
from waystone.sources.published import VersionedTable, open_published_table
from waystone.sources.scratch import new_scratch_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return a path containing the full table as plain Parquet, or None if the table is not in `data_dir`.

    Append logs and patched tables have no such path, so they are materialized in scratch space.
    """
    path = table_path(data_dir, name)
    if storage.exists(spark, path):
        return path
    table = open_published_table(spark, f"{data_dir}/{name}")
    if not table.exists():
        return None
    if isinstance(table, VersionedTable):
        return table.parts()[-1].path
    path = new_scratch_path(spark, name)
    table.read().write.parquet(path)
    return path


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a full table with its declared schema. Raises if the table or a column is missing.

    Set `spread` for jobs with expensive per-row work, such as JSON parsing; see `repartition_for_parallelism`.
    """
    path = find_table(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(table_path(data_dir, name))
    df = read_validated_parquet(spark, path, schemas.SCHEMA_BY_TABLE[name])
    return repartition_for_parallelism(df, path) if spread else df
