"""Read Parquet files with a declared schema, and create empty or single-row DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from waystone.sources import schemas, storage

# Maximum task count and minimum input bytes per task when repartitioning a small table.
MAX_SPREAD_TASKS = 32
MIN_TASK_BYTES = 128 * 1024


def validate_parquet_columns(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    """Check a Parquet footer and raise on missing columns, which Spark would otherwise fill with nulls.

    Type mismatches need no explicit check because Spark rejects them on read.
    """
    if not set(schema.names) <= storage.column_names(spark, path):
        schemas.validate_schema(spark.read.parquet(path).schema, schema, path)


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet files with a declared schema after checking them with `validate_parquet_columns`."""
    validate_parquet_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition the DataFrame read from `path` by its first column if the scan would leave most cores idle.

    A Parquet row group is always read by one task. Large tables have enough row groups and are not shuffled.
    """
    spark = df.sparkSession
    num_partitions = min(spark.sparkContext.defaultParallelism, MAX_SPREAD_TASKS)
    if storage.has_row_groups(spark, path, num_partitions // 2):
        return df
    num_partitions = min(
        num_partitions, storage.get_total_bytes(spark, path) // MIN_TASK_BYTES
    )
    return df.repartition(num_partitions, df.columns[0]) if num_partitions > 1 else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that reads it."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a single-row DataFrame from literals, such as a log entry."""
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in values.items())
    )
