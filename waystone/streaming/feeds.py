"""Read feeds as file streams and run streaming queries until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waystone.sources import storage
from waystone.sources.scratch import new_scratch_path
from waystone.sources.tables import find_table, read_table

MIN_FILE_BYTES = 1024 * 1024
MAX_FILE_BYTES = 128 * 1024 * 1024


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_feed(
    spark: SparkSession, data_dir: str, feed: str, num_batches: int = 3
) -> DataFrame:
    """Replay an archived feed table as a stream of micro-batches, for backfilling a streaming job.

    All rows are repartitioned into files unchanged and in no particular order.
    """
    df = read_table(spark, data_dir, feed)
    batch_bytes = (
        storage.get_total_bytes(spark, find_table(spark, data_dir, feed)) // num_batches
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, batch_bytes // MIN_FILE_BYTES
    )
    files_per_batch = max(1, parallelism, batch_bytes // MAX_FILE_BYTES)
    replay_dir = new_scratch_path(spark, feed)
    df.repartition(num_batches * files_per_batch).write.parquet(replay_dir)
    return read_file_stream(spark, replay_dir, df.schema, files_per_batch)


def for_each_batch(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Process all files not yet recorded in the checkpoint under `location`, then stop.

    `process_batch` is called with each micro-batch and a label that is stable across retries. A stateful query
    keeps the number of shuffle partitions that was configured when it first started.
    """
    spark = stream.sparkSession
    checkpoint = f"{location}/checkpoint"
    if not storage.exists(spark, checkpoint) and storage.glob_paths(
        spark, f"{location}/*/*_batch-*"
    ):
        # Batch IDs would restart at 0, so new batches would be mistaken for ones already committed.
        raise FileNotFoundError(
            f"{location} has tables but no checkpoint; start over in a new location"
        )
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    )
    query = (
        writer.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
