"""Spark session setup for the command-line interface."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only improve performance and reliability; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy INT96 encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams retain state indefinitely to handle late data, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`.

    If `master` is omitted, the one passed to `spark-submit` is used.
    """
    builder = SparkSession.builder.appName("waystone").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
