"""A versioned table that is bucketed by its join key once it is large, to avoid shuffling it during merges."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waystone.functions.text import sql_literal
from waystone.settings import BYTES_PER_BUCKET
from waystone.sources import storage
from waystone.sources.published import SUCCESS_MARKER_OPTIONS, Commit, VersionedTable

# A bucketed version has an empty marker file named with this prefix and the bucket count. If the job stops
# before writing the marker, the version is read as plain Parquet.
_BUCKETS_MARKER = "_BUCKETS_"
# Rebucketing shuffles the table, so defer it until the buckets reach this multiple of their target size.
_REBUCKET_GROWTH_FACTOR = 4
# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000


class BucketedTable(VersionedTable):
    """A `VersionedTable` whose new versions are built by joining the previous version on `key`.

    Once the table is bucketed, Spark shuffles only the other side of the join, and rows stay in the same
    buckets from one version to the next. Other readers can treat the files as plain Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: str,
        seed: str | None = None,
    ):
        super().__init__(spark, location, schema, seed)
        self.key = key

    def read_for_merge(self) -> DataFrame:
        """Read the table, partitioned to match the bucketing of the next version."""
        current_buckets, next_buckets = self._bucket_counts()
        df = self.read(spread=not next_buckets)
        return (
            df
            if next_buckets == current_buckets
            else df.repartition(next_buckets, self.key)
        )

    def merges_in_buckets(self) -> bool:
        """Return whether the next version will be bucketed."""
        return self._bucket_counts()[1] > 0

    def _bucket_counts(self) -> tuple[int, int]:
        """Return the bucket counts of the current and next versions; 0 means plain Parquet."""
        parts = self.parts()
        path = parts[-1].path if parts else self.seed
        current_buckets = self._buckets_of(path) if parts else 0
        target_buckets = (
            storage.get_total_bytes(self.spark, path) // BYTES_PER_BUCKET.of(self.spark)
            if path
            else 0
        )
        needs_rebucketing = target_buckets >= _REBUCKET_GROWTH_FACTOR * max(
            current_buckets, 1
        )
        return current_buckets, (
            min(target_buckets, _MAX_BUCKETS) if needs_rebucketing else current_buckets
        )

    def _read(self, commit: Commit) -> DataFrame:
        num_buckets = self._buckets_of(commit.path)
        if not num_buckets:
            return super()._read(commit)
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION {sql_literal(commit.path)}"
            )
            return self.spark.table(table_name)

    def _save(self, df: DataFrame, path: str) -> None:
        _, num_buckets = self._bucket_counts()
        if not num_buckets:
            super()._save(df, path)
            return
        with self._catalog_name() as table_name:
            df.write.bucketBy(num_buckets, self.key).saveAsTable(
                table_name, "parquet", path=path, **SUCCESS_MARKER_OPTIONS
            )
        storage.create_empty_file(self.spark, f"{path}/{_BUCKETS_MARKER}{num_buckets}")

    def _buckets_of(self, path: str) -> int:
        markers = storage.glob_paths(self.spark, f"{path}/{_BUCKETS_MARKER}*")
        return int(markers[0].rpartition(_BUCKETS_MARKER)[2]) if markers else 0

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark keeps bucketing metadata only in its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"waystone_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
