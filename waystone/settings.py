"""Tuning parameters read from the session configuration. They affect query plans, never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A configurable size threshold above which an operator splits its work further."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is split across multiple tasks.
ROWS_PER_KEY = Limit("spark.waystone.rowsPerKey", 200_000)
# The equivalent threshold for pairwise comparisons within a key, such as between points in a grid cell.
ROWS_PER_BLOCK = Limit("spark.waystone.rowsPerBlock", 500)
# Target bucket size. A raw registry table is bucketed once it reaches several times this size.
BYTES_PER_BUCKET = Limit("spark.waystone.bytesPerBucket", 1024**3)
# A raw table with more rows than this is pre-filtered with a Bloom filter of the batch's keys before the join.
BLOOM_FILTER_MIN_ROWS = Limit("spark.waystone.rowsToSift", 100_000)
