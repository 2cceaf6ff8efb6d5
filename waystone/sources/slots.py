"""A Parquet layout that uses data skipping to look up keys without a full scan.

Each row is assigned a slot (a bucket number), usually from a hash of its key, and files are sorted by slot.
Filtering on the slots in a batch then lets Parquet skip all other row groups and pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import array_join, collect_set, expr, pmod

SLOT_COLUMN = "_slot"
# Bounds the number of slots that a lookup collects to the driver.
NUM_SLOTS = 65_536
# Keep row groups and pages small, since they set the granularity of data skipping.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.row.count.limit": 1000,
}


def with_slot(df: DataFrame, slot_by: Column) -> DataFrame:
    """Add the slot column, computed as the integer `slot_by` modulo `NUM_SLOTS`."""
    return df.withColumn(SLOT_COLUMN, pmod(slot_by, NUM_SLOTS).cast("int"))


def create_sorted_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that clusters rows by slot. A skewed slot is still split across tasks."""
    return (
        df.hint("rebalance", SLOT_COLUMN)
        .sortWithinPartitions(SLOT_COLUMN)
        .write.options(**_PARQUET_WRITE_OPTIONS)
    )


def build_slot_filter(df: DataFrame) -> Column:
    """Build a predicate matching the slots present in `df`."""
    (slots,) = df.agg(array_join(collect_set(SLOT_COLUMN), ", ")).first()
    return expr(f"{SLOT_COLUMN} IN ({slots})" if slots else "false")
