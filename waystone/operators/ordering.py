"""Ordered row numbering that avoids moving a whole table or a hot key into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, lit

from waystone.operators.skew import HotKeys, find_hot_keys, salted_join
from waystone.sources.scratch import staged


def with_row_numbers(
    df: DataFrame, order: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add global 1-based row numbers in ascending `order`, and return the result with its row count.

    Rows are range-partitioned and sorted, then each partition is offset by the sizes of the preceding ones.
    Only one summary row per partition is collected to the driver.
    """
    partitioned = staged(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), count("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, first_serial, size in partition_stats:
        offsets[partition_id] = row_count + 1 - first_serial
        row_count += size
    row_number = expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return (
        partitioned.withColumn(output_column, row_number).drop("_range", "_serial"),
        row_count,
    )


def with_sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lead_columns: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Number the rows of each non-null key in ascending `order`.

    Adds `sequence_no` (1-based), `sequence_length` and, for each of `lead_columns`, the next row's value
    as `next_<column>`. Regular keys use a window; hot keys are sorted across partitions.
    Pass `hot` if the result of `find_hot_keys` can be obtained more cheaply.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return _sequence_in_window(df, keys, order, lead_columns)
    regular_rows, hot_rows = hot.divide(df, keys)
    windowed = _sequence_in_window(regular_rows, keys, order, lead_columns)
    return windowed.unionByName(
        _sequence_across_partitions(hot_rows, keys, order, lead_columns, hot)
    )


def _sequence_in_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lead_columns: Sequence[str],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "sequence_no": F.row_number().over(ordered_window).cast("bigint"),
            "sequence_length": count(lit(1)).over(unbounded_window),
            **{
                f"next_{name}": lead(name).over(ordered_window) for name in lead_columns
            },
        }
    )


def _sequence_across_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lead_columns: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    numbered, _ = with_row_numbers(df, [*keys, *order], "_row")
    key_ranges = numbered.groupBy(*keys).agg(
        F.min("_row").alias("_first_row"), count("_row").alias("sequence_length")
    )
    sequenced = salted_join(numbered, key_ranges, keys, hot=hot).withColumn(
        "sequence_no", expr("_row - _first_row + 1")
    )
    if lead_columns:
        next_rows = numbered.selectExpr(
            *keys,
            "_row - 1 AS _row",
            *(f"{name} AS next_{name}" for name in lead_columns),
        )
        sequenced = sequenced.join(next_rows, [*keys, "_row"], "left")
    return sequenced.drop("_row", "_first_row")
