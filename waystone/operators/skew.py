"""Joins that keep partitions balanced when the join keys are skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which rules
out joins with an aggregate, and it measures skew in bytes rather than compute cost. These operators count
rows per key first and salt only the hot keys. Without hot keys they fall back to regular joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)

from waystone.operators.columns import alias_columns, union_all
from waystone.settings import ROWS_PER_BLOCK, ROWS_PER_KEY, Limit
from waystone.sources.scratch import stage_with_count

# The hot key table is broadcast if its actual row count is within this limit. Otherwise it uses a regular join.
MAX_BROADCAST_KEYS = 500_000
# Enough salt buckets per task to balance the load. More would only increase replication of the other side.
PARTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """A staged `table` of each hot key's hash (`_key`) and its number of salt buckets per counted side (`_parts`)."""

    table: DataFrame | None = None
    count: int = 0

    def __bool__(self) -> bool:
        return self.count > 0

    def tagged(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the `_parts` column, which is null for keys that are not hot."""
        table = (
            broadcast(self.table) if self.count <= MAX_BROADCAST_KEYS else self.table
        )
        return (
            df.withColumn("_key", xxhash64(*keys))
            .join(table, "_key", "left")
            .drop("_key")
        )

    def divide(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with regular keys and rows with hot keys, in that order."""
        tagged = self.tagged(df, keys)
        return tagged.filter("_parts IS NULL").drop("_parts"), tagged.filter(
            "_parts IS NOT NULL"
        ).drop("_parts")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    limit: Limit = ROWS_PER_KEY,
    row_count: int | None = None,
) -> HotKeys:
    """Find all keys with more than `limit` rows.

    Pass a known upper bound as `row_count` to skip the scan when no key can exceed the limit.
    """
    if row_count is not None and row_count <= limit.of(df.sparkSession):
        return HotKeys()
    return _count_hot_keys([df], keys, limit)


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run `skewed.join(other, keys, how)` with the hot keys of `skewed` salted. Supports inner and all left joins.

    A hot key's rows are spread across salt buckets, and the matching rows of `other` are replicated to each bucket.
    Pass `hot` to reuse an existing result of `find_hot_keys`.
    """
    if hot is None:
        hot = find_hot_keys(skewed, keys)
    if not hot:
        return skewed.join(other, list(keys), how)
    salted = _assign_salts(hot.tagged(skewed, keys), keys, 0).drop("_parts")
    replicated = _replicate_per_salt(hot.tagged(other, keys), 0).drop("_parts")
    return _restore_duplicates(salted.join(replicated, [*keys, "_salt0"], how), 0)


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on keys that may be skewed on either or both sides.

    In a many-to-many join, a few kilobytes of input can take hours. The hot key threshold is therefore much lower,
    both sides are salted, and every left bucket is joined to every right bucket. The partition count is fixed so
    that neither a broadcast nor AQE coalescing can collapse the work back into one task.
    """
    hot = _count_hot_keys([left, right], keys, ROWS_PER_BLOCK)
    if not hot:
        return left.join(right, list(keys))
    salted_keys = [*keys, "_salt0", "_salt1"]

    def salt_and_repartition(df: DataFrame, side: int) -> DataFrame:
        salted = _replicate_per_salt(
            _assign_salts(hot.tagged(df, keys), keys, side), 1 - side
        ).drop("_parts")
        return salted.repartition(get_shuffle_partitions(df), *salted_keys)

    return _restore_duplicates(
        _restore_duplicates(
            salt_and_repartition(left, 0)
            .hint("merge")
            .join(salt_and_repartition(right, 1), salted_keys),
            0,
        ),
        1,
    )


def column_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Run `df.join(lookup, keys, how)` with every key salted by `salt_column`. Supports inner and all left joins.

    `lookup` rows are replicated only to a key's non-empty salt buckets, so no counting pass is needed
    and rare keys are not replicated unnecessarily. The keys of `df` are scanned twice.
    """
    salted = df.withColumn(
        "_part", pmod(xxhash64(salt_column), get_shuffle_partitions(df))
    )
    replicated = salted.select(*keys, "_part").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "_part"], how).drop("_part")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row without moving a whole group into one partition, as a window would.

    The input is staged because it is read twice. Keys must not be null.
    """
    df, row_count = stage_with_count(df)
    hot = find_hot_keys(df, keys, row_count=row_count)
    return salted_join(
        df, df.groupBy(*keys).agg(*alias_columns(**aggregates)), keys, hot=hot
    )


def _count_hot_keys(
    sides: Sequence[DataFrame], keys: Sequence[str], limit: Limit
) -> HotKeys:
    """Find the keys that are present on every side and have more than `limit` rows on at least one."""
    max_rows = limit.of(sides[0].sparkSession)
    max_buckets = PARTS_PER_TASK * get_shuffle_partitions(sides[0])
    key_occurrences = union_all(
        df.select(*alias_columns(_key=xxhash64(*keys), side=lit(side)))
        for side, df in enumerate(sides)
    )
    counts_per_side = array(
        *(count_if(col("side") == side) for side in range(len(sides)))
    )
    key_counts = key_occurrences.groupBy("_key").agg(counts_per_side.alias("sizes"))
    split_factor = PARTS_PER_TASK ** (1 / len(sides))
    bucket_counts = f"transform(sizes, size -> least(ceil({split_factor}D * size / {max_rows}), {max_buckets})) AS _parts"
    hot = key_counts.filter(
        f"array_min(sizes) > 0 AND array_max(sizes) > {max_rows}"
    ).selectExpr("_key", bucket_counts)
    return HotKeys(*stage_with_count(hot))


def _assign_salts(tagged: DataFrame, keys: Sequence[str], side: int) -> DataFrame:
    """Salt the rows of one join side by their content, so that task retries are deterministic.

    Hashing cannot separate exact duplicates, so they are collapsed to a count that is split across the buckets.
    """
    columns = tagged.columns
    bucket_count = f"_parts[{side}]"
    hot_rows = (
        tagged.filter("_parts IS NOT NULL")
        .groupBy(*columns)
        .agg(expr("count(*) AS _repeats"))
        .withColumn("_shares", expr(f"least(_repeats, {bucket_count})"))
        .withColumn("_share", expr("explode(sequence(0, _shares - 1))"))
        .select(
            *columns,
            pmod(F.hash(*columns) + col("_share"), expr(bucket_count)).alias(
                f"_salt{side}"
            ),
            expr(f"(_repeats + _share) DIV _shares AS _copies{side}"),
        )
        .repartition(get_shuffle_partitions(tagged), *keys, f"_salt{side}")
    )
    return (
        tagged.filter("_parts IS NULL")
        .selectExpr("*", f"0L AS _salt{side}", f"1L AS _copies{side}")
        .unionByName(hot_rows)
    )


def _replicate_per_salt(tagged: DataFrame, salted_side: int) -> DataFrame:
    """Replicate each row once per salt value of its key on the opposite join side, `salted_side`."""
    return tagged.withColumn(
        f"_salt{salted_side}",
        expr(f"explode(sequence(0L, coalesce(_parts[{salted_side}], 1) - 1))"),
    )


def _restore_duplicates(joined: DataFrame, side: int) -> DataFrame:
    """Restore the duplicate rows that `_assign_salts` collapsed."""
    exploded = joined.withColumn("_copy", expr(f"explode(sequence(1, _copies{side}))"))
    return exploded.drop("_copy", f"_copies{side}", f"_salt{side}")
