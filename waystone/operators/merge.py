"""Upserts of a batch into a target table, implemented as joins because Parquet has no `MERGE`.

Merges never delete, and null keys never match: such rows are retained from the target or inserted from the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, max_by, struct


class DuplicateKeyError(ValueError):
    """Raised when a batch has multiple rows for the same key, which makes a merge ambiguous."""


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` value per key. Nulls sort lowest, and null keys are grouped together.

    Partial aggregation reduces the rows before the shuffle, so hot keys do not cause skew.
    """
    values = expr(
        f"struct({', '.join(name for name in df.columns if name not in keys)})"
    )
    deduplicated = df.groupBy(*keys).agg(
        max_by(values, struct(*order_by)).alias("_winner")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def require_unique_keys(batch: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` if the batch contains duplicate non-null keys."""
    duplicate = (
        batch.filter(isnotnull(key)).groupBy(key).count().filter("count > 1").first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"The batch has {duplicate['count']} rows with {key} = {duplicate[key]!r}"
        )


def upsert_changed(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    version: str,
    preserve: Sequence[str] = (),
    *,
    known_unique: bool = False,
    may_match: Column | None = None,
) -> DataFrame:
    """Insert new keys and update the rows whose `version` differs. `target` must have one row per key.

    Adds a `merge_action` column with the outcome for each row:

    * `inserted`: the key was not in the target.
    * `updated`: both versions are non-null and differ, even if the batch's is older. Columns in
      `preserve` keep their target values, and all others come from the batch, including nulls.
    * `unchanged`: the versions are equal, or either is null.
    * `untouched`: the key is not in the batch.

    Duplicate batch keys raise `DuplicateKeyError`; `known_unique` skips that check. Each side is joined to
    just the key and version of the other, so the wide target is not shuffled as long as the batch's keys
    are small enough for Spark to broadcast. For larger batches, target rows where `may_match` is false
    bypass the joins. That predicate must be true for every key in the batch, and never null.
    """
    if not known_unique:
        require_unique_keys(batch, key)
    batch_versions = batch.selectExpr(
        key, f"{version} AS _offered_version", "true AS _offered"
    )
    candidates = target if may_match is None else target.filter(may_match)
    retained = (
        candidates.join(batch_versions, key, "left")
        .filter(f"({version} != _offered_version) IS NOT TRUE")
        .selectExpr(
            *target.columns, "IF(_offered, 'unchanged', 'untouched') AS merge_action"
        )
    )
    if may_match is not None:
        retained = (
            target.filter(~may_match)
            .withColumn("merge_action", lit("untouched"))
            .unionByName(retained)
        )
    existing = candidates.selectExpr(
        key,
        *(f"{name} AS _stored_{name}" for name in (version, *preserve)),
        "true AS _stored",
    )
    upserts = (
        batch.join(existing, key, "left")
        .filter(f"_stored IS NULL OR {version} != _stored_{version}")
        .selectExpr(
            *(
                (
                    f"IF(_stored, _stored_{name}, {name}) AS {name}"
                    if name in preserve
                    else name
                )
                for name in target.columns
            ),
            "IF(_stored, 'updated', 'inserted') AS merge_action",
        )
    )
    return retained.unionByName(upserts)


def upsert_always(
    target: DataFrame, batch: DataFrame, key: str, *, known_unique: bool = False
) -> DataFrame:
    """Overwrite every matching target row with the batch's values, including nulls, and insert unmatched batch rows.

    Duplicate keys in the target are preserved. Duplicate batch keys raise `DuplicateKeyError`;
    `known_unique` skips that check.
    """
    if not known_unique:
        require_unique_keys(batch, key)
    columns = target.columns
    updates = batch.select(key, struct(*columns).alias("_offered"))
    updated_target = target.join(updates, key, "left").selectExpr(
        *(
            f"IF(_offered IS NULL, {name}, _offered.{name}) AS {name}"
            for name in columns
        )
    )
    matched_keys = (
        target.select(key).join(batch.select(key), key, "left_semi").distinct()
    )
    return updated_target.unionByName(
        batch.select(*columns).join(matched_keys, key, "left_anti")
    )
