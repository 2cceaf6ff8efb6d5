"""Rebuild the version history of registry records, which the merge discards.

Versions can be heavily skewed towards one record, so they are ordered by `with_sequence_numbers`,
which splits hot keys across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import StringType

from waystone.imports.registry import KEY_COLUMN, UPDATED_AT_COLUMN, normalize_registry
from waystone.operators.merge import deduplicate_by_key
from waystone.operators.ordering import with_sequence_numbers
from waystone.operators.skew import find_hot_keys


def _get_changed_record_versions(
    stored: DataFrame, changes: DataFrame, lead_columns: Sequence[str]
) -> DataFrame:
    """Return one sequenced row per changed record and timestamp. Ties prefer the stored row, then the last delivered.

    Most records are unchanged and have a single version. Excluding them avoids sorting their wide rows.
    """
    changed_records = stored.join(
        changes.select(KEY_COLUMN).distinct(), KEY_COLUMN, "left_semi"
    )
    normalized_changes = normalize_registry(changes, stored.schema).drop("run_date")
    timestamped = changed_records.unionByName(
        normalized_changes, allowMissingColumns=True
    ).filter(isnotnull(UPDATED_AT_COLUMN))
    versions = deduplicate_by_key(
        timestamped, [KEY_COLUMN, UPDATED_AT_COLUMN], [isnull("change_id"), "change_id"]
    )
    # The stored table adds only one version per record, so the change feed alone identifies the hot keys.
    return with_sequence_numbers(
        versions,
        [KEY_COLUMN],
        [UPDATED_AT_COLUMN],
        lead_columns,
        hot=find_hot_keys(changes, [KEY_COLUMN]),
    )


def version_history(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of all timestamped versions, including late ones, each valid until `valid_to`."""
    unchanged_records = stored.filter(isnotnull(UPDATED_AT_COLUMN)).join(
        changes.select(KEY_COLUMN).distinct(), KEY_COLUMN, "left_anti"
    )
    versions = _get_changed_record_versions(
        stored, changes, [UPDATED_AT_COLUMN]
    ).unionByName(unchanged_records, allowMissingColumns=True)
    return versions.selectExpr(
        *stored.columns,
        "change_id",
        "coalesce(sequence_no, 1) AS version_no",
        f"next_{UPDATED_AT_COLUMN} AS valid_to",
        f"next_{UPDATED_AT_COLUMN} IS NULL AS is_current",
    )


def field_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per version and string column that differs from the previous version, with old and new values."""
    string_columns = [
        field.name
        for field in stored.schema
        if isinstance(field.dataType, StringType) and field.name != KEY_COLUMN
    ]
    stack_args = ", ".join(f"'{name}', {name}, next_{name}" for name in string_columns)
    return (
        _get_changed_record_versions(
            stored, changes, [UPDATED_AT_COLUMN, *string_columns]
        )
        .filter(f"next_{UPDATED_AT_COLUMN} IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(string_columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            f"{KEY_COLUMN} AS record_uid",
            "sequence_no + 1 AS version_no",
            "column_name",
            f"next_{UPDATED_AT_COLUMN} AS updated_at",
            "old_value",
            "new_value",
            "CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared'"
            " ELSE 'edited' END AS change_kind",
        )
    )
