"""Row-level data quality checks for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    split,
    when,
)

from waystone.functions.geo import is_valid_point
from waystone.functions.parsing import integer, number
from waystone.functions.text import is_blank
from waystone.operators.columns import computed_once, alias_expressions
from waystone.operators.json_text import with_parsed_json
from waystone.sources.published import publish_table
from waystone.sources.scratch import staged


class CheckedTable(NamedTuple):
    """A DataFrame with a `failed_checks` array column, and the names of all checks applied."""

    rows: DataFrame
    check_names: tuple[str, ...]

    def failing_rows(self) -> DataFrame:
        """Return the rows that failed at least one check and should be quarantined."""
        return self.rows.filter("size(failed_checks) > 0")


def _apply_checks(
    source_df: DataFrame,
    prepared_df: DataFrame,
    failure_conditions: Mapping[str, Column],
) -> CheckedTable:
    failed_names = concat_ws(
        " ", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    checked_df = computed_once(
        prepared_df, failed_checks=array_remove(split(failed_names, " "), "")
    )
    return CheckedTable(
        checked_df.select(*source_df.columns, "failed_checks"),
        tuple(failure_conditions),
    )


def _has_invalid_point() -> Column:
    return ~is_valid_point().eqNullSafe(True)


def _check_collection(
    records: DataFrame, list_column: str, **extra_conditions: Column
) -> CheckedTable:
    parsed_df = with_parsed_json(records, list_column, "_list").withColumns(
        {"lat": number("GeoLat"), "lon": number("GeoLon")}
    )
    failure_conditions = {
        "no_creator": is_blank("CreateUserID"),
        "unstamped": isnull("_updatedAt"),
        "bad_point": _has_invalid_point(),
        "bad_list": expr(f"{list_column} IS NOT NULL AND _list IS NULL"),
    }
    return _apply_checks(records, parsed_df, {**failure_conditions, **extra_conditions})


def check_objects(objects: DataFrame) -> CheckedTable:
    """Validate each document's creator, update timestamp, coordinates, integer type and optional JSON array."""
    return _check_collection(
        objects, "Persons", bad_type=isnull(integer("CustomDocumentTypeID"))
    )


def check_census(census: DataFrame) -> CheckedTable:
    """Validate each census page's creator, update timestamp, coordinates and optional JSON array."""
    return _check_collection(census, "FamilyInfo")


def check_osm_objects(osm_objects: DataFrame) -> CheckedTable:
    """Check that each OSM row has a unique, non-null ID and valid coordinates."""
    duplicate_ids = (
        osm_objects.groupBy("osm_id")
        .count()
        .filter("count > 1")
        .selectExpr("osm_id", "true AS _repeated")
    )
    failure_conditions = {
        "no_id": isnull("osm_id"),
        "repeated_id": col("_repeated"),
        "bad_point": _has_invalid_point(),
    }
    # Staging the IDs gives Spark a plain table of known size, so it can broadcast it if small or otherwise split
    # a hot key's skewed partition. Salting would not help, because the key's rows may be exact duplicates.
    return _apply_checks(
        osm_objects,
        osm_objects.join(staged(duplicate_ids), "osm_id", "left"),
        failure_conditions,
    )


CHECKS_BY_TABLE = {
    "registry_objects": check_objects,
    "registry_census": check_census,
    "osm_objects": check_osm_objects,
}


def check_table(
    name: str, df: DataFrame, quarantine_dir: str | None = None
) -> DataFrame:
    """Write a raw table's failing rows to `<quarantine_dir>/<name>` and return the failure count per check."""
    check_result = CHECKS_BY_TABLE[name](df)
    quarantined_df = publish_table(check_result.failing_rows(), name, quarantine_dir)
    failure_counts = {
        check: f"count_if(array_contains(failed_checks, '{check}'))"
        for check in check_result.check_names
    }
    return (
        quarantined_df.agg(*alias_expressions(**failure_counts))
        .unpivot([], list(check_result.check_names), "check_name", "failed_rows")
        .select(
            lit(name).alias("table_name"),
            "check_name",
            df.agg(count("*")).scalar().alias("checked_rows"),
            "failed_rows",
        )
    )
