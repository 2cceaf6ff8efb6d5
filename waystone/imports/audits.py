"""Audit the imports for sync status, missed changes and data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from waystone.functions.geo import distance_m, is_valid_point
from waystone.functions.parsing import local_timestamp_literal
from waystone.imports.osm import latest_cursor
from waystone.imports.osm_elements import (
    TAG_COLUMNS,
    filter_to_active_boxes,
    select_nodes,
)
from waystone.imports.registry import (
    KEY_COLUMN,
    UPDATED_AT_COLUMN,
    cursor_of,
    high_water_mark,
    normalize_registry,
)
from waystone.operators.columns import (
    alias_expressions,
    alias_columns,
    add_column_suffix,
    union_all,
)
from waystone.operators.skew import salted_join
from waystone.sources.parquet import create_single_row_df

COMPARED_NODE_COLUMNS = ("lat", "lon", *TAG_COLUMNS)


def sync_status(
    spark: SparkSession,
    objects: DataFrame | None,
    census: DataFrame | None,
    osm_objects: DataFrame | None,
    sync_log: DataFrame | None,
) -> DataFrame:
    """Return the row count, cursor and next sync mode of the three stored tables. Pass `None` for a missing table."""
    tables = {
        "registry_objects": objects,
        "registry_census": census,
        "osm_objects": osm_objects,
    }
    null_status = create_single_row_df(
        spark,
        row_count=lit(None).cast("bigint"),
        sync_cursor=local_timestamp_literal(None),
    )
    statuses = {name: null_status for name in tables}
    for name, table in tables.items():
        if table is not None:
            with_updated_at = (
                table.withColumn(UPDATED_AT_COLUMN, local_timestamp_literal(None))
                if name == "osm_objects"
                else table
            )
            statuses[name] = high_water_mark(with_updated_at)
    if sync_log is not None:
        # Offset from the epoch to get UTC wall-clock time regardless of the session time zone.
        utc_cursor_sql = "TIMESTAMP_NTZ '1970-01-01' + unix_micros(sync_cursor) * INTERVAL '0.000001' SECOND"
        cursor = latest_cursor(sync_log).selectExpr(utc_cursor_sql).scalar()
        statuses["osm_objects"] = statuses["osm_objects"].withColumn(
            "sync_cursor", cursor
        )
    return union_all(
        status.selectExpr(f"'{name}' AS table_name", "*")
        for name, status in statuses.items()
    ).selectExpr("*", "IF(sync_cursor IS NULL, 'full', 'incremental') AS next_mode")


def missed_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Find and classify changes that the exclusive cursor skips because they are late or have no timestamp.

    A `reason` of 'unknown_record' or 'newer' indicates data loss, unless the change is `superseded` by
    one that the import does pick up. Nothing is skipped when there is no cursor.
    """
    stored = stored.select(KEY_COLUMN, UPDATED_AT_COLUMN)
    cursor = local_timestamp_literal(cursor_of(stored))
    changes = normalize_registry(changes, stored.schema).select(
        "change_id",
        KEY_COLUMN,
        UPDATED_AT_COLUMN,
        (col(UPDATED_AT_COLUMN) > cursor).eqNullSafe(True).alias("is_seen"),
    )
    record_states = (
        changes.groupBy(KEY_COLUMN)
        .agg(*alias_expressions(superseded="bool_or(is_seen)"))
        .join(
            stored.selectExpr(
                KEY_COLUMN,
                f"{UPDATED_AT_COLUMN} AS stored_updated_at",
                "true AS is_stored",
            ),
            KEY_COLUMN,
            "left",
        )
    )
    missed = (
        changes.filter(cursor.isNotNull() & ~col("is_seen"))
        .distinct()
        .withColumnRenamed(UPDATED_AT_COLUMN, "updated_at")
    )
    reason_sql = """CASE WHEN is_stored IS NULL THEN 'unknown_record'
                     WHEN updated_at > stored_updated_at THEN 'newer'
                     WHEN updated_at = stored_updated_at THEN 'same'
                     WHEN updated_at < stored_updated_at THEN 'older'
                     ELSE 'unstamped' END"""
    return salted_join(missed, record_states, [KEY_COLUMN]).selectExpr(
        "change_id",
        f"{KEY_COLUMN} AS record_uid",
        "updated_at",
        "stored_updated_at",
        f"{reason_sql} AS reason",
        "superseded",
    )


def osm_drift(
    unique_nodes: DataFrame, elements: DataFrame, boxes: DataFrame
) -> DataFrame:
    """Return the nodes that differ between the stored table and a full snapshot.

    A node is `missing` from the table, `changed`, `removed` from OSM, or `deselected`: still in OSM,
    but retagged or outside the active boxes. The import never deletes rows, so the last two accumulate.
    """

    def select_comparison_columns(nodes: DataFrame, suffix: str) -> DataFrame:
        return add_column_suffix(
            nodes.selectExpr("osm_id", *COMPARED_NODE_COLUMNS, "true AS present"),
            suffix,
            ["osm_id"],
        )

    stored = select_comparison_columns(
        unique_nodes.filter("osm_id IS NOT NULL"), "_stored"
    )
    current = select_comparison_columns(
        filter_to_active_boxes(select_nodes(elements), boxes), "_now"
    )
    snapshot_node_ids = (
        elements.filter("type = 'node'")
        .selectExpr("id AS osm_id", "true AS is_on_map")
        .distinct()
    )
    diff_sql = ", ".join(
        f"IF({name}_stored <=> {name}_now, NULL, '{name}')"
        for name in COMPARED_NODE_COLUMNS
    )
    drift_sql = """CASE WHEN present_stored IS NULL THEN 'missing'
                    WHEN present_now THEN 'changed'
                    WHEN is_on_map THEN 'deselected'
                    ELSE 'removed' END"""
    has_both_points = is_valid_point("lat_stored", "lon_stored") & is_valid_point(
        "lat_now", "lon_now"
    )
    moved_m = when(
        has_both_points,
        F.round(distance_m("lat_stored", "lon_stored", "lat_now", "lon_now"), 2),
    )
    return (
        stored.join(snapshot_node_ids, "osm_id", "left")
        .join(current, "osm_id", "full")
        .withColumn(
            "changed_columns",
            expr(
                f"IF(present_stored AND present_now, concat_ws(',', {diff_sql}), NULL)"
            ),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
        .select(
            "osm_id",
            *alias_expressions(drift=drift_sql),
            "changed_columns",
            *alias_columns(moved_m=moved_m),
        )
    )
