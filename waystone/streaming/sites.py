"""Incrementally maintain the map table and the moderators' worklists from streaming shrine data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StructType

from waystone.concurrency import run_concurrently
from waystone.functions.geo import is_valid_point
from waystone.imports import osm_responses
from waystone.imports.osm import quarantine
from waystone.operators.columns import alias_expressions
from waystone.operators.proximity import SpatialIndex, join_within, with_neighbour_flag
from waystone.sites.duplicates import TYPE_JOIN_KEY, with_distance_bucket
from waystone.sites.shrines import (
    SAME_SITE_RADIUS_M,
    shrine_records,
    filter_valid_points,
)
from waystone.sources.published import AppendLog, PatchedTable
from waystone.sources.schemas import OSM_OBJECTS, OSM_RESPONSES, columns
from waystone.sources.scratch import staged
from waystone.streaming.feeds import for_each_batch

_PRECEDENCE_SCHEMA = columns(
    "run_date preference response_id position",
    run_date=DateType(),
    **dict.fromkeys(("preference", "response_id", "position"), LongType()),
)
_ALERTS_SCHEMA = columns(
    "change_id stored_uid record_uid custom_document_type_id distance_m distance_bucket",
    **dict.fromkeys(("change_id", "custom_document_type_id"), LongType()),
    distance_m=DoubleType(),
)


def maintain_map_table(
    responses: DataFrame, boxes: DataFrame, location: str, seed: str | None = None
) -> DataFrame:
    """Merge a stream of map responses into the map table at `location`, and return the table.

    Each row stores the precedence of its source element, so a late-arriving file from an earlier run never
    overwrites data from a later run. Malformed responses are written to `<location>/quarantine`.
    """
    spark = responses.sparkSession
    table_schema = StructType(list(OSM_OBJECTS)).add("precedence", _PRECEDENCE_SCHEMA)
    table = PatchedTable(
        spark,
        f"{location}/table",
        table_schema,
        "osm_id",
        seed,
        seed_schema=OSM_OBJECTS,
    )
    quarantine_log = AppendLog(spark, f"{location}/quarantine", OSM_RESPONSES)

    def upsert_elements(parsed: DataFrame, label: str) -> None:
        elements = osm_responses.deduplicate_elements(
            osm_responses.get_active_elements(parsed, boxes)
        )
        elements = staged(
            elements.select(
                *OSM_OBJECTS.names, osm_responses.dedup_order().alias("precedence")
            )
        )
        table.patch(
            _build_map_patch(table.lookup(elements, before=label), elements), label
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        parsed = staged(osm_responses.parse_distinct_responses(batch))
        run_concurrently(
            spark,
            lambda: quarantine(quarantine_log, parsed),
            lambda: upsert_elements(parsed, label),
        )

    for_each_batch(responses, location, process_batch)
    return table.read().drop("precedence")


def _build_map_patch(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one update per stored row superseded by an incoming element, plus one insert per new element."""
    # Match elements with a null id by their position in the response, so redelivery does not create duplicates.
    join_key = expr("struct(osm_id, IF(osm_id IS NULL, precedence, NULL) AS origin)")
    source = incoming.withColumn("identity", join_key)
    target = current.select(join_key.alias("identity"), expr("precedence AS held"))
    # Materialize the matches once; otherwise updates and inserts would each scan all layers of the table.
    matched = staged(target.join(source, "identity"))
    updates = matched.filter("held IS NULL OR precedence > held")
    inserts = source.join(
        matched.select("identity").distinct(), "identity", "left_anti"
    )
    return updates.drop("held").unionByName(inserts)


def alert_on_duplicates(
    changes: DataFrame,
    objects: DataFrame,
    location: str,
    radius_m: float = SAME_SITE_RADIUS_M,
) -> DataFrame:
    """Append an alert for each incoming shrine record near a stored one of the same type, and return all alerts.

    Idempotent appends per batch label and stateful deduplication on `change_id` give exactly-once output.
    """
    point_columns = ["record_uid", *TYPE_JOIN_KEY, "lat", "lon"]
    index = SpatialIndex(
        filter_valid_points(shrine_records(objects)).select(*point_columns), radius_m
    )
    alerts = AppendLog(objects.sparkSession, f"{location}/table", _ALERTS_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> None:
        points = staged(batch)
        pairs = join_within(
            points, index.around(points), radius_m, TYPE_JOIN_KEY
        ).filter("record_uid_a != record_uid_b")
        column_mapping = {
            "change_id_a": "change_id",
            "record_uid_b": "stored_uid",
            "record_uid_a": "record_uid",
        }
        alerts.append(
            with_distance_bucket(pairs).withColumnsRenamed(column_mapping), label
        )

    incoming = filter_valid_points(shrine_records(changes, "change_id")).select(
        "change_id", *point_columns
    )
    for_each_batch(incoming.dropDuplicates(["change_id"]), location, process_batch)
    return alerts.read()


def maintain_unregistered_nodes(
    responses: DataFrame,
    objects: DataFrame,
    location: str,
    radius_m: float = SAME_SITE_RADIUS_M,
) -> DataFrame:
    """Update and return the list of map nodes with no registry shrine near their latest coordinates.

    Spark's state store tracks each node's first and last observation, and each micro-batch checks only updated nodes.
    """
    elements = osm_responses.explode_elements(osm_responses.parse_responses(responses))
    nodes = (
        elements.filter(isnotnull("osm_id") & is_valid_point())
        .groupBy("osm_id")
        .agg(
            *alias_expressions(
                first_seen_at="min(fetched_at)",
                latest="max(struct(fetched_at, response_id, position, historic_type, lat, lon))",
            )
        )
        .selectExpr("osm_id", "first_seen_at", "latest.*")
        .selectExpr(
            "osm_id",
            "historic_type",
            "lat",
            "lon",
            "first_seen_at",
            "fetched_at AS last_seen_at",
        )
    )
    registry_index = SpatialIndex(
        filter_valid_points(shrine_records(objects)).select("lat", "lon"), radius_m
    )
    table_schema = nodes.schema.toNullable().add("is_registered", BooleanType())
    table = PatchedTable(
        objects.sparkSession, f"{location}/table", table_schema, "osm_id"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        updates = staged(batch)
        table.patch(
            with_neighbour_flag(
                updates, registry_index.around(updates), radius_m, "is_registered"
            ),
            label,
        )

    for_each_batch(nodes, location, process_batch, "update")
    return table.read().filter("NOT is_registered").drop("is_registered")
