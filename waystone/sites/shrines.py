"""Clean and cast shrine and cross records from the registry and OpenStreetMap (OSM)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waystone.functions.geo import is_valid_point
from waystone.functions.parsing import integer, number
from waystone.functions.text import non_blank
from waystone.operators.columns import computed_once, alias_expressions, alias_columns
from waystone.sources.schemas import OSM_OBJECTS

# Inclusive range of registry document type IDs for shrines and crosses.
FIRST_SHRINE_TYPE, LAST_SHRINE_TYPE = 1, 5
# Reports label a document type with this prefix followed by its ID.
TYPE_PREFIX = "typ_"
# Two points within this distance may represent the same object.
SAME_SITE_RADIUS_M = 50
# Document columns required to build a shrine record.
SOURCE_COLUMNS = (
    "_uid",
    "CustomDocumentTypeID",
    "Place",
    "Address",
    "AdditionalInfo",
    "Year",
    "GeoLat",
    "GeoLon",
)
OSM_TYPED_COLUMNS = [
    f"try_cast({name} AS DOUBLE) AS {name}" if name in ("lat", "lon") else name
    for name in OSM_OBJECTS.names
]


def shrine_records(objects: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract registry shrines and crosses of any status, with cleaned text and numeric coordinates.

    Coordinates are not validated here and may be null. `extra_columns` lists additional document
    columns to pass through.
    """
    typed_objects = computed_once(
        objects, custom_document_type_id=integer("CustomDocumentTypeID")
    )
    shrines = typed_objects.filter(
        f"custom_document_type_id BETWEEN {FIRST_SHRINE_TYPE} AND {LAST_SHRINE_TYPE}"
    )
    return computed_once(shrines, lat=number("GeoLat"), lon=number("GeoLon")).select(
        expr("_uid AS record_uid"),
        "custom_document_type_id",
        *alias_columns(
            place=non_blank("Place"),
            address=non_blank("Address"),
            additional_info=non_blank("AdditionalInfo"),
        ),
        expr("CAST(Year AS STRING) AS year_raw"),
        "lat",
        "lon",
        *extra_columns,
    )


def filter_valid_points(shrines: DataFrame) -> DataFrame:
    """Keep shrine records with valid coordinates and add their type label as `object_type`."""
    object_type = expr(f"concat('{TYPE_PREFIX}', custom_document_type_id)")
    return shrines.filter(is_valid_point()).withColumn("object_type", object_type)


def osm_typed(osm_objects: DataFrame) -> DataFrame:
    """Cast OSM coordinates to double, without filtering, trimming or deduplicating."""
    return osm_objects.selectExpr(*OSM_TYPED_COLUMNS)


def deduplicate_osm_nodes(osm_objects: DataFrame, region_boxes: DataFrame) -> DataFrame:
    """Keep one intact row per `osm_id` and record the original row count as `stored_rows`.

    Rows are ranked by bounding box priority, then latest `fetched_at`, then ascending column values. Rows with
    a null `osm_id` cannot be deduplicated and all pass through.
    """
    columns = OSM_OBJECTS.names
    value_columns = [name for name in columns if name != "osm_id"]
    sort_keys = ["priority", "-unix_micros(fetched_at)", *value_columns]
    nulls_last_order = ", ".join(
        f"isnull({sort_key}), {sort_key}" for sort_key in sort_keys
    )
    unique_nodes = (
        osm_objects.filter("osm_id IS NOT NULL")
        .join(region_boxes.select("voivodeship", "priority"), "voivodeship", "left")
        .groupBy("osm_id")
        .agg(
            *alias_expressions(
                chosen=f"min_by(struct({', '.join(value_columns)}), struct({nulls_last_order}))",
                stored_rows="count(*)",
            )
        )
        .select("osm_id", "chosen.*", "stored_rows")
    )
    return unique_nodes.unionByName(
        osm_objects.filter("osm_id IS NULL").selectExpr(*columns, "1L AS stored_rows")
    )


def filter_valid_nodes(unique_nodes: DataFrame) -> DataFrame:
    """Keep the rows from `deduplicate_osm_nodes` with a non-null `osm_id` and valid coordinates."""
    return unique_nodes.filter("osm_id IS NOT NULL").filter(is_valid_point())
