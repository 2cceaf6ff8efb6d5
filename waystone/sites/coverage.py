"""Compare the registry with OpenStreetMap to find coverage gaps and matching sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waystone.functions.geo import is_valid_point
from waystone.operators.columns import alias_expressions
from waystone.operators.matching import greedy_matching
from waystone.operators.nearest import nearest_neighbour
from waystone.operators.proximity import with_neighbour_flag
from waystone.sites.shrines import (
    SAME_SITE_RADIUS_M,
    filter_valid_nodes,
    filter_valid_points,
)
from waystone.sources.scratch import staged

CELLS_PER_DEGREE = 10


def with_coverage(pins: DataFrame, radius_m: float = SAME_SITE_RADIUS_M) -> DataFrame:
    """Return pins with valid coordinates, flagged `is_covered` if a pin from `other_source` is within the radius."""
    valid_pins = pins.filter(is_valid_point())
    query_pins = valid_pins.selectExpr(
        "*", "IF(pin_source = 'osm', 'registry', 'osm') AS other_source"
    )
    reference_pins = valid_pins.selectExpr("pin_source AS other_source", "lat", "lon")
    return with_neighbour_flag(
        query_pins, reference_pins, radius_m, "is_covered", ["other_source"]
    )


def find_coverage_gaps(
    pins: DataFrame, radius_m: float = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Return pins with no nearby pin from the other source, recording that source in `missing_in`."""
    return (
        with_coverage(pins, radius_m)
        .filter("NOT is_covered")
        .selectExpr(*pins.columns, "other_source AS missing_in")
    )


def compute_coverage_by_cell(
    pins: DataFrame, radius_m: float = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Compute each source's pin count and the fraction covered by the other source, per 0.1-degree grid cell."""
    cells = (
        with_coverage(
            pins.select("pin_source", "source_record_id", "lat", "lon"), radius_m
        )
        .groupBy(
            *alias_expressions(
                cell_lat=f"floor(lat * {CELLS_PER_DEGREE})",
                cell_lon=f"floor(lon * {CELLS_PER_DEGREE})",
            )
        )
        .agg(
            *alias_expressions(
                osm_pins="count_if(pin_source = 'osm')",
                registry_pins="count_if(pin_source = 'registry')",
                osm_only="count_if(pin_source = 'osm' AND NOT is_covered)",
                registry_only="count_if(pin_source = 'registry' AND NOT is_covered)",
            )
        )
    )
    return cells.selectExpr(
        "*",
        "1 - try_divide(osm_only, osm_pins) AS registry_coverage",
        "1 - try_divide(registry_only, registry_pins) AS osm_coverage",
    )


def find_nearest_osm_node(shrines: DataFrame, unique_nodes: DataFrame) -> DataFrame:
    """Find the nearest OSM node of any type for each shrine record with valid coordinates, with no distance limit."""
    nodes = filter_valid_nodes(unique_nodes).select(
        "osm_id", "historic_type", "lat", "lon"
    )
    return nearest_neighbour(
        filter_valid_points(shrines), nodes, "record_uid", "osm_id"
    )


def conflate_sites(
    shrines: DataFrame, unique_nodes: DataFrame, radius_m: float = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Conflate records and OSM nodes with valid coordinates by greedy nearest-first matching, so each appears once."""
    records = staged(
        filter_valid_points(shrines).selectExpr("record_uid AS key", "lat", "lon")
    )
    nodes = staged(
        filter_valid_nodes(unique_nodes).selectExpr("osm_id AS key", "lat", "lon")
    )
    matches = greedy_matching(records, nodes, radius_m).toDF(
        "record_uid", "osm_id", "distance_m"
    )
    registry_sites = (
        records.withColumnRenamed("key", "record_uid")
        .join(matches, "record_uid", "left")
        .withColumn("known_to", expr("IF(osm_id IS NULL, 'registry', 'both')"))
        .select("record_uid", "osm_id", "known_to", "lat", "lon", "distance_m")
    )
    unmatched_nodes = nodes.withColumnRenamed("key", "osm_id").join(
        matches, "osm_id", "left_anti"
    )
    return registry_sites.unionByName(
        unmatched_nodes.selectExpr("*", "'osm' AS known_to"), allowMissingColumns=True
    )
