"""Extract wayside crosses and shrines from an OpenStreetMap snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from waystone.operators.boxes import with_containing_boxes
from waystone.sources.schemas import OSM_OBJECTS

# The values of the OpenStreetMap tag `historic` that are imported.
WAYSIDE_TYPES = ("wayside_cross", "wayside_shrine")
# Maps each tag-derived column to its OSM tag key.
TAG_COLUMNS = {
    "historic_type": "historic",
    "name": "name",
    "material": "material",
    "start_date": "start_date",
    "description": "description",
}


def _get_tag_value(key: str) -> Column:
    """Return the value of the first tag with this key, or null if there is none."""
    return expr(f"get(tags, CAST(array_position(tags.key, '{key}') AS INT) - 1).value")


def select_nodes(elements: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return the snapshot's distinct wayside nodes. If `since` is set, keep only those with a later `edited_at`."""
    if since is not None:
        elements = elements.filter(col("edited_at") > since)
    nodes = elements.filter("type = 'node'").select(
        expr("id AS osm_id"),
        expr("type AS osm_type"),
        "lat",
        "lon",
        *(_get_tag_value(key).alias(column) for column, key in TAG_COLUMNS.items()),
    )
    return nodes.filter(col("historic_type").isin(*WAYSIDE_TYPES)).distinct()


def tag_regions(nodes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per node and containing bounding box, with the number of boxes that contain the node."""
    return (
        with_containing_boxes(nodes, boxes)
        .selectExpr("*", "explode_outer(boxes) AS box")
        .filter("box IS NOT NULL")
        .selectExpr(
            *("osm_id", "box.voivodeship", "box.active", "historic_type", "lat", "lon"),
            "CAST(size(boxes) AS BIGINT) AS box_count",
        )
    )


def filter_to_active_boxes(nodes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per node inside an active bounding box, taking `voivodeship` from the preferred box."""
    nodes_with_boxes = with_containing_boxes(nodes, boxes.filter("active"))
    return nodes_with_boxes.selectExpr(
        *nodes.columns, "explode(slice(boxes.voivodeship, 1, 1)) AS voivodeship"
    )


def build_snapshot_batch(
    elements: DataFrame,
    boxes: DataFrame,
    fetched_at: datetime,
    since: datetime | None = None,
) -> DataFrame:
    """Build an import batch from the snapshot, matching the stored table's schema."""
    nodes = filter_to_active_boxes(select_nodes(elements, since), boxes)
    return nodes.withColumn("fetched_at", lit(fetched_at)).select(*OSM_OBJECTS.names)
