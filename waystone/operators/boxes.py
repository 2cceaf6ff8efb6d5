"""Spatial join of points to the region bounding boxes that contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct


def _floor_degree_sql(degrees: str) -> str:
    return f"floor(greatest(least({degrees}, 180), -180))"


def _explode_degree_range(low: str, high: str) -> Column:
    return expr(
        f"explode(sequence({_floor_degree_sql(low)}, {_floor_degree_sql(high)}))"
    )


def with_containing_boxes(
    points: DataFrame,
    boxes: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    name: str = "boxes",
) -> DataFrame:
    """Add an array of the boxes that contain each point (bounds inclusive), empty if a coordinate is null.

    The array is sorted by priority value and then name, so its first element is the preferred box.
    Boxes are indexed by every one-degree grid cell they overlap. This allows an equi-join that compares
    each point only with nearby boxes, and lets Spark decide whether to broadcast them.
    """
    box = struct("priority", "voivodeship", "active", "south", "west", "north", "east")
    boxes_by_cell = (
        boxes.withColumn("_square_lat", _explode_degree_range("south", "north"))
        .withColumn("_square_lon", _explode_degree_range("west", "east"))
        .groupBy("_square_lat", "_square_lon")
        .agg(sort_array(collect_list(box)).alias("_nearby"))
    )
    containing_boxes = expr(
        f"filter(coalesce(_nearby, array()),"
        f" box -> {lat} >= box.south AND {lat} <= box.north AND {lon} >= box.west AND {lon} <= box.east)"
    )
    return (
        points.selectExpr(
            "*",
            f"{_floor_degree_sql(lat)} AS _square_lat",
            f"{_floor_degree_sql(lon)} AS _square_lon",
        )
        .join(boxes_by_cell, ["_square_lat", "_square_lon"], "left")
        .withColumn(name, containing_boxes)
        .drop("_square_lat", "_square_lon", "_nearby")
    )
