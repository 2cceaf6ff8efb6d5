"""Suggest repairs for mistyped coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, translate, when

from waystone.functions.geo import is_valid_point
from waystone.functions.parsing import number
from waystone.functions.text import is_blank
from waystone.operators.boxes import with_containing_boxes
from waystone.operators.columns import computed_once
from waystone.sites.shrines import shrine_records


def coordinate_repairs(objects: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return shrine records not in any region's bounding box, with the likely `problem` and any suggested repair.

    A repair is suggested only if it moves the point into a bounding box, either by parsing a comma as
    the decimal separator or by also swapping latitude and longitude.
    """
    records = shrine_records(objects, "GeoLat", "GeoLon").selectExpr(
        "record_uid",
        "GeoLat AS geo_lat_raw",
        "GeoLon AS geo_lon_raw",
        "lat IS NOT NULL AND lon IS NOT NULL AS was_read",
    )
    reparsed = computed_once(
        records,
        lat=number(translate("geo_lat_raw", ",", ".")),
        lon=number(translate("geo_lon_raw", ",", ".")),
    )
    with_boxes = with_containing_boxes(
        with_containing_boxes(reparsed, boxes, name="as_read"),
        boxes,
        "lon",
        "lat",
        name="as_swapped",
    )
    problem = (
        when(is_blank("geo_lat_raw") | is_blank("geo_lon_raw"), "missing")
        .when(expr("lat IS NULL OR lon IS NULL"), "unreadable")
        .when(expr("size(as_read) > 0"), "decimal_comma")
        .when(expr("size(as_swapped) > 0"), "swapped")
        .when(expr("lat = 0 AND lon = 0"), "zero")
        .when(~is_valid_point(), "out_of_range")
        .otherwise("outside_boxes")
    )
    return (
        with_boxes.filter("NOT was_read OR size(as_read) = 0")
        .withColumn("problem", problem)
        .selectExpr(
            *("record_uid", "geo_lat_raw", "geo_lon_raw", "problem"),
            "CASE problem WHEN 'decimal_comma' THEN lat WHEN 'swapped' THEN lon END AS repaired_lat",
            "CASE problem WHEN 'decimal_comma' THEN lon WHEN 'swapped' THEN lat END AS repaired_lon",
        )
    )
