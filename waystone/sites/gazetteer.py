"""Build a gazetteer of the place names in registry documents and census pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, lower

from waystone.functions.geo import is_valid_point
from waystone.functions.parsing import number
from waystone.functions.text import non_blank
from waystone.operators.columns import computed_once, alias_expressions, union_all
from waystone.operators.ordering import with_sequence_numbers
from waystone.sources.scratch import staged


def build_place_gazetteer(objects: DataFrame, census: DataFrame) -> DataFrame:
    """Return one row per lowercased place name, with its most frequent spelling, record counts and median position.

    The medians are exact and exclude invalid coordinates and (0, 0), the sentinel for an unknown location.
    """
    records = union_all(
        df.select(
            "_uid", lit(is_census).alias("is_census"), "Place", "GeoLat", "GeoLon"
        )
        for df, is_census in ((objects, False), (census, True))
    )
    records = computed_once(
        records, spelling=non_blank("Place"), lat=number("GeoLat"), lon=number("GeoLon")
    )
    has_valid_coordinates = is_valid_point() & expr("lat != 0 OR lon != 0")
    records = staged(
        records.filter("spelling IS NOT NULL").select(
            lower("spelling").alias("place_key"),
            *("spelling", "_uid", "is_census", "lat", "lon"),
            has_valid_coordinates.alias("is_located"),
        )
    )
    spelling_counts = records.groupBy("place_key", "spelling").agg(
        *alias_expressions(
            total="count(*)",
            pages="count_if(is_census)",
            located="count_if(is_located)",
        )
    )
    places = spelling_counts.groupBy("place_key").agg(
        *alias_expressions(
            place_name="min_by(spelling, struct(-total, spelling))",
            object_records="sum(total - pages)",
            census_records="sum(pages)",
            located_records="sum(located)",
        )
    )
    return places.join(
        _compute_median_positions(records.filter("is_located")), "place_key", "left"
    )


def _compute_median_positions(valid_points: DataFrame) -> DataFrame:
    """Compute median coordinates by rank. Spark's `median` would buffer all of a place's values in one task."""
    coordinates = valid_points.selectExpr(
        "place_key", "_uid", "stack(2, 'lat', lat, 'lon', lon) AS (axis, degrees)"
    )
    # Break ties on `_uid` so that even a run of equal values can be split across partitions.
    ranked_coordinates = with_sequence_numbers(
        coordinates, ["place_key", "axis"], ["degrees", "_uid"]
    )
    return (
        ranked_coordinates.filter(
            "2 * sequence_no BETWEEN sequence_length AND sequence_length + 2"
        )
        .groupBy("place_key")
        .agg(
            *alias_expressions(
                **{
                    axis: f"avg(degrees) FILTER (WHERE axis = '{axis}')"
                    for axis in ("lat", "lon")
                }
            )
        )
    )
