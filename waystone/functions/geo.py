"""Geospatial column expressions. Points are passed as the names of latitude and longitude columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The mean radius of the Earth in the Geodetic Reference System 1980.
EARTH_RADIUS_M = 6_371_008.8

# Temporary columns that operators use for a point's Cartesian coordinates.
AXES = ("_x", "_y", "_z")


def is_valid_point(lat: str = "lat", lon: str = "lon") -> Column:
    """Return true if both coordinates are in range, or null if one is null and the other is in range."""
    return expr(f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180")


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance in metres between two points using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    # For antipodal points, rounding can push the term just above 1, where `asin` returns NaN.
    return expr(f"{2 * EARTH_RADIUS_M}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def to_cartesian(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates in metres, keyed by `AXES`.

    These coordinates need no special handling at the poles or the antimeridian. Chord distance never
    exceeds great-circle distance, and both rank points in the same order.
    """
    axis_distance = f"{EARTH_RADIUS_M}D * cos(radians({lat}))"
    x = expr(f"{axis_distance} * cos(radians({lon}))")
    y = expr(f"{axis_distance} * sin(radians({lon}))")
    z = expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))")
    return dict(zip(AXES, (x, y, z)))


def bounding_box() -> Column:
    """Aggregate a group's Cartesian points into their axis-aligned bounding box."""
    return expr(
        f"struct({', '.join(f'min({axis}) AS low{axis}, max({axis}) AS high{axis}' for axis in AXES)})"
    )


def _euclidean_norm(*components: str) -> Column:
    return expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )


def min_distance_to_box(box: str) -> Column:
    """Return the Euclidean distance in metres from the row's Cartesian point to the nearest point of a bounding box."""
    return _euclidean_norm(
        *(
            f"greatest({box}.low{axis} - {axis}, {axis} - {box}.high{axis}, 0)"
            for axis in AXES
        )
    )


def max_distance_to_box(box: str) -> Column:
    """Return the Euclidean distance in metres from the row's Cartesian point to the farthest corner of a bounding box."""
    return _euclidean_norm(
        *(
            f"greatest({axis} - {box}.low{axis}, {box}.high{axis} - {axis})"
            for axis in AXES
        )
    )


def chord_distance_to(point: str) -> Column:
    """Return the Euclidean distance in metres from the row's Cartesian point to `point`, a struct of `AXES`."""
    return _euclidean_norm(*(f"{point}.{axis} - {axis}" for axis in AXES))


def format_coordinate(degrees: str) -> Column:
    """Format a coordinate as decimal degrees, rounded to seven places (about 1 cm), without trailing zeros."""
    return expr(f"format_number(try_cast({degrees} AS DECIMAL(18, 7)), '0.#######')")
