"""Point generation and a pure-Python reference distance for the spatial tests."""

import math
import random

from waystone.functions.geo import EARTH_RADIUS_M

# A typical location, the origin, the antimeridian and both poles.
CENTRES = [(50, 20), (0, 0), (10, 180), (90, 0), (-90, 0)]


def distance_metres(a: tuple, b: tuple) -> float:
    """Return the great-circle distance between two rows ending in (lat, lon), computed from the chord length."""

    def to_unit_vector(row: tuple) -> tuple:
        lat, lon = map(math.radians, row[-2:])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def generate_points(seed: int, count: int) -> list[tuple[int, float, float]]:
    """Generate (key, lat, lon) rows within about 100 m of `CENTRES`. About a third duplicate earlier coordinates."""
    rng = random.Random(seed)
    points = []
    while len(points) < count:
        lat, lon = rng.choice(CENTRES)
        lon += rng.uniform(-180, 180) if abs(lat) == 90 else rng.uniform(-0.001, 0.001)
        lat -= math.copysign(rng.uniform(0, 0.001), lat)
        is_duplicate = points and rng.random() < 1 / 3
        points.append(
            rng.choice(points) if is_duplicate else (lat, (lon + 180) % 360 - 180)
        )
    return [
        (key, *point) for key, point in zip(rng.sample(range(count), count), points)
    ]
