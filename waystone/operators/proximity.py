"""Distance joins on the globe. All inputs must have valid `lat` and `lon` values.

Space is divided into a grid of cubic cells a few radii wide. One side of a join is keyed by its own cell, and
the other is replicated to every cell within its radius. An equi-join on the cell then yields each nearby pair
exactly once, even across the poles and the date line, and the candidates are filtered by exact distance.

When individual pairs are not needed, points in hot cells are pre-aggregated instead. They are grouped
into patches: cells small enough to usually lie entirely inside or entirely outside a search radius.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, xxhash64

from waystone.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    bounding_box,
    to_cartesian,
    distance_m,
    min_distance_to_box,
    max_distance_to_box,
)
from waystone.operators.columns import alias_columns, add_column_suffix
from waystone.operators.skew import HotKeys, block_join, find_hot_keys, salted_join
from waystone.settings import ROWS_PER_BLOCK
from waystone.sources.scratch import new_scratch_path, staged
from waystone.sources.slots import (
    SLOT_COLUMN,
    build_slot_filter,
    create_sorted_writer,
    with_slot,
)

# Wider cells reduce replication (about 2.4 copies per point here) but require more distance calculations.
CELL_RADII = 6
# The diagonal of a patch is shorter than the radius, so its points are all neighbours.
PATCH_RADII = 0.5
# Tolerance, set well above the rounding error of a Cartesian coordinate.
MARGIN_M = 0.001

_CELL_COLUMNS = [f"_cell{axis}" for axis in AXES]
_PATCH_COLUMNS = [f"_patch{axis}" for axis in AXES]


def find_hot_cells(
    points: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> HotKeys:
    """Find the grid cells with too many points to compare in a single task."""
    return find_hot_keys(
        _with_grid_coordinates(points, CELL_RADII * radius_m, _CELL_COLUMNS),
        [*by, *_CELL_COLUMNS],
        ROWS_PER_BLOCK,
    )


def join_within(
    left: DataFrame, right: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join left and right rows that match on `by` and are at most `radius_m` apart.

    Other columns are suffixed with `_a` for the left row and `_b` for the right, and `distance_m` is the
    unrounded distance. Cells that are hot on either side are split across tasks.
    """
    join_keys = [*by, *_CELL_COLUMNS]
    padded_radius_m = radius_m + MARGIN_M
    right_by_cell = _with_grid_coordinates(
        right, CELL_RADII * radius_m, _CELL_COLUMNS
    ).drop(*AXES)
    candidates = block_join(
        add_column_suffix(right_by_cell, "_b", join_keys),
        add_column_suffix(_replicate_to_nearby_cells(left, radius_m), "_a", join_keys),
        join_keys,
    )
    # Prefilter on latitude difference, which rules out most pairs without any trigonometry.
    return (
        candidates.filter(
            f"abs(lat_a - lat_b) <= {math.degrees(padded_radius_m / EARTH_RADIUS_M)}D"
        )
        .withColumn("distance_m", distance_m("lat_a", "lon_a", "lat_b", "lon_b"))
        .filter(f"distance_m <= {radius_m}D")
        .drop(*_CELL_COLUMNS)
    )


def proximity_pairs(
    points: DataFrame, key: str, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Self-join `points` using `join_within`. Each pair appears once, with the smaller `key` as `_a`."""
    return join_within(points, points, radius_m, by).filter(f"{key}_a < {key}_b")


def neighbour_groups(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    min_column: str,
    by: Sequence[str] = (),
    crowded: HotKeys | None = None,
) -> DataFrame:
    """For each point, aggregate the targets that match on `by` and lie within `radius_m` into groups.

    Each row has the point's columns, the size of one group as `neighbours`, and the group's minimum
    of the target column `min_column` as `least_neighbour`. Each of a point's neighbours is in exactly
    one of its groups, and the members of a group are within the radius of each other. Sums, minimums
    and connectivity therefore match a full pairwise join, but a million records at one location
    produce only a million rows.
    """
    if crowded is None:
        crowded = find_hot_cells(targets, radius_m, by)
    singletons = targets.selectExpr(
        *by, "lat", "lon", "1L AS neighbours", f"{min_column} AS least_neighbour"
    )
    if not crowded:
        return _singleton_groups(points, singletons, radius_m, by)
    regular_targets, hot_targets = _split_by_hot_cells(
        singletons, crowded, radius_m, by
    )
    return _singleton_groups(points, regular_targets, radius_m, by).unionByName(
        _groups_by_patch(points, hot_targets, radius_m, by)
    )


def with_neighbour_flag(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean `output_column` that is true if a target matching on `by` lies within `radius_m` of the point."""
    crowded = find_hot_cells(targets, radius_m, by)
    location_keys = [*by, "lat", "lon"]

    def filter_near_targets(locations: DataFrame) -> DataFrame:
        return neighbour_groups(
            locations, targets, radius_m, "lat", by, crowded
        ).select(*location_keys)

    if crowded:
        # In a hot cell, most points share a patch with a target and so need no distance calculation.
        patch_keys = [*by, *_PATCH_COLUMNS]
        regular_points, hot_points = _split_by_hot_cells(
            points.select(*location_keys), crowded, radius_m, by
        )
        locations = _with_grid_coordinates(
            hot_points.distinct(), PATCH_RADII * radius_m, _PATCH_COLUMNS
        ).drop(*AXES)
        _, hot_targets = _split_by_hot_cells(targets, crowded, radius_m, by)
        target_patches = (
            _with_grid_coordinates(hot_targets, PATCH_RADII * radius_m, _PATCH_COLUMNS)
            .selectExpr(*patch_keys, "true AS _shared")
            .distinct()
        )
        flagged = staged(
            salted_join(staged(locations), target_patches, patch_keys, "left").select(
                *location_keys, "_shared"
            )
        )
        unresolved = (
            flagged.filter("_shared IS NULL")
            .select(*location_keys)
            .unionByName(regular_points)
        )
        matched = (
            flagged.filter("_shared")
            .select(*location_keys)
            .unionByName(filter_near_targets(unresolved))
        )
    else:
        matched = filter_near_targets(points.select(*location_keys))
    flags = matched.distinct().withColumn(output_column, lit(True))
    return salted_join(points, flags, location_keys, "left").selectExpr(
        *points.columns, f"{output_column} IS NOT NULL AS {output_column}"
    )


def with_patch(points: DataFrame, cell_size_m: float, output_column: str) -> DataFrame:
    """Add `output_column` with a hash of the grid cell of width `cell_size_m` that contains the point."""
    return _with_grid_coordinates(points, cell_size_m, _PATCH_COLUMNS).select(
        *points.columns, xxhash64(*_PATCH_COLUMNS).alias(output_column)
    )


class SpatialIndex:
    """Points staged once by grid cell, so that repeated small queries read only nearby data."""

    def __init__(self, points: DataFrame, radius_m: float) -> None:
        spark = points.sparkSession
        self.radius_m = radius_m
        slotted = with_slot(
            _with_grid_coordinates(points, CELL_RADII * radius_m, _CELL_COLUMNS),
            xxhash64(*_CELL_COLUMNS),
        ).drop(*AXES, *_CELL_COLUMNS)
        path = new_scratch_path(spark, "points")
        create_sorted_writer(slotted).parquet(path)
        self._points = spark.read.schema(slotted.schema).parquet(path)

    def around(self, query_points: DataFrame) -> DataFrame:
        """Return all indexed points within the radius of any query point. May include false positives."""
        query_slots = with_slot(
            _replicate_to_nearby_cells(query_points, self.radius_m),
            xxhash64(*_CELL_COLUMNS),
        )
        return self._points.filter(build_slot_filter(query_slots)).drop(SLOT_COLUMN)


def _replicate_to_nearby_cells(points: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each point to every grid cell within `radius_m` along each axis."""
    cell_size_m = CELL_RADII * radius_m
    padded_radius_m = radius_m + MARGIN_M
    replicated = points.withColumns(to_cartesian())
    for axis, cell_column in zip(AXES, _CELL_COLUMNS):
        first_cell, last_cell = (
            f"floor(({axis} {sign} {padded_radius_m}D) / {cell_size_m}D)"
            for sign in "-+"
        )
        replicated = replicated.withColumn(
            cell_column, expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
    return replicated.drop(*AXES)


def _split_by_hot_cells(
    points: DataFrame, crowded: HotKeys, radius_m: float, by: Sequence[str]
) -> list[DataFrame]:
    """Split `points` into those outside the hot cells and those inside, in that order."""
    splits = crowded.divide(
        _with_grid_coordinates(points, CELL_RADII * radius_m, _CELL_COLUMNS),
        [*by, *_CELL_COLUMNS],
    )
    return [df.select(*points.columns) for df in splits]


def _singleton_groups(
    points: DataFrame, singletons: DataFrame, radius_m: float, by: Sequence[str]
) -> DataFrame:
    return join_within(points, singletons, radius_m, by).selectExpr(
        *(name if name in by else f"{name}_a AS {name}" for name in points.columns),
        "neighbours_b AS neighbours",
        "least_neighbour_b AS least_neighbour",
    )


def _with_grid_coordinates(
    points: DataFrame, cell_size_m: float, cell_columns: Sequence[str]
) -> DataFrame:
    """Add each point's Cartesian coordinates, and its grid cell coordinates as `cell_columns`."""
    return points.withColumns(to_cartesian()).selectExpr(
        "*",
        *(
            f"floor({axis} / {cell_size_m}D) AS {name}"
            for axis, name in zip(AXES, cell_columns)
        ),
    )


def _groups_by_patch(
    points: DataFrame, singletons: DataFrame, radius_m: float, by: Sequence[str]
) -> DataFrame:
    """Return one group per patch fully inside a point's radius, and one per in-range location in boundary patches."""
    patch_keys = [*by, *_PATCH_COLUMNS]
    aggregates = alias_columns(
        neighbours=F.sum("neighbours"), least_neighbour=F.min("least_neighbour")
    )
    locations = _with_grid_coordinates(
        staged(singletons.groupBy(*by, "lat", "lon").agg(*aggregates)),
        PATCH_RADII * radius_m,
        _PATCH_COLUMNS,
    )
    patches = (
        locations.groupBy(*patch_keys)
        .agg(
            *aggregates,
            bounding_box().alias("_box"),
            F.min(struct("lat", "lon")).alias("_anchor"),
        )
        .select(*patch_keys, "neighbours", "least_neighbour", "_box", "_anchor.*")
    )
    output_columns = [*points.columns, "neighbours", "least_neighbour"]
    chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    # The anchor is a member of its patch, so it is within two radii of any point with a neighbour in that patch.
    candidates = staged(
        join_within(patches, points, 2 * radius_m, by)
        .selectExpr(
            *(name if name in by else f"{name}_b AS {name}" for name in points.columns),
            *(
                f"{name}_a AS {name}"
                for name in (*_PATCH_COLUMNS, "neighbours", "least_neighbour", "_box")
            ),
        )
        .withColumns(to_cartesian())
        .filter(min_distance_to_box("_box") <= chord_m + MARGIN_M)
        .select(
            *output_columns,
            *_PATCH_COLUMNS,
            (max_distance_to_box("_box") <= chord_m - MARGIN_M).alias("_is_inside"),
        )
    )
    partial_overlaps = candidates.filter("NOT _is_inside").select(
        *points.columns, *_PATCH_COLUMNS
    )
    members = locations.selectExpr(
        *patch_keys,
        "lat AS _spot_lat",
        "lon AS _spot_lon",
        "neighbours",
        "least_neighbour",
    )
    boundary_matches = block_join(members, partial_overlaps, patch_keys).filter(
        distance_m("lat", "lon", "_spot_lat", "_spot_lon") <= radius_m
    )
    return (
        candidates.filter("_is_inside")
        .select(*output_columns)
        .unionByName(boundary_matches.select(*output_columns))
    )
