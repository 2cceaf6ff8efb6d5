"""Exact nearest-neighbour search on the globe, with no distance limit.

An expanding-radius search would compare a remote point with every target. Instead, the targets are sorted
along a Hilbert curve and packed into nested bounding boxes of equal count (a packed R-tree). Each point
descends one level per join and prunes the boxes that cannot contain anything closer than the best target
seen so far. A box's children are stored in a single row and pruned in the same task as the join.
The upper levels are small for any number of targets and are broadcast, so a point traverses them in one task.
The lower levels shuffle a few rows per point and level, regardless of target density. The tree depth is
logarithmic in the number of targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    collect_list,
    expr,
    lit,
    min_by,
    shiftright,
    struct,
)

from waystone.functions.geo import (
    AXES,
    bounding_box,
    to_cartesian,
    chord_distance_to,
    distance_m,
    min_distance_to_box,
)
from waystone.operators.columns import computed_once, alias_columns
from waystone.operators.ordering import with_row_numbers
from waystone.operators.skew import find_hot_keys, salted_join, get_shuffle_partitions
from waystone.sources.scratch import staged, stage_with_count

# Each box has up to 2 ** FANOUT_BITS children.
FANOUT_BITS = 4
# Number of upper tree levels to broadcast. The lowest of them has at most 65,536 boxes.
BROADCAST_LEVELS = 4
# Distances that round to the same centimetre are ties, so only prune boxes that are farther by this margin.
TIE_MARGIN_M = 0.02

_IS_WITHIN_BOUND = f"_gap <= _bound + {TIE_MARGIN_M}D"
# Hilbert curve lookup tables, indexed by curve orientation and Z-order quadrant. They give the quadrant's
# position along the curve and the curve's orientation inside that quadrant.
_HILBERT_QUADRANT_ORDER = [[0, 1, 3, 2], [2, 1, 3, 0], [2, 3, 1, 0], [0, 3, 1, 2]]
_HILBERT_TRANSITIONS = [[3, 0, 1, 0], [1, 1, 0, 2], [2, 3, 2, 1], [0, 2, 3, 3]]


def nearest_neighbour(
    points: DataFrame, targets: DataFrame, point_key: str, target_key: str
) -> DataFrame:
    """Return one row per point with `point_key`, the nearest target's non-coordinate columns and `distance_m`.

    Both inputs must have valid `lat` and `lon` values, and `point_key` must be unique. Distances are rounded to
    centimetres, with ties broken by the smallest `target_key`. If `targets` is empty, the added columns are null.
    """
    target_columns = [
        target_key,
        *(name for name in targets.columns if name not in (target_key, "lat", "lon")),
    ]
    locations = targets.groupBy("lat", "lon").agg(
        F.min(struct(*target_columns)).alias("_target")
    )
    locations = locations.withColumn("_curve", _hilbert_index(_z_order_index()))
    locations, location_count = with_row_numbers(
        locations, ["_curve", "lat", "lon"], "_rank"
    )
    if not location_count:
        nulls = (
            lit(None).cast(targets.schema[name].dataType).alias(name)
            for name in target_columns
        )
        return points.select(
            point_key, *nulls, lit(None).cast("double").alias("distance_m")
        )

    # Level 0 holds the target locations. The top level is a single root box (node 0), which needs no row.
    top_level = max(2, -(-(location_count - 1).bit_length() // FANOUT_BITS))
    boxes = staged(_build_box_hierarchy(locations, top_level))
    root_children = boxes.filter(f"_level = {top_level - 1}").agg(
        collect_list(struct("_node", "_box", "_witness"))
    )
    # The windows of all broadcast levels reuse this shuffle. Each task holds two window sorts at once, so double
    # the partition count to halve the points per task.
    frontier = points.select(point_key, "lat", "lon").repartition(
        2 * get_shuffle_partitions(points), point_key
    )
    frontier = frontier.withColumn("_bound", lit(float("inf")))
    frontier = _prune_children(
        frontier.withColumn("_children", root_children.scalar()),
        min_distance_to_box("_box"),
    )
    frontier = frontier.selectExpr(
        point_key, "lat", "lon", "_bound", "_node AS _parent"
    )
    for level in range(top_level - 2, 0, -1):
        children = boxes.filter(f"_level = {level}").drop("_level")
        if top_level - level <= BROADCAST_LEVELS:
            expanded = frontier.join(broadcast(_group_by_parent(children)), "_parent")
        else:
            expanded = _expand_boxes(frontier, children)
        frontier = _next_frontier(expanded, point_key)

    leaves = locations.withColumns(to_cartesian()).selectExpr(
        f"shiftright(_rank - 1, {FANOUT_BITS}) AS _parent",
        f"struct({', '.join(AXES)}) AS _witness",
        "lat AS _target_lat",
        "lon AS _target_lon",
        "_target",
    )
    distance = F.round(distance_m("lat", "lon", "_target_lat", "_target_lon"), 2).alias(
        "distance_m"
    )
    return (
        _prune_children(_expand_boxes(frontier, leaves), chord_distance_to("_witness"))
        .groupBy(point_key)
        .agg(F.min(struct(distance, "_target")).alias("_best"))
        .select(point_key, "_best._target.*", "_best.distance_m")
    )


def _z_order_index() -> Column:
    """Interleave the bits of `lat` and `lon`. Parsing binary digits as base 4 inserts a zero between the bits."""
    lat_bits, lon_bits = (
        f"CAST(conv(bin(floor(({degrees} + 180) / 360 * {2**30})), 4, 10) AS BIGINT)"
        for degrees in ("lat", "lon")
    )
    return expr(f"2 * {lat_bits} + {lon_bits}")


def _hilbert_index(z_index: Column) -> Column:
    """Convert a Z-order index to a Hilbert index. The Hilbert curve is continuous, so its boxes overlap less."""

    def descend_quadrant(state: Column, shift: Column) -> Column:
        quadrant = call_function("shiftright", state.z, shift).bitwiseAND(3)
        digit, orientation = (
            lit(table)[state.turn][quadrant]
            for table in (_HILBERT_QUADRANT_ORDER, _HILBERT_TRANSITIONS)
        )
        return struct(
            *alias_columns(z=state.z, place=4 * state.place + digit, turn=orientation)
        )

    initial_state = struct(*alias_columns(z=z_index, place=expr("0L"), turn=lit(0)))
    return aggregate(expr("sequence(60, 0, -2)"), initial_state, descend_quadrant).place


def _build_box_hierarchy(locations: DataFrame, top_level: int) -> DataFrame:
    """Build the bounding boxes of all levels below the root. A box's `_witness` is its middle-ranked location."""
    bits = f"{FANOUT_BITS} * _level"
    return (
        locations.withColumns(to_cartesian())
        .selectExpr("*", f"explode(sequence(1, {top_level - 1})) AS _level")
        .withColumn("_node", expr(f"shiftright(_rank - 1, {bits})"))
        .withColumn(
            "_off_middle", expr(f"abs(_rank - shiftleft(2 * _node + 1, {bits} - 1))")
        )
        .groupBy("_level", "_node")
        .agg(
            bounding_box().alias("_box"),
            min_by(struct(*AXES), "_off_middle").alias("_witness"),
        )
        .withColumn("_parent", shiftright("_node", FANOUT_BITS))
    )


def _group_by_parent(children: DataFrame) -> DataFrame:
    """Return one row per `_parent`, with its `_children` collected into an array."""
    child = struct(*children.drop("_parent").columns)
    return children.groupBy("_parent").agg(collect_list(child).alias("_children"))


def _expand_boxes(frontier: DataFrame, children: DataFrame) -> DataFrame:
    """Join each frontier box to its `_children`, salting the boxes that many points visit."""
    frontier, row_count = stage_with_count(frontier)
    hot = find_hot_keys(frontier, ["_parent"], row_count=row_count)
    return salted_join(frontier, _group_by_parent(children), ["_parent"], hot=hot)


def _prune_children(expanded: DataFrame, min_distance: Column) -> DataFrame:
    """Tighten `_bound` to the nearest child `_witness` and return a row per child whose `min_distance` is within it."""
    squared_distance = " + ".join(
        f"pow(child._witness.{axis} - {axis}, 2)" for axis in AXES
    )
    bound = expr(
        f"least(_bound, sqrt(array_min(transform(_children, child -> {squared_distance}))))"
    )
    exploded = (
        computed_once(expanded, **to_cartesian())
        .withColumn("_bound", bound)
        .selectExpr("*", "inline(_children)")
    )
    return exploded.withColumn("_gap", min_distance).filter(_IS_WITHIN_BOUND)


def _next_frontier(expanded: DataFrame, point_key: str) -> DataFrame:
    """Prune children by each point's tightest bound and return the rest as parents for the next level."""
    min_bound = F.min("_bound").over(Window.partitionBy(point_key))
    candidates = (
        _prune_children(expanded, min_distance_to_box("_box"))
        .withColumn("_bound", min_bound)
        .filter(_IS_WITHIN_BOUND)
    )
    return candidates.selectExpr(point_key, "lat", "lon", "_bound", "_node AS _parent")
