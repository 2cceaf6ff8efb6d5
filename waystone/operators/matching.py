"""Greedy one-to-one matching of two sets of points, nearest pairs first.

The result is equivalent to sorting all candidate pairs by rounded distance, left key and right key, and
accepting each pair whose points are both still unmatched. Points not connected by a path of candidate pairs are
independent, so neighbourhoods are processed in parallel, each as a sorted stream that Spark can spill to disk.
The number of passes does not depend on the points.

Candidate links are generated between distinct locations rather than rows, which avoids a cross join of rows with
identical coordinates. When two such hot locations are each other's best match, their rows are paired in key order
across many tasks.

The worst case is a dense cluster of distinct points on each side, close together but not overlapping. All of their
pairs must be generated and processed by the single task that handles their neighbourhood.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, nullif, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from waystone.operators.columns import alias_expressions, add_column_suffix, union_all
from waystone.operators.components import connected_components
from waystone.operators.ordering import with_sequence_numbers
from waystone.operators.proximity import join_within, with_patch
from waystone.operators.skew import (
    salted_join,
    get_shuffle_partitions,
    column_salted_join,
)
from waystone.settings import ROWS_PER_BLOCK
from waystone.sources.scratch import staged, stage_with_metrics

# Patch (grid cell) width in radii. Neighbourhoods are built from patches to avoid generating point pairs.
PATCH_RADII = 1 / 8
# Dense neighbourhoods are matched at smaller radii first, which leaves few points for the full radius.
DENSE_RADIUS_FRACTIONS = (1 / 4096, 1 / 256, 1 / 16)
PAIRS_PER_BATCH = 10_000

_SIDES = ("a", "b")
_LOCATION_COLUMNS = {side: [f"lat_{side}", f"lon_{side}"] for side in _SIDES}
_LINK_COLUMNS = [*_LOCATION_COLUMNS["a"], *_LOCATION_COLUMNS["b"], "distance_m"]
_PAIR_COLUMNS = ["key_a", "key_b", "distance_m"]

FramesBySide = dict[str, DataFrame]


def greedy_matching(left: DataFrame, right: DataFrame, radius_m: float) -> DataFrame:
    """Return the matched pairs as `key_a`, `key_b` and `distance_m`, rounded to centimetres.

    Both inputs must have a unique `key` and valid `lat` and `lon` coordinates. They are read several times,
    so they should be staged.
    """
    points, has_dense_areas = _assign_neighbourhoods({"a": left, "b": right}, radius_m)
    matches: list[DataFrame] = []
    for fraction in DENSE_RADIUS_FRACTIONS if has_dense_areas else ():
        dense_points = {
            side: df.where("is_crowded")
            for side, df in _unmatched_points(points, matches).items()
        }
        matches += _match_within_radius(dense_points, radius_m, fraction)
    return union_all(
        matches + _match_within_radius(_unmatched_points(points, matches), radius_m, 1)
    )


def _assign_neighbourhoods(
    points: FramesBySide, radius_m: float
) -> tuple[FramesBySide, bool]:
    """Return candidate points with `neighbourhood` and `is_crowded` added, and whether any neighbourhood is dense."""
    width_m = PATCH_RADII * radius_m
    points = {
        side: with_patch(df.select("key", "lat", "lon"), width_m, "patch")
        for side, df in points.items()
    }
    aggregates = alias_expressions(
        size="count(*)",
        lat="min(struct(lat, lon)).lat",
        lon="min(struct(lat, lon)).lon",
    )
    patches = [staged(df.groupBy("patch").agg(*aggregates)) for df in points.values()]
    is_dense = (
        f"size_a > {ROWS_PER_BLOCK.of(patches[0].sparkSession)} / size_b AS is_crowded"
    )
    # Pad the radius: each patch is represented by one of its points, and the others are within one diagonal of it.
    edges = join_within(*patches, radius_m + 2 * math.sqrt(3) * width_m).selectExpr(
        "patch_a", "patch_b", is_dense
    )
    edges, metrics = stage_with_metrics(edges, crowds=count_if("is_crowded"))

    components = staged(
        connected_components(edges.select("patch_a", "patch_b")).toDF(
            "patch", "neighbourhood"
        )
    )
    dense_patches = components.join(
        edges.where("is_crowded").selectExpr("patch_a AS patch", "is_crowded"), "patch"
    )
    components = components.join(
        dense_patches.drop("patch").distinct(), "neighbourhood", "left"
    )
    assigned = {
        side: staged(column_salted_join(df, components, ["patch"], "key"))
        for side, df in points.items()
    }
    return assigned, metrics["crowds"] > 0


def _unmatched_points(points: FramesBySide, matches: list[DataFrame]) -> FramesBySide:
    if not matches:
        return points
    matched_keys = {
        side: union_all(matches).selectExpr(f"key_{side} AS key") for side in _SIDES
    }
    return {
        side: df.join(matched_keys[side], "key", "left_anti")
        for side, df in points.items()
    }


def _match_within_radius(
    points: FramesBySide, radius_m: float, fraction: float
) -> list[DataFrame]:
    """Return all matched pairs within a fraction of the radius, as staged DataFrames."""
    links = _candidate_links(
        staged(_distinct_locations(points["a"])),
        staged(_distinct_locations(points["b"])),
        radius_m,
        fraction,
    )
    links, metrics = stage_with_metrics(links, deepest=F.max(least("size_a", "size_b")))
    if not metrics["deepest"]:
        return [links.select(*_PAIR_COLUMNS)]
    linked = {
        side: _points_at_linked_locations(links, df, side)
        for side, df in points.items()
    }
    guaranteed = (
        [_guaranteed_pairs(links, linked)]
        if metrics["deepest"] > ROWS_PER_BLOCK.of(links.sparkSession)
        else []
    )
    return [
        *guaranteed,
        staged(_match_sequentially(links, _unmatched_points(linked, guaranteed))),
    ]


def _distinct_locations(points: DataFrame) -> DataFrame:
    """Return each distinct location with its row count and minimum key."""
    return points.groupBy("neighbourhood", "lat", "lon").agg(
        *alias_expressions(key="min(key)", size="count(*)")
    )


def _candidate_links(
    locations_a: DataFrame, locations_b: DataFrame, radius_m: float, fraction: float
) -> DataFrame:
    """Return location pairs within a fraction of the radius. The fraction never splits ties in rounded distance."""
    search_radius_m = min(radius_m, fraction * radius_m + 0.01)
    links = join_within(locations_a, locations_b, search_radius_m, ["neighbourhood"])
    links = links.withColumn("distance_m", F.round("distance_m", 2))
    return (
        links
        if fraction == 1
        else links.where(col("distance_m") <= fraction * radius_m)
    )


def _points_at_linked_locations(
    links: DataFrame, points: DataFrame, side: str
) -> DataFrame:
    locations = links.select(*_LOCATION_COLUMNS[side]).toDF("lat", "lon").distinct()
    return staged(column_salted_join(points, locations, ["lat", "lon"], "key"))


def _guaranteed_pairs(links: DataFrame, linked: FramesBySide) -> DataFrame:
    """Stage and return the mutual best matches, which greedy matching is guaranteed to accept."""
    mutual_links = staged(_mutual_best_links(links))
    left, right = (
        _rank_eligible_rows(mutual_links, links, linked[side], side) for side in _SIDES
    )
    return staged(
        left.join(right, [*_LINK_COLUMNS, "sequence_no"]).select(*_PAIR_COLUMNS)
    )


def _mutual_best_links(links: DataFrame) -> DataFrame:
    """Return the links that rank first for both of their locations."""
    endpoints = ", ".join(
        f"named_struct('side', '{side}', 'lat', lat_{side}, 'lon', lon_{side})"
        for side in _SIDES
    )
    link = struct(
        "distance_m",
        "key_a",
        "key_b",
        "size_a",
        "size_b",
        *_LOCATION_COLUMNS["a"],
        *_LOCATION_COLUMNS["b"],
    )
    best = (
        links.withColumn("end", expr(f"explode(array({endpoints}))"))
        .groupBy("end")
        .agg(F.min(link).alias("link"))
    )
    return best.groupBy("link").count().where("count = 2").select("link.*")


def _rank_eligible_rows(
    mutual_links: DataFrame, links: DataFrame, unmatched: DataFrame, side: str
) -> DataFrame:
    """Rank by key the rows on one side of each mutual link that are guaranteed to be matched first.

    A row is eligible if its key is below every key of any other location equally far from the opposite endpoint.
    """
    join_keys = [*_LOCATION_COLUMNS["b" if side == "a" else "a"], "distance_m"]
    key = f"key_{side}"
    cutoffs = (
        salted_join(
            links.selectExpr(*join_keys, f"{key} AS rival"), mutual_links, join_keys
        )
        .groupBy(*_LINK_COLUMNS)
        .agg(F.min(nullif("rival", key)).alias("rival"))
    )
    eligible = salted_join(
        add_column_suffix(unmatched, f"_{side}"), cutoffs, _LOCATION_COLUMNS[side]
    ).where(f"rival IS NULL OR {key} < rival")
    return with_sequence_numbers(staged(eligible), _LINK_COLUMNS, [key]).select(
        *_LINK_COLUMNS, "sequence_no", key
    )


def _match_sequentially(links: DataFrame, points: FramesBySide) -> DataFrame:
    """Greedily match each neighbourhood from a sorted stream of its points (by key), then its links (by distance)."""
    location_ids = {
        side: xxhash64(*_LOCATION_COLUMNS[side]).alias(f"spot_{side}")
        for side in _SIDES
    }
    stream = links.select("neighbourhood", "distance_m", *location_ids.values())
    for side, df in points.items():
        point_rows = add_column_suffix(df, f"_{side}", ["neighbourhood"]).select(
            "neighbourhood", location_ids[side], f"key_{side}"
        )
        stream = stream.unionByName(point_rows, allowMissingColumns=True)
    schema = stream.select(*_PAIR_COLUMNS).schema
    arrow_schema = to_arrow_schema(schema)

    # Nested functions are serialised with the task, so executors do not need this package installed.
    def resolve_ties(
        candidates: dict[int, list], left: dict[int, deque], right: dict[int, deque]
    ) -> Iterator[tuple]:
        """Among equidistant links, repeatedly pair the smallest unmatched left key with its smallest right key."""
        heap = sorted((left[location_a][0], location_a) for location_a in candidates)
        while heap:
            _, location_a = heapq.heappop(heap)
            if queues := [
                right[location_b]
                for location_b in candidates[location_a]
                if right[location_b]
            ]:
                yield left[location_a].popleft(), min(
                    queues, key=itemgetter(0)
                ).popleft()
                if left[location_a]:
                    heapq.heappush(heap, (left[location_a][0], location_a))

    def match_neighbourhood(rows: Iterable[tuple]) -> Iterator[tuple]:
        left = defaultdict(deque)
        right = defaultdict(deque)
        for distance_m, tied_rows in groupby(rows, itemgetter(1)):
            candidates = defaultdict(list)
            for _, _, location_a, location_b, key_a, key_b in tied_rows:
                if location_b is None:
                    left[location_a].append(key_a)
                elif location_a is None:
                    right[location_b].append(key_b)
                elif left[location_a] and right[location_b]:
                    candidates[location_a].append(location_b)
            yield from (
                (*keys, distance_m) for keys in resolve_ties(candidates, left, right)
            )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [
                c.to_pylist() if c.null_count < len(c) else [None] * len(c)
                for c in b.columns
            ]
            for b in batches
        )
        neighbourhoods = groupby(
            chain.from_iterable(zip(*values) for values in columns), itemgetter(0)
        )
        pairs = chain.from_iterable(
            match_neighbourhood(rows) for _, rows in neighbourhoods
        )
        for batch in batched(pairs, PAIRS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch)), schema=arrow_schema)

    partitioned = stream.repartition(get_shuffle_partitions(stream), "neighbourhood")
    return partitioned.sortWithinPartitions(
        "neighbourhood", "distance_m", "key_a", "key_b"
    ).mapInArrow(match_partition, schema)
