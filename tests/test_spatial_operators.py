"""Compare the spatial operators with brute force, with and without skew handling for dense clusters."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tests.support.comparing import to_sorted_rows
from tests.support.geometry import distance_metres, generate_points
from tests.support.plans import measure_shuffle_bytes
from tests.support.tables import create_df
from waystone.operators.matching import greedy_matching
from waystone.operators.nearest import _hilbert_index, nearest_neighbour
from waystone.operators.proximity import (
    neighbour_groups,
    proximity_pairs,
    with_neighbour_flag,
)
from waystone.sources.scratch import staged

POINTS_SCHEMA = "key long, lat double, lon double"


def test_proximity_pairs_match_brute_force(any_spark):
    points = generate_points(1, 300)
    expected = sorted(
        (a[0], b[0])
        for a in points
        for b in points
        if a[0] < b[0] and distance_metres(a, b) <= 50
    )
    assert (
        to_sorted_rows(
            proximity_pairs(create_df(any_spark, POINTS_SCHEMA, points), "key", 50),
            "key_a",
            "key_b",
        )
        == expected
    )


def test_dense_cluster_pairs_are_spread_across_partitions(spark):
    point_count = 3000
    # Stage as one small file, since literal coordinates would be constant-folded out of the join keys.
    dense_df = staged(
        spark.range(point_count, numPartitions=1).selectExpr(
            "id AS key", "50D AS lat", "20D AS lon"
        )
    )
    partition_counts_df = (
        proximity_pairs(dense_df, "key", 50).groupBy(spark_partition_id()).count()
    )
    pair_count, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert pair_count == point_count * (point_count - 1) // 2
    assert max_partition_rows < 0.6 * pair_count


def test_neighbour_group_totals_match_brute_force(any_spark):
    points = generate_points(2, 150)
    targets = generate_points(3, 400)
    neighbours_by_key = {
        point[0]: [
            target[0] for target in targets if distance_metres(point, target) <= 50
        ]
        for point in points
    }
    groups_df = neighbour_groups(
        create_df(any_spark, POINTS_SCHEMA, points),
        create_df(any_spark, POINTS_SCHEMA, targets),
        50,
        "key",
    )
    totals_df = groups_df.groupBy("key").agg(
        F.sum("neighbours"), F.min("least_neighbour")
    )
    assert to_sorted_rows(totals_df) == sorted(
        (key, len(keys), min(keys)) for key, keys in neighbours_by_key.items() if keys
    )


def test_neighbour_flag_matches_brute_force(any_spark):
    points = generate_points(4, 200)
    targets = generate_points(5, 90)
    expected = sorted(
        (point[0], any(distance_metres(point, target) <= 20 for target in targets))
        for point in points * 2
    )
    duplicated_df = create_df(any_spark, POINTS_SCHEMA, points * 2)
    flagged_df = with_neighbour_flag(
        duplicated_df, create_df(any_spark, POINTS_SCHEMA, targets), 20, "is_near"
    )
    assert to_sorted_rows(flagged_df, "key", "is_near") == expected
    assert {is_near for _, is_near in expected} == {True, False}


def test_counts_dense_cluster_neighbours_without_enumerating_pairs(spark):
    point_count = 50_000
    dense_df = spark.range(point_count).selectExpr(
        "id AS key", "50 + id % 250 / 1e7D AS lat", "20 + (id DIV 250) / 1e7D AS lon"
    )
    groups_df = neighbour_groups(dense_df, dense_df, 50, "key")
    group_count, neighbour_count = groups_df.agg(
        count("key"), F.sum("neighbours")
    ).first()
    assert neighbour_count == point_count * point_count
    assert group_count <= 8 * point_count


@pytest.mark.parametrize("target_count", [1, 17, 700])
def test_nearest_neighbour_matches_brute_force(spark, target_count):
    rng = random.Random(6)
    global_points = [
        (1000 + key, rng.uniform(-90, 90), rng.uniform(-180, 180)) for key in range(60)
    ]
    points = generate_points(7, 100) + global_points
    targets = generate_points(8, target_count)
    expected = [
        (a[0], *min((round(distance_metres(a, b), 2), b[0]) for b in targets))
        for a in points
    ]
    nodes_df = create_df(spark, "node long, lat double, lon double", targets)
    nearest_df = nearest_neighbour(
        create_df(spark, POINTS_SCHEMA, points), nodes_df, "key", "node"
    )
    assert to_sorted_rows(nearest_df, "key", "distance_m", "node") == sorted(expected)


def test_pruned_bounding_boxes_are_not_shuffled(measured_spark):
    rng = random.Random(9)
    rows = [(key, rng.uniform(49, 54), rng.uniform(14, 24)) for key in range(10_000)]
    points_df, nodes_df = create_df(
        measured_spark, POINTS_SCHEMA, rows[:5000]
    ), create_df(measured_spark, POINTS_SCHEMA, rows[5000:])
    nodes_df = nodes_df.selectExpr("key AS node", "lat", "lon")
    assert measure_shuffle_bytes(
        measured_spark, lambda: nearest_neighbour(points_df, nodes_df, "key", "node")
    ) < 600 * len(rows)


def test_upper_tree_levels_shuffle_each_point_once(measured_spark):
    rng = random.Random(9)
    rows = [(key, rng.uniform(49, 54), rng.uniform(14, 24)) for key in range(25_000)]
    points_df, nodes_df = create_df(
        measured_spark, POINTS_SCHEMA, rows[5000:]
    ), create_df(measured_spark, POINTS_SCHEMA, rows[:5000])
    nodes_df = nodes_df.selectExpr("key AS node", "lat", "lon")
    assert measure_shuffle_bytes(
        measured_spark, lambda: nearest_neighbour(points_df, nodes_df, "key", "node")
    ) < 300 * len(rows)


@pytest.mark.parametrize("broadcast_levels", [2, 4])
def test_nearest_neighbour_handles_null_and_duplicate_keys(
    measured_spark, monkeypatch, broadcast_levels
):
    monkeypatch.setattr("waystone.operators.nearest.BROADCAST_LEVELS", broadcast_levels)
    edge_cases = [
        (None, 50.0, 20.0),
        (None, -90.0, 0.0),
        (500, 10.0, 10.0),
        (500, 50.1, 20.1),
        *[(501, 0.0, 180.0)] * 2,
    ]
    points = generate_points(7, 50) + edge_cases
    targets = generate_points(8, 1000)
    expected = {
        key: min(
            (round(distance_metres(a, b), 2), b[0])
            for a in points
            if a[0] == key
            for b in targets
        )
        for key, _, _ in points
    }
    nodes_df = create_df(
        measured_spark, "node long, lat double, lon double", targets * 2
    )
    actual = nearest_neighbour(
        create_df(measured_spark, POINTS_SCHEMA, points), nodes_df, "key", "node"
    ).collect()
    assert len(actual) == len(expected)
    assert {row.key: (row.distance_m, row.node) for row in actual} == expected


def test_consecutive_hilbert_indices_are_adjacent_cells(spark):
    cells = [
        (2 * int(f"{y:b}", 4) + int(f"{x:b}", 4), x, y)
        for x in range(16)
        for y in range(16)
    ]
    ordered_cells = (
        create_df(spark, "z long, x long, y long", cells)
        .orderBy(_hilbert_index(col("z")))
        .collect()
    )
    assert {
        abs(a.x - b.x) + abs(a.y - b.y)
        for a, b in zip(ordered_cells, ordered_cells[1:])
    } == {1}


def test_nearest_neighbour_handles_empty_input(spark):
    nodes_df = create_df(
        spark, "node long, lat double, lon double", generate_points(8, 1000)
    )
    points_df = staged(create_df(spark, POINTS_SCHEMA, generate_points(7, 5))).filter(
        "key < 0"
    )
    assert nearest_neighbour(points_df, nodes_df, "key", "node").isEmpty()


def reference_greedy_matching(left, right):
    candidates = sorted(
        (round(distance_metres(a, b), 2), a[0], b[0])
        for a in left
        for b in right
        if distance_metres(a, b) <= 50
    )
    matches, matched_right_keys = {}, set()
    for _, key_a, key_b in candidates:
        if key_a not in matches and key_b not in matched_right_keys:
            matches[key_a] = key_b
            matched_right_keys.add(key_b)
    return sorted(matches.items())


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (generate_points(9, 70), generate_points(10, 60)),
        # Distance ties: two locations with interleaved keys are equidistant from a third, tested on each side.
        (
            [(key, 0.0, 1e-4 if key % 3 else -1e-4) for key in range(7)],
            [(key, 0.0, 0.0) for key in range(5)],
        ),
        (
            [(key, 0.0, 0.0) for key in range(5)],
            [(key, 0.0, 1e-4 if key % 3 else -1e-4) for key in range(7)],
        ),
    ],
    ids=["scattered", "tied_left", "tied_right"],
)
def test_greedy_matching_equals_reference(any_spark, left, right):
    matched_df = greedy_matching(
        create_df(any_spark, POINTS_SCHEMA, left),
        create_df(any_spark, POINTS_SCHEMA, right),
        50,
    )
    assert to_sorted_rows(matched_df, "key_a", "key_b") == reference_greedy_matching(
        left, right
    )


def test_greedy_matching_equals_reference_for_adjacent_dense_clusters(spark):
    uniform = random.Random(11).uniform
    left, right = (
        [(key, uniform(50, 50.0001), uniform(lon, lon + 1.4e-4)) for key in range(600)]
        for lon in (20, 20.00014)
    )
    matched_df = greedy_matching(
        create_df(spark, POINTS_SCHEMA, left),
        create_df(spark, POINTS_SCHEMA, right),
        50,
    )
    assert to_sorted_rows(matched_df, "key_a", "key_b") == reference_greedy_matching(
        left, right
    )


def test_coincident_points_are_matched_in_key_order(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("id AS key", "0D AS lat", "0D AS lon")
        for size in (60_000, 40_000)
    )
    matched_df = greedy_matching(left_df, right_df, 50)
    assert matched_df.agg(count("key_a"), expr("count_if(key_a = key_b)")).first() == (
        40_000,
        40_000,
    )
