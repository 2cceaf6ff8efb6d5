"""Spatial clustering of shrine records into duplicate clusters and dense ensembles.

These jobs count and link nearby pairs without materializing them, so the cost of a placeholder
coordinate shared by many records stays linear in its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from waystone.operators.columns import alias_expressions
from waystone.operators.components import connected_components
from waystone.operators.proximity import find_hot_cells, neighbour_groups
from waystone.operators.skew import with_group_totals
from waystone.sites.duplicates import TYPE_JOIN_KEY
from waystone.sites.shrines import SAME_SITE_RADIUS_M, filter_valid_points
from waystone.sources.scratch import staged

# Sort by creation time, oldest first and nulls last, breaking ties by `record_uid`.
_CREATION_ORDER = "struct(isnull(_createdAt), _createdAt, record_uid)"


def find_duplicate_clusters(
    shrines: DataFrame, radius_m: float = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Assign each record in a duplicate candidate pair to a cluster using connected components."""
    points = filter_valid_points(shrines).select(
        "record_uid", *TYPE_JOIN_KEY, "lat", "lon"
    )
    groups = neighbour_groups(points, points, radius_m, "record_uid", TYPE_JOIN_KEY)
    groups = staged(groups.drop("lat", "lon"))
    # Neighbour counts include the record itself, and each pair is counted in both directions.
    degrees = groups.groupBy("record_uid", *TYPE_JOIN_KEY).agg(
        *alias_expressions(partners="sum(neighbours) - 1")
    )
    edges = groups.filter("record_uid != least_neighbour").select(
        "record_uid", "least_neighbour"
    )
    clusters = connected_components(edges)
    return with_group_totals(
        degrees.filter("partners > 0").join(
            clusters.toDF("record_uid", "component"), "record_uid"
        ),
        ["component"],
        cluster_uid=F.min("record_uid"),
        cluster_size=count("record_uid"),
        cluster_pairs=expr("sum(partners) DIV 2"),
    ).select(
        "record_uid", "cluster_uid", "cluster_size", "cluster_pairs", *TYPE_JOIN_KEY
    )


def assign_surviving_uids(shrines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Map each shrine record to its `surviving_uid`: the oldest record in its cluster, or itself if unclustered.

    `shrines` must include the `_createdAt` column.
    """
    members = shrines.join(clusters, "record_uid").select(
        "record_uid", "_createdAt", "cluster_uid"
    )
    members = with_group_totals(
        members, ["cluster_uid"], oldest=expr(f"min_by(record_uid, {_CREATION_ORDER})")
    )
    records = shrines.select("record_uid").join(members, "record_uid", "left")
    return records.selectExpr(
        "record_uid", "coalesce(oldest, record_uid) AS surviving_uid"
    )


def merge_duplicate_records(shrines: DataFrame, survivors: DataFrame) -> DataFrame:
    """Merge duplicates into one row per surviving record, taking each text column's oldest non-null value.

    `shrines` must include the `_createdAt` column.
    """
    survivor_aggs = {
        name: f"max({name}) FILTER (WHERE record_uid = surviving_uid)"
        for name in (*TYPE_JOIN_KEY, "lat", "lon")
    }
    text_columns = ("place", "address", "additional_info", "year_raw")
    text_aggs = {
        name: f"min_by({name}, {_CREATION_ORDER}) FILTER (WHERE {name} IS NOT NULL)"
        for name in text_columns
    }
    return (
        shrines.join(survivors, "record_uid")
        .groupBy("surviving_uid")
        .agg(*alias_expressions(**survivor_aggs, **text_aggs, members="count(*)"))
        .selectExpr(
            "surviving_uid AS record_uid",
            *TYPE_JOIN_KEY,
            *text_columns,
            "lat",
            "lon",
            "members",
        )
    )


def find_shrine_ensembles(
    shrines: DataFrame, radius_m: float = 100, min_neighbours: int = 5
) -> DataFrame:
    """Cluster shrines of any type into dense ensembles using DBSCAN (Ester et al., 1996).

    A `core` record has at least `min_neighbours` within the radius, including itself. Connected core
    records form an ensemble, identified by their minimum key. A `border` record takes the minimum
    ensemble ID among its core neighbours. The remaining records are noise, labelled `alone`.
    """
    points = staged(filter_valid_points(shrines).select("record_uid", "lat", "lon"))
    hot_cells = find_hot_cells(points, radius_m)
    neighbour_counts = staged(
        neighbour_groups(points, points, radius_m, "record_uid", crowded=hot_cells)
        .groupBy("record_uid", "lat", "lon")
        .agg(*alias_expressions(nearby="sum(neighbours)"))
    )
    is_core = f"nearby >= {min_neighbours}"
    candidates = neighbour_counts.filter(f"nearby > 1 OR {is_core}")
    core_neighbours = neighbour_groups(
        candidates,
        neighbour_counts.filter(is_core),
        radius_m,
        "record_uid",
        crowded=hot_cells,
    )
    core_neighbours = staged(
        core_neighbours.selectExpr("record_uid", "nearby", "least_neighbour AS node")
    )
    core_components = connected_components(
        core_neighbours.filter(is_core).select("record_uid", "node")
    )
    ensembles = (
        core_neighbours.join(
            with_group_totals(
                core_components, ["component"], ensemble_uid=F.min("node")
            ),
            "node",
        )
        .groupBy("record_uid")
        .agg(*alias_expressions(ensemble_uid="min(ensemble_uid)"))
    )
    return neighbour_counts.join(ensembles, "record_uid", "left").selectExpr(
        "record_uid",
        f"CASE WHEN {is_core} THEN 'core' WHEN ensemble_uid IS NOT NULL THEN 'border' ELSE 'alone' END AS role",
        "nearby AS neighbours",
        "ensemble_uid",
    )
