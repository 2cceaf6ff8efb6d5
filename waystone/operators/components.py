"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
Each iteration merges every node into its hub: the node with the lowest hash among itself and its
neighbours. Cliques collapse in one iteration and paths shrink by half, so the number of iterations is
logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waystone.operators.columns import union_all
from waystone.operators.skew import find_hot_keys, salted_join
from waystone.sources.scratch import release_staged, stage_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given undirected edges as two columns of the same type.

    A component is identified by one of its nodes. Use a self-loop to include an isolated node.
    """
    edges, edge_count = stage_with_count(edges.toDF("node", "other"))
    hub_mappings: list[tuple[DataFrame, int]] = []
    while edge_count:
        hubs, node_count = stage_with_count(_assign_hubs(edges, seed=len(hub_mappings)))
        hub_mappings.append((hubs, node_count))
        contracted, edge_count = stage_with_count(
            _contract_edges(edges, edge_count, hubs)
        )
        release_staged(edges)
        edges = contracted

    components = hub_mappings.pop()[0] if hub_mappings else edges
    for hubs, node_count in reversed(hub_mappings):
        hot_keys = find_hot_keys(hubs, ["hub"], row_count=node_count)
        joined = salted_join(
            hubs, components.toDF("hub", "component"), ["hub"], "left", hot_keys
        )
        components = joined.selectExpr("node", "coalesce(component, hub)")
    return components.toDF("node", "component")


def ancestor_depths(parents: DataFrame) -> DataFrame:
    """Return each `node` and the `depth` of its longest ancestor chain, given (node, parent) edges as two columns.

    Each iteration keeps only the edges whose parent still has an edge of its own, so the data shrinks and there is
    one iteration per level. Nodes without a parent are omitted.
    """
    edges, edge_count = stage_with_count(parents.toDF("node", "parent"))
    levels = [edges.select("node").distinct()]
    while edge_count:
        previous_count = edge_count
        hot_keys = find_hot_keys(edges, ["parent"], row_count=edge_count)
        edges, edge_count = stage_with_count(
            salted_join(
                edges, levels[-1].toDF("parent"), ["parent"], "left_semi", hot_keys
            )
        )
        if edge_count == previous_count:
            raise ValueError("The parent links form a cycle")
        levels.append(edges.select("node").distinct())
    return union_all(levels).groupBy("node").count().toDF("node", "depth")


def _assign_hubs(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a hub. The endpoint of an edge with the lower hash is a candidate for both endpoints."""
    hashed = [
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS hub)"
        for endpoint in ("node", "other")
    ]
    candidates = edges.selectExpr(
        "explode(array(node, other)) AS node", f"least({', '.join(hashed)}) AS offer"
    )
    return candidates.groupBy("node").agg(expr("min(offer).hub AS hub"))


def _contract_edges(edges: DataFrame, edge_count: int, hubs: DataFrame) -> DataFrame:
    """Replace every node with its hub, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("node", "other"):
        hot_keys = find_hot_keys(edges, [endpoint], row_count=edge_count)
        relabelled = salted_join(
            relabelled, hubs.toDF(endpoint, f"{endpoint}_hub"), [endpoint], hot=hot_keys
        )
    return (
        relabelled.filter("node_hub != other_hub")
        .selectExpr(
            "least(node_hub, other_hub) AS node",
            "greatest(node_hub, other_hub) AS other",
        )
        .distinct()
    )
