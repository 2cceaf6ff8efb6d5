"""Cluster shrines missing from the registry into compact volunteer survey zones using k-means."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, get, lit

from waystone.operators.columns import alias_expressions
from waystone.sources.scratch import stage_with_metrics

# Length of a degree of longitude relative to a degree of latitude in the mapped region.
LON_SCALE = 0.64
# Clustering has converged when at most this fraction of points is closer to another zone's centroid.
MAX_REASSIGNED_FRACTION = 0.005
POINTS_PER_TASK = 250_000

Centre = tuple[float, float]


def survey_zones(gaps: DataFrame, num_zones: int = 12) -> DataFrame:
    """Assign a `zone_id` and zone centroid to each distinct OSM point from `find_coverage_gaps`.

    Zones are never empty, so there are `num_zones` of them unless there are fewer points. Results are deterministic.
    """
    points, metrics = stage_with_metrics(
        gaps.filter("pin_source = 'osm'").select("lat", "lon").distinct(),
        size=count("lat"),
        extent=expr(
            f"greatest(max(lat) - min(lat), {LON_SCALE}D * (max(lon) - min(lon)))"
        ),
    )
    if not metrics["size"]:
        return points.selectExpr(
            "*", "0 AS zone_id", "lat AS centre_lat", "lon AS centre_lon"
        )
    if metrics["size"] <= num_zones:
        centres = [tuple(point) for point in points.collect()]
    else:
        centres = _fit_centres(points, num_zones, **metrics)
    centres, centroids = _refine_centres(
        points, sorted(centres), min(num_zones, metrics["size"])
    )
    return points.withColumn(
        "zone_id", _nearest_centre(centres)["zone_id"]
    ).withColumns(
        {
            "centre_lat": get(lit([lat for lat, _ in centroids]), "zone_id"),
            "centre_lon": get(lit([lon for _, lon in centroids]), "zone_id"),
        }
    )


def _fit_centres(
    points: DataFrame, num_zones: int, size: int, extent: float
) -> list[Centre]:
    # Spark's k-means initialization depends on partitioning and row order, so make both deterministic.
    sorted_df = points.repartition(
        math.ceil(size / POINTS_PER_TASK), "lat", "lon"
    ).sortWithinPartitions("lat", "lon")
    features_df = sorted_df.select(
        array_to_vector(expr(f"array(lat, {LON_SCALE}D * lon)")).alias("features")
    )
    model = KMeans(k=num_zones, seed=1, maxIter=100, tol=extent / 1000).fit(features_df)
    return [
        (float(lat), float(scaled_lon) / LON_SCALE)
        for lat, scaled_lon in model.clusterCenters()
    ]


def _nearest_centre(centres: Sequence[Centre]) -> Column:
    """Return a struct with the nearest centre's squared distance (`squared`) and `zone_id`."""
    distance_exprs = (
        f"struct(pow(lat - {lat}D, 2) + pow({LON_SCALE}D * (lon - {lon}D), 2) AS squared, {zone_id} AS zone_id)"
        for zone_id, (lat, lon) in enumerate(centres)
    )
    return expr(f"array_min(array({', '.join(distance_exprs)}))")


def _refine_centres(
    points: DataFrame, centres: list[Centre], num_zones: int
) -> tuple[list[Centre], list[Centre]]:
    """Run Lloyd iterations until `num_zones` non-empty zones converge, and return their centres and centroids.

    The initial fit usually passes on the first iteration. If it has too few centres or an empty cluster, the point
    farthest from its centre seeds a new zone. Each iteration lowers the sum of squares, so the loop terminates.
    """
    while True:
        assigned_df = points.withColumn("nearest", _nearest_centre(centres))
        agg_exprs = alias_expressions(
            lat="avg(lat)",
            lon="avg(lon)",
            size="count(*)",
            worst="max((nearest.squared, lat, lon))",
        )
        zone_stats = sorted(
            assigned_df.groupBy("nearest.zone_id").agg(*agg_exprs).collect()
        )
        centroids = [(zone.lat, zone.lon) for zone in zone_stats]
        if len(zone_stats) < num_zones:
            farthest_point = max(zone.worst for zone in zone_stats)
            centroids.append((farthest_point.lat, farthest_point.lon))
        else:
            num_reassigned = assigned_df.filter(
                col("nearest.zone_id") != _nearest_centre(centroids)["zone_id"]
            ).count()
            if num_reassigned <= MAX_REASSIGNED_FRACTION * sum(
                zone.size for zone in zone_stats
            ):
                return centres, centroids
        centres = centroids
