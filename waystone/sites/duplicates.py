"""Detect candidate duplicate shrine records and compute similarity features for moderator review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    expr,
    lit,
    row_number,
    try_divide,
    xxhash64,
)

from waystone.functions.parsing import first_year
from waystone.functions.text import words
from waystone.operators.columns import (
    alias_expressions,
    alias_columns,
    add_column_suffix,
)
from waystone.operators.proximity import join_within, proximity_pairs
from waystone.sites.shrines import (
    SAME_SITE_RADIUS_M,
    filter_valid_nodes,
    filter_valid_points,
)
from waystone.sources.scratch import staged

# Distance buckets for reports: inclusive upper bound (rounded distance in metres) -> label.
DISTANCE_BUCKETS = {5: "0-5m", 10: "5-10m", 25: "10-25m"}
LAST_DISTANCE_BUCKET = "25-50m"

PAIR_KEY = ["record_uid_a", "record_uid_b"]
PAIR_ORDER = ["distance_m", *PAIR_KEY]
TYPE_JOIN_KEY = ["custom_document_type_id"]
_POINT_COLUMNS = ["record_uid", *TYPE_JOIN_KEY, "lat", "lon"]


def with_distance_bucket(pairs: DataFrame) -> DataFrame:
    """Round `distance_m` to centimetres and bucket the rounded value, so 5.004 m falls in '0-5m'."""
    when_clauses = " ".join(
        f"WHEN distance_m <= {upper_bound} THEN '{label}'"
        for upper_bound, label in DISTANCE_BUCKETS.items()
    )
    rounded_pairs = pairs.withColumn("distance_m", F.round("distance_m", 2))
    return rounded_pairs.withColumn(
        "distance_bucket",
        expr(f"CASE {when_clauses} ELSE '{LAST_DISTANCE_BUCKET}' END"),
    )


def find_nearby_key_pairs(
    shrines: DataFrame, radius_m: float = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Find same-type shrine pairs within the radius, keeping only keys, type, coordinates, distance and bucket."""
    return with_distance_bucket(
        proximity_pairs(
            filter_valid_points(shrines).select(*_POINT_COLUMNS),
            "record_uid",
            radius_m,
            TYPE_JOIN_KEY,
        )
    )


def find_nearby_record_pairs(
    shrines: DataFrame, radius_m: float = SAME_SITE_RADIUS_M, *, is_staged: bool = False
) -> DataFrame:
    """Return the pairs from `find_nearby_key_pairs` with all columns of both records.

    Text columns are joined after the spatial join to avoid replicating them across grid cells. Records with valid
    coordinates are staged, so the source documents are scanned and parsed once instead of six times.
    Set `is_staged` if `shrines` is already staged.
    """
    valid_shrines = (
        filter_valid_points(shrines)
        if is_staged
        else staged(filter_valid_points(shrines))
    )
    pairs = find_nearby_key_pairs(valid_shrines, radius_m)
    attributes = valid_shrines.drop(*TYPE_JOIN_KEY, "lat", "lon")
    for suffix in ("_a", "_b"):
        pairs = pairs.join(add_column_suffix(attributes, suffix), f"record_uid{suffix}")
    return pairs


def duplicate_candidates(
    shrines: DataFrame, radius_m: float = SAME_SITE_RADIUS_M, *, is_staged: bool = False
) -> DataFrame:
    """Project `find_nearby_record_pairs` to the published schema. Matching ignores text and is not transitive."""
    return find_nearby_record_pairs(shrines, radius_m, is_staged=is_staged).selectExpr(
        *PAIR_KEY,
        *(
            f"custom_document_type_id AS custom_document_type_id_{side}"
            for side in "ab"
        ),
        *(
            f"{name}_{side}"
            for name in ("object_type", "place", "address", "additional_info")
            for side in "ab"
        ),
        *(f"year_raw_{side} AS year_{side}" for side in "ab"),
        *("lat_a", "lon_a", "lat_b", "lon_b", "distance_m", "distance_bucket"),
    )


def sort_candidates(candidates: DataFrame) -> DataFrame:
    """Sort candidate pairs by ascending distance, breaking ties by pair key."""
    return candidates.orderBy(*PAIR_ORDER)


def find_osm_duplicate_candidates(
    unique_nodes: DataFrame, radius_m: float = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Find pairs of distinct same-type OSM nodes within the radius, including cross-region pairs."""
    nodes = staged(
        filter_valid_nodes(unique_nodes).select(
            "osm_id", "historic_type", "voivodeship", "lat", "lon"
        )
    )
    return with_distance_bucket(
        proximity_pairs(nodes, "osm_id", radius_m, ["historic_type"])
    ).select(
        "osm_id_a",
        "osm_id_b",
        "historic_type",
        "voivodeship_a",
        "voivodeship_b",
        "distance_m",
        "distance_bucket",
    )


def word_jaccard_similarity(column_a: str, column_b: str) -> Column:
    """Return the Jaccard similarity of two text columns' word sets, or null if either text is null."""
    words_a = words(column_a)
    words_b = words(column_b)
    intersection = array_intersect(words_a, words_b)
    union = array_union(words_a, words_b)
    return try_divide(array_size(intersection), array_size(union))


def text_similarity_columns() -> dict[str, Column]:
    """Return the text similarity features for a pair. Each is null if either record lacks the value."""
    return {
        "same_creator": expr("CreateUserID_a = CreateUserID_b"),
        "same_year": first_year("year_raw_a") == first_year("year_raw_b"),
        "address_edits": expr(
            "CAST(levenshtein(lower(address_a), lower(address_b)) AS BIGINT)"
        ),
        "info_similarity": word_jaccard_similarity(
            "additional_info_a", "additional_info_b"
        ),
    }


def compute_duplicate_evidence(shrines: DataFrame) -> DataFrame:
    """Compute `text_similarity_columns` for each candidate pair. `shrines` must include `CreateUserID`."""
    return find_nearby_record_pairs(shrines).select(
        *PAIR_KEY, "distance_m", *alias_columns(**text_similarity_columns())
    )


def sample_duplicates_for_review(
    shrines: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of candidate pairs, stratified by type and distance bucket, with sampling weights.

    Pairs are ranked by a seeded hash of their keys, so the same data and seed always give the same sample. They
    are computed twice, for sampling and for counting, so the full set is never materialized or shuffled.
    """
    stratum_columns = [*TYPE_JOIN_KEY, "distance_bucket"]
    pairs = find_nearby_key_pairs(staged(shrines.select(*_POINT_COLUMNS))).select(
        *PAIR_KEY, *stratum_columns, "distance_m"
    )
    sampling_window = Window.partitionBy(*stratum_columns).orderBy(
        xxhash64(lit(seed), *PAIR_KEY), *PAIR_KEY
    )
    # Spark also applies the window group limit before the shuffle, so no single task receives an entire stratum.
    sampled_pairs = pairs.withColumn("draw", row_number().over(sampling_window)).filter(
        f"draw <= {per_stratum}"
    )
    return sampled_pairs.join(
        pairs.groupBy(*stratum_columns).count(), stratum_columns
    ).selectExpr(
        *pairs.columns,
        "count AS stratum_pairs",
        f"count / least(count, {per_stratum}) AS weight",
    )


def compute_duplicate_candidates_delta(
    shrines: DataFrame,
    changed_uids: DataFrame,
    changed_shrines: DataFrame,
    radius_m: float = SAME_SITE_RADIUS_M,
) -> DataFrame:
    """Return the candidate pairs changed by an import, labelled `new`, `resolved` or `moved`.

    `shrines` holds the shrine records before the import, `changed_uids` holds the `record_uid` of every
    upserted document, and `changed_shrines` holds the shrine records among those documents.
    The spatial join only searches around records whose coordinates or type changed, since no other pair can differ.
    """
    existing_shrines = filter_valid_points(shrines).join(
        changed_uids.selectExpr("record_uid", "true AS changed"), "record_uid", "left"
    )
    versions = existing_shrines.selectExpr(
        *_POINT_COLUMNS, "true AS before", "changed IS NULL AS after"
    ).unionByName(
        filter_valid_points(changed_shrines).selectExpr(
            *_POINT_COLUMNS, "false AS before", "true AS after"
        )
    )
    points = staged(
        versions.groupBy(*_POINT_COLUMNS).agg(
            *alias_expressions(before="bool_or(before)", after="bool_or(after)")
        )
    )
    distances = (
        join_within(points.filter("before != after"), points, radius_m, TYPE_JOIN_KEY)
        .filter("record_uid_a != record_uid_b")
        .groupBy(
            *alias_expressions(
                low="least(record_uid_a, record_uid_b)",
                high="greatest(record_uid_a, record_uid_b)",
            )
        )
        .agg(
            *alias_expressions(
                distance_before_m="round(min(distance_m) FILTER (WHERE before_a AND before_b), 2)",
                distance_after_m="round(min(distance_m) FILTER (WHERE after_a AND after_b), 2)",
            )
        )
    )
    return distances.filter(
        "distance_before_m IS DISTINCT FROM distance_after_m"
    ).selectExpr(
        "low AS record_uid_a",
        "high AS record_uid_b",
        "CASE WHEN distance_before_m IS NULL THEN 'new' WHEN distance_after_m IS NULL THEN 'resolved'"
        " ELSE 'moved' END AS pair_change",
        "distance_before_m",
        "distance_after_m",
    )
