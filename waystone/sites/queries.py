"""Entry points for the shrine and map queries. Each reads its input tables from a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from waystone.imports.registry import get_effective_changes
from waystone.sites import (
    clusters,
    coverage,
    duplicates,
    gazetteer,
    pins,
    report,
    shrines,
)
from waystone.sources.published import publish_table, publish_view
from waystone.sources.scratch import new_scratch_path, staged
from waystone.sources.tables import read_table


def _read_shrines(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return shrines.shrine_records(
        read_table(spark, data_dir, "registry_objects"), *extra_columns
    )


def _read_osm_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return shrines.osm_typed(read_table(spark, data_dir, "osm_objects"))


def _read_unique_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shrines.deduplicate_osm_nodes(
        _read_osm_objects(spark, data_dir), read_table(spark, data_dir, "region_boxes")
    )


def _load_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    return pins.map_layer(
        _read_osm_objects(spark, data_dir), _read_shrines(spark, data_dir)
    )


def _publish_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(
        duplicates.duplicate_candidates(_read_shrines(spark, data_dir)),
        "duplicate_candidates",
    )


def shrine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of the registry's shrines and crosses, cleaned and typed."""
    return publish_view(_read_shrines(spark, data_dir), "shrine_records")


def located_shrines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shrine records with valid coordinates, as used in spatial joins."""
    return shrines.filter_valid_points(_read_shrines(spark, data_dir))


def osm_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a typed view of the stored OSM objects."""
    return publish_view(_read_osm_objects(spark, data_dir), "osm_typed")


def osm_unique_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the OSM table, deduplicated to one row per node."""
    return publish_table(_read_unique_nodes(spark, data_dir), "osm_unique_nodes")


def osm_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OSM pins as a separate layer."""
    return pins.build_osm_pins(_read_osm_objects(spark, data_dir))


def registry_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry pins as a separate layer."""
    return pins.build_registry_pins(_read_shrines(spark, data_dir))


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the OSM and registry pins with their tooltips."""
    return publish_table(_load_pins(spark, data_dir), "map_layer")


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the map layer into a tile pyramid."""
    return pins.count_pins_by_tile(_load_pins(spark, data_dir))


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pairs of same-type shrine records within 50 metres of each other."""
    return duplicates.sort_candidates(_publish_candidates(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the candidate pairs, then use them to publish today's moderator report."""
    location = new_scratch_path(spark, "duplicate_report")
    return report.publish_duplicate_report(
        _publish_candidates(spark, data_dir), location, datetime.now(UTC).date()
    )


def duplicate_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text similarity features for each candidate pair."""
    return duplicates.compute_duplicate_evidence(
        _read_shrines(spark, data_dir, "CreateUserID")
    )


def duplicate_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of the candidate pairs, for when there are too many to review."""
    return duplicates.sample_duplicates_for_review(_read_shrines(spark, data_dir))


def duplicate_candidates_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs that importing the pending document changes would add, resolve or move."""
    existing_objects = read_table(spark, data_dir, "registry_objects")
    pending_changes = read_table(spark, data_dir, "registry_object_changes")
    effective_changes = staged(
        get_effective_changes(existing_objects, pending_changes, shrines.SOURCE_COLUMNS)
    )
    return duplicates.compute_duplicate_candidates_delta(
        shrines.shrine_records(existing_objects),
        effective_changes.selectExpr("_uid AS record_uid"),
        shrines.shrine_records(effective_changes),
    )


def osm_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of same-type OSM nodes within 50 metres of each other."""
    return duplicates.find_osm_duplicate_candidates(_read_unique_nodes(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group candidate pairs into connected components, so that each site is reviewed once."""
    return clusters.find_duplicate_clusters(_read_shrines(spark, data_dir))


def duplicate_merged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the record-to-survivor UID mapping and return the proposed deduplicated shrine records."""
    records = _read_shrines(spark, data_dir, "_createdAt")
    survivor_mapping = clusters.assign_surviving_uids(
        records, clusters.find_duplicate_clusters(records)
    )
    return clusters.merge_duplicate_records(
        records, publish_table(survivor_mapping, "surviving_uids")
    )


def shrine_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of shrines, such as Stations of the Cross."""
    return clusters.find_shrine_ensembles(_read_shrines(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shrines that are present in one source but missing from the other."""
    return coverage.find_coverage_gaps(_load_pins(spark, data_dir))


def coverage_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's coverage per grid cell."""
    return coverage.compute_coverage_by_cell(_load_pins(spark, data_dir))


def nearest_osm_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest OSM node for each registry shrine."""
    return coverage.find_nearest_osm_node(
        _read_shrines(spark, data_dir), _read_unique_nodes(spark, data_dir)
    )


def conflated_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflate registry shrines and OSM nodes into a single dataset using one-to-one matching."""
    return coverage.conflate_sites(
        _read_shrines(spark, data_dir), _read_unique_nodes(spark, data_dir)
    )


def place_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places in documents and census pages with their most frequent spelling and median position."""
    objects = read_table(spark, data_dir, "registry_objects")
    return gazetteer.build_place_gazetteer(
        objects, read_table(spark, data_dir, "registry_census")
    )
