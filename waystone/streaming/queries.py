"""Entry points that run each streaming job on feeds replayed from a data directory, with state in scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waystone.people.timeline import timeline_ordered
from waystone.sources.schemas import REGISTRY_OBJECTS
from waystone.sources.scratch import new_scratch_path
from waystone.sources.tables import find_table, read_table
from waystone.streaming import activity, records, sites
from waystone.streaming.feeds import replay_feed


def _replay_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_feed(spark, data_dir, "registry_object_changes")


def stream_objects_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document table after upserting all changes, including late ones."""
    location = new_scratch_path(spark, "objects")
    seed = find_table(spark, data_dir, "registry_objects")
    return records.maintain_records(
        _replay_document_changes(spark, data_dir), REGISTRY_OBJECTS, location, seed
    )


def stream_death_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the death timeline after applying all document changes."""
    location = new_scratch_path(spark, "death_timeline")
    seed = find_table(spark, data_dir, "registry_objects")
    return timeline_ordered(
        records.maintain_death_timeline(
            _replay_document_changes(spark, data_dir), location, seed
        )
    )


def stream_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributor statistics after applying all document and census changes."""
    return records.maintain_user_stats(
        _replay_document_changes(spark, data_dir),
        replay_feed(spark, data_dir, "registry_census_changes"),
        new_scratch_path(spark, "user_stats"),
        objects_seed=find_table(spark, data_dir, "registry_objects"),
        census_seed=find_table(spark, data_dir, "registry_census"),
    )


def stream_osm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OSM objects table after upserting all responses."""
    responses = replay_feed(spark, data_dir, "osm_responses")
    boxes = read_table(spark, data_dir, "region_boxes")
    location = new_scratch_path(spark, "osm_objects")
    seed = find_table(spark, data_dir, "osm_objects")
    return sites.maintain_map_table(responses, boxes, location, seed)


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming shrine record near an existing record of the same type."""
    objects = read_table(spark, data_dir, "registry_objects")
    return sites.alert_on_duplicates(
        _replay_document_changes(spark, data_dir),
        objects,
        new_scratch_path(spark, "alerts"),
    )


def stream_unregistered_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new or edited OSM shrines that are missing from the registry."""
    responses = replay_feed(spark, data_dir, "osm_responses")
    objects = read_table(spark, data_dir, "registry_objects")
    return sites.maintain_unregistered_nodes(
        responses, objects, new_scratch_path(spark, "worklist")
    )


def stream_hourly_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document changes per event-time hour."""
    return activity.maintain_hourly_edits(
        _replay_document_changes(spark, data_dir),
        new_scratch_path(spark, "hourly_edits"),
    )


def stream_contributor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize document changes by contributor."""
    return activity.maintain_contributor_sessions(
        _replay_document_changes(spark, data_dir), new_scratch_path(spark, "sessions")
    )
