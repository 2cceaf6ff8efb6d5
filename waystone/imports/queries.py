"""Run the imports and their audits on the tables in a data directory.

The data directory is never modified. Each call seeds its own scratch location from the stored tables;
use the CLI, or `RegistryImport` and `MapImport`, to persist the results.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from waystone.imports import audits, history, osm, osm_elements, osm_responses, registry
from waystone.operators.merge import deduplicate_by_key
from waystone.sites.shrines import deduplicate_osm_nodes
from waystone.sources import schemas
from waystone.sources.published import AppendLog, publish_table
from waystone.sources.scratch import new_scratch_path, staged
from waystone.sources.tables import find_table, read_table

# Default timestamp of the OSM snapshot in the data directory.
SNAPSHOT_TIME = datetime(2025, 7, 7, 3, tzinfo=UTC)


def _create_registry_import(
    spark: SparkSession, table: str, seed: str | None
) -> registry.RegistryImport:
    location = new_scratch_path(spark, table)
    return registry.RegistryImport(
        spark,
        schemas.SCHEMA_BY_TABLE[table],
        f"{location}/landing",
        f"{location}/target",
        seed,
    )


def _run_registry_sync(
    spark: SparkSession,
    data_dir: str,
    table: str,
    changes_table: str,
    *,
    first_load: bool = False,
) -> DataFrame:
    job = _create_registry_import(
        spark, table, None if first_load else find_table(spark, data_dir, table)
    )
    job.run(read_table(spark, data_dir, changes_table))
    return job.target.read()


def _create_map_import(spark: SparkSession, data_dir: str | None) -> osm.MapImport:
    location = new_scratch_path(spark, "osm_objects")
    seed_paths = (
        find_table(spark, data_dir, name)
        for name in ("osm_objects", "osm_sync_log")
        if data_dir
    )
    return osm.MapImport(
        spark,
        f"{location}/landing",
        f"{location}/target",
        f"{location}/sync_log",
        *seed_paths,
    )


def _read_objects_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "registry_objects"), read_table(
        spark, data_dir, "registry_object_changes"
    )


def _read_region_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_boxes")


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return osm_responses.parse_distinct_responses(
        read_table(spark, data_dir, "osm_responses")
    )


def objects_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import new and edited documents, and return the merged table."""
    return _run_registry_sync(
        spark, data_dir, "registry_objects", "registry_object_changes"
    )


def census_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import new and edited census pages, and return the merged table."""
    return _run_registry_sync(
        spark, data_dir, "registry_census", "registry_census_changes"
    )


def objects_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial document load, creating the table from the full change feed."""
    return _run_registry_sync(
        spark, data_dir, "registry_objects", "registry_object_changes", first_load=True
    )


def objects_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the document import for each day in the change feed, and return the run summaries."""
    job = _create_registry_import(
        spark, "registry_objects", find_table(spark, data_dir, "registry_objects")
    )
    run_log = AppendLog(
        spark, new_scratch_path(spark, "import_runs"), schemas.IMPORT_RUNS
    )
    return job.run_daily(
        read_table(spark, data_dir, "registry_object_changes"), run_log
    )


def pending_object_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the document import: return the deduplicated changes that pass the cursor filter."""
    stored, changes = _read_objects_and_changes(spark, data_dir)
    return registry.incremental_scan(
        changes, stored.schema, registry.cursor_of(stored)
    ).dropDuplicates(["change_id"])


def objects_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated document changes to a landing table with the declared schema."""
    changes = read_table(spark, data_dir, "registry_object_changes")
    return publish_table(
        registry.deduplicate_changes(changes, schemas.REGISTRY_OBJECTS),
        "objects_landing",
    )


def objects_upsert_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last delivered version of each document, ignoring the cursor, and report each row's merge outcome."""
    stored, changes = _read_objects_and_changes(spark, data_dir)
    last_delivered = deduplicate_by_key(
        registry.normalize_registry(changes, stored.schema),
        [registry.KEY_COLUMN],
        ["change_id"],
    )
    return publish_table(
        registry.merge_batch(stored, staged(last_delivered)), "registry_objects"
    )


def object_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each document with its validity period."""
    return publish_table(
        history.version_history(*_read_objects_and_changes(spark, data_dir)),
        "object_version_history",
    )


def census_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each census page with its validity period."""
    stored, changes = (
        read_table(spark, data_dir, name)
        for name in ("registry_census", "registry_census_changes")
    )
    return publish_table(
        history.version_history(stored, changes), "census_version_history"
    )


def object_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes for each document edit."""
    return history.field_changes(*_read_objects_and_changes(spark, data_dir))


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document changes that the cursor skips because they are late or have no timestamp."""
    return audits.missed_changes(*_read_objects_and_changes(spark, data_dir))


def pending_osm_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the snapshot import: return the wayside nodes edited since the logged cursor, in any region."""
    since = osm.get_sync_cursor(read_table(spark, data_dir, "osm_sync_log"))
    return osm_elements.select_nodes(read_table(spark, data_dir, "osm_elements"), since)


def osm_element_sync(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Import the nodes edited since the logged cursor from the OSM snapshot, and return the merged table."""
    job = _create_map_import(spark, data_dir)
    job.run_snapshot(
        read_table(spark, data_dir, "osm_elements"),
        _read_region_boxes(spark, data_dir),
        run_time,
    )
    return job.target.read()


def osm_first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the initial OSM load, creating the table and the sync log from the full snapshot."""
    job = _create_map_import(spark, None)
    job.run_snapshot(
        read_table(spark, data_dir, "osm_elements"),
        _read_region_boxes(spark, data_dir),
        run_time,
    )
    return job.target.read()


def _run_response_import(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    job = _create_map_import(spark, data_dir)
    responses = read_table(spark, data_dir, "osm_responses")
    summaries = job.run_responses(
        responses,
        _read_region_boxes(spark, data_dir),
        new_scratch_path(spark, "osm_reports"),
    )
    return job.target.read(), summaries


def osm_response_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the saved OSM responses run by run, and return the final table."""
    return _run_response_import(spark, data_dir)[0]


def osm_sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the saved OSM responses run by run, and return the run summaries."""
    return _run_response_import(spark, data_dir)[1]


def osm_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements of the saved OSM responses as typed rows, quarantining malformed responses."""
    parsed = staged(_read_parsed_responses(spark, data_dir))
    publish_table(osm_responses.get_unreadable_responses(parsed), "osm_quarantine")
    return osm_responses.explode_elements(parsed)


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elements received per run and active bounding box, without importing them."""
    return osm.region_counts(
        _read_parsed_responses(spark, data_dir), _read_region_boxes(spark, data_dir)
    )


def next_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's batch size and the snapshot time it would log, without running the import."""
    return osm.next_cursor(region_counts(spark, data_dir))


def tag_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each wayside node in the OSM snapshot to every region bounding box that contains it."""
    nodes = osm_elements.select_nodes(read_table(spark, data_dir, "osm_elements"))
    return osm_elements.tag_regions(nodes, _read_region_boxes(spark, data_dir))


def osm_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that differ between the stored OSM table and the snapshot."""
    boxes = _read_region_boxes(spark, data_dir)
    nodes = deduplicate_osm_nodes(read_table(spark, data_dir, "osm_objects"), boxes)
    return audits.osm_drift(nodes, read_table(spark, data_dir, "osm_elements"), boxes)


def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync status of each import. Missing tables are reported, but an unreadable table fails the job."""
    tables = (
        read_table(spark, data_dir, name) if find_table(spark, data_dir, name) else None
        for name in (
            "registry_objects",
            "registry_census",
            "osm_objects",
            "osm_sync_log",
        )
    )
    return audits.sync_status(spark, *tables)
