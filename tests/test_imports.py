"""Test the import jobs: incremental writes, idempotency and failure recovery."""

import itertools
import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support.awkward import MALFORMED_BODIES
from tests.support.comparing import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)
from tests.support.plans import get_formatted_plan
from tests.support.stopping import stopped_at
from tests.support.tables import create_table_df, create_df
from waystone.imports import osm, osm_responses, queries, sql
from waystone.imports.osm import MapImport
from waystone.imports.registry import RegistryImport, merge_batch, normalize_registry
from waystone.sources import schemas
from waystone.sources.published import AppendLog
from waystone.sources.tables import read_table, table_path


def create_document_import(spark, base_dir, seed=None):
    return RegistryImport(
        spark,
        schemas.REGISTRY_OBJECTS,
        f"{base_dir}/landing",
        f"{base_dir}/target",
        seed,
    )


def create_map_import(spark, base_dir, data_dir=None):
    seeds = [
        table_path(data_dir, name)
        for name in ("osm_objects", "osm_sync_log")
        if data_dir
    ]
    return MapImport(
        spark, f"{base_dir}/landing", f"{base_dir}/target", f"{base_dir}/log", *seeds
    )


def create_changes_df(spark, *versions):
    rows = (
        {"change_id": change_id, "_uid": uid, "_updatedAt": updated_at}
        for change_id, (uid, updated_at) in enumerate(versions)
    )
    return create_table_df(spark, "registry_object_changes", rows)


def test_initial_incremental_and_empty_runs(spark, tmp_path):
    job = create_document_import(spark, tmp_path)
    first_run = job.run(
        create_changes_df(spark, ("a", "2025-07-01 10:00:00"), ("b", None))
    )
    assert (first_run.cursor_before, first_run.inserted) == (None, 2)
    assert (
        spark.read.parquet(job.target.parts()[0].path).schema
        == schemas.REGISTRY_OBJECTS
    )

    feed = create_changes_df(
        spark,
        ("a", "2025-07-02 10:00:00"),
        ("at the cursor", "2025-07-01 10:00:00"),
        ("unstamped", None),
    )
    second_run = job.run(feed)
    assert (second_run.inserted, second_run.updated, second_run.cursor_after) == (
        0,
        1,
        datetime(2025, 7, 2, 10),
    )
    assert to_sorted_rows(job.landing.read(), "_uid") == [("a",)]

    parts_before = job.landing.parts(), job.target.parts()
    assert job.run(feed).batch_rows == 0
    assert (job.landing.parts(), job.target.parts()) == parts_before


def test_incremental_runs_with_increasing_timestamps_match_full_load(spark, tmp_path):
    daily_batches = [
        [(uid, f"2025-07-0{day} 10:00:00") for uid in uids]
        for day, uids in enumerate(("abc", "bdd", "ade"), 1)
    ]
    daily_job = create_document_import(spark, tmp_path / "daily")
    full_load_job = create_document_import(spark, tmp_path / "at_once")
    for versions in daily_batches:
        daily_job.run(create_changes_df(spark, *versions))
    full_load_job.run(create_changes_df(spark, *itertools.chain(*daily_batches)))
    assert_same_rows(daily_job.target.read(), full_load_job.target.read())


def test_replaying_earlier_run_is_idempotent_and_returns_original_stats(
    spark, tmp_path
):
    job = create_document_import(spark, tmp_path)
    first_batch = create_changes_df(spark, ("a", "2025-07-01 10:00:00"))
    run_stats = job.run(first_batch, "2025-07-01")
    job.run(create_changes_df(spark, ("b", "2025-07-02 10:00:00")), "2025-07-02")
    assert job.run(first_batch, "2025-07-01") == run_stats
    assert (
        to_sorted_rows(job.target.read(), "_uid") == [("a",), ("b",)]
        and len(job.target.parts()) == 2
    )


def test_feed_with_missing_column_raises_schema_mismatch(spark, awkward_dir, tmp_path):
    for name, dropped_column in (
        ("registry_objects", ""),
        ("registry_object_changes", "Place"),
    ):
        read_table(spark, awkward_dir, name).drop(dropped_column).write.parquet(
            table_path(str(tmp_path), name)
        )
    with pytest.raises(schemas.SchemaMismatchError, match="Place"):
        queries.objects_upsert_changed(spark, str(tmp_path))


def test_merge_does_not_shuffle_large_target_table(
    strained_spark, awkward_dir, tmp_path
):
    job = create_document_import(
        strained_spark,
        tmp_path / "it's 100% odd",
        table_path(awkward_dir, "registry_objects"),
    )
    rows_before = job.run(
        create_changes_df(strained_spark, ("new", "2025-07-01 10:00:00"))
    ).table_rows
    plan = get_formatted_plan(merge_batch(job.target.read(), job.landing.read()))
    # Both shuffles are on the batch side: one for its keys and one for its rows.
    assert plan.count("Bucketed: true") == plan.count(") Exchange") == 2

    run_stats = job.run(
        create_changes_df(
            strained_spark,
            ("new", "2025-07-02 10:00:00"),
            ("newer", "2025-07-02 10:00:00"),
        )
    )
    assert (run_stats.inserted, run_stats.updated) == (1, 1)
    assert (
        strained_spark.read.parquet(job.target.parts()[-1].path).count()
        == rows_before + 1
    )
    assert not strained_spark.catalog.listTables(pattern="waystone*")


def test_stale_landing_table_is_not_merged(spark, tmp_path):
    job = create_document_import(spark, tmp_path)
    with stopped_at("target"):
        job.run(create_changes_df(spark, ("a", "2025-07-01 10:00:00")))
    job.run(create_changes_df(spark))
    assert job.landing.exists() and not job.target.exists()


def test_corrupt_table_is_not_treated_as_missing(spark, tmp_path):
    (tmp_path / "registry_objects.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    job = create_document_import(
        spark, tmp_path, table_path(str(tmp_path), "registry_objects")
    )
    with pytest.raises(Exception, match="(?i)parquet"):
        job.run(create_changes_df(spark, ("a", None)))
    assert not job.target.parts()
    with pytest.raises(Exception, match="(?i)parquet"):
        queries.sync_status(spark, str(tmp_path)).collect()


def test_sync_status_reports_full_load_for_missing_tables(spark, tmp_path):
    status = to_sorted_rows(queries.sync_status(spark, str(tmp_path)))
    assert status == [
        (name, None, None, "full")
        for name in ("osm_objects", "registry_census", "registry_objects")
    ]


def test_normalize_registry_converts_source_types_to_target_schema(spark):
    ddl = "_uid string, CustomDocumentTypeID int, Persons array<struct<LastName: string>>, GeoLocalization string"
    normalized = normalize_registry(
        create_df(spark, ddl, [("a", 1, [{"LastName": "Bąk"}], "x")]),
        schemas.REGISTRY_OBJECTS,
    )
    assert normalized.first().asDict() == {
        "_uid": "a",
        "Persons": '[{"LastName":"Bąk"}]',
        "CustomDocumentTypeID": "1",
    }


def test_daily_runs_resume_after_failures(spark, awkward_dir, tmp_path):
    job = create_document_import(
        spark, tmp_path, table_path(awkward_dir, "registry_objects")
    )
    feed = read_table(spark, awkward_dir, "registry_object_changes")
    run_log = AppendLog(spark, f"{tmp_path}/ledger", schemas.IMPORT_RUNS)
    for folder, day in (("ledger", "2025-07-01"), ("target", "2025-07-03")):
        with stopped_at(folder, day):
            job.run_daily(feed, run_log)
    assert_same_table(
        job.run_daily(feed, run_log).toArrow(),
        run_sql(sql.OBJECTS_DAILY_RUNS, awkward_dir),
    )
    assert job.target.labels() == job.landing.labels() == {"2025-07-01", "2025-07-03"}


def test_response_import_resumes_after_failures(
    spark, awkward_dir, awkward_tables, tmp_path
):
    job = create_map_import(spark, tmp_path, awkward_dir)
    inputs = read_table(spark, awkward_dir, "osm_responses"), read_table(
        spark, awkward_dir, "region_boxes"
    )
    with stopped_at("target", "2025-07-01"):
        job.run_responses(*inputs, str(tmp_path))
    assert not job.sync_log.parts()
    for folder, day in (("log", "2025-07-01"), ("summary", "2025-07-02")):
        with stopped_at(folder, day):
            job.run_responses(*inputs, str(tmp_path))

    summary = job.run_responses(*inputs, str(tmp_path))
    assert_same_table(summary.toArrow(), run_sql(sql.OSM_SYNC_SUMMARY, awkward_dir))
    assert_same_table(
        job.target.read().toArrow(), run_sql(sql.OSM_RESPONSE_SYNC, awkward_dir)
    )
    # The second day is empty, and the third has no snapshot time.
    assert [part.label for part in job.target.parts()] == ["2025-07-01", "2025-07-03"]
    assert [part.label for part in job.sync_log.parts()] == ["2025-07-01"]

    responses = awkward_tables["osm_responses"]
    malformed = {
        (row["response_id"], row["body"])
        for row in responses
        if row["body"] in MALFORMED_BODIES
    }
    assert to_sorted_rows(
        AppendLog(spark, f"{tmp_path}/quarantine").read(), "response_id", "body"
    ) == sorted(malformed)


def test_late_arriving_responses_match_full_load(spark, tmp_path):
    def make_response(response_id, day, *osm_ids):
        elements = [
            {"id": osm_id, "tags": {"name": f"from {response_id}"}}
            for osm_id in osm_ids
        ]
        body = json.dumps(
            {
                "osm3s": {"timestamp_osm_base": f"2025-07-0{day}T03:00:00Z"},
                "elements": elements,
            }
        )
        return {
            "response_id": response_id,
            "run_date": date(2025, 7, day),
            "voivodeship": "a",
            "body": body,
        }

    on_time = [make_response(5, 1, 1, 4, None), make_response(6, 2, 2)]
    late = [make_response(4, 1, 4), make_response(9, 1, 1, 2, 3, None)]
    boxes = create_table_df(
        spark, "region_boxes", [{"voivodeship": "a", "active": True, "priority": 1}]
    )
    job = create_map_import(spark, tmp_path)
    for batch in (on_time, late, on_time + late):
        job.run_responses(
            create_table_df(spark, "osm_responses", batch), boxes, str(tmp_path)
        )
    expected = [
        (1, "from 9"),
        (2, "from 6"),
        (3, "from 9"),
        (4, "from 5"),
        (None, "from 5"),
        (None, "from 9"),
    ]
    assert to_sorted_rows(job.target.read(), "osm_id", "name") == expected
    assert osm.get_sync_cursor(job.sync_log.read()) == datetime(
        2025, 7, 2, 3, tzinfo=UTC
    )


def test_duplicate_json_key_keeps_last_value_in_default_session(spark):
    body = (
        '{"elements": [{"id": 1, "tags": {"name": "old", "name": "new"}}, {"id": 2}]}'
    )
    responses = create_table_df(
        spark.newSession(), "osm_responses", [{"response_id": 1, "body": body}]
    )
    elements = osm_responses.explode_elements(osm_responses.parse_responses(responses))
    assert to_sorted_rows(elements, "osm_id", "name") == [(1, "new"), (2, None)]


@pytest.mark.parametrize(
    "value", ["repeat('7', 1001)", "to_json(array(repeat('x', 21000000)))"]
)
def test_valid_json_exceeding_parser_limits_raises(spark, value):
    responses = create_table_df(spark, "osm_responses", [{"response_id": 1}])
    body = expr(f"""concat('{{"id": ', response_id, ', "note": ', {value}, '}}')""")
    with pytest.raises(Exception, match="exceeds the limits of the JSON parser"):
        osm_responses.parse_responses(responses.withColumn("body", body)).select(
            "readable"
        ).collect()


def test_retry_after_failure_between_merge_and_log_is_idempotent(
    spark, awkward_dir, tmp_path
):
    job = create_map_import(spark, tmp_path, awkward_dir)
    inputs = read_table(spark, awkward_dir, "osm_elements"), read_table(
        spark, awkward_dir, "region_boxes"
    )
    with stopped_at("log"):
        job.run_snapshot(*inputs, queries.SNAPSHOT_TIME)
    merged_once = job.target.read()
    job.run_snapshot(*inputs, queries.SNAPSHOT_TIME)
    assert_same_rows(job.target.read(), merged_once)
    assert osm.get_sync_cursor(job.sync_log.read()) == queries.SNAPSHOT_TIME


def test_initial_map_load_creates_table_and_log_and_empty_run_writes_nothing(
    spark, awkward_dir, tmp_path
):
    job = create_map_import(spark, tmp_path)
    inputs = read_table(spark, awkward_dir, "osm_elements"), read_table(
        spark, awkward_dir, "region_boxes"
    )
    job.run_snapshot(*inputs, queries.SNAPSHOT_TIME)
    job.run_snapshot(*inputs, datetime(2025, 7, 8, tzinfo=UTC))
    assert [
        len(table.parts()) for table in (job.landing, job.target, job.sync_log)
    ] == [1, 1, 1]
    assert osm.get_sync_cursor(job.sync_log.read()) == queries.SNAPSHOT_TIME


def test_empty_region_has_zero_count_and_still_contributes_to_cursor(spark):
    def make_response(region, minute, elements):
        body = f'{{"osm3s":{{"timestamp_osm_base":"2025-07-01T03:0{minute}:00Z"}},"elements":{elements}}}'
        return {
            "response_id": minute,
            "run_date": date(2025, 7, 1),
            "voivodeship": region,
            "body": body,
        }

    responses = create_table_df(
        spark,
        "osm_responses",
        [make_response("a", 1, "[{}, 5, {}]"), make_response("b", 2, "[]")],
    )
    boxes = create_table_df(
        spark, "region_boxes", [{"voivodeship": name, "active": True} for name in "abc"]
    )
    counts = osm.region_counts(osm_responses.parse_responses(responses), boxes)
    assert to_sorted_rows(counts, "voivodeship", "region_rows") == [
        ("a", 2),
        ("b", 0),
        ("c", 0),
    ]
    for use_earliest, minute in ((False, 2), (True, 1)):
        assert osm.next_cursor(counts, cautious=use_earliest).select(
            F.minute("snapshot_at")
        ).first() == (minute,)
