"""Tests for the model build, nightly refresh and CLI."""

from datetime import date

import pytest

from tests.support.comparing import assert_same_table, to_sorted_rows, run_sql
from tests.support.stopping import stopped_at
from waystone import cli
from waystone.concurrency import run_pipelined
from waystone.imports.queries import sync_status
from waystone.imports.sql import CENSUS_SYNC, OSM_FIRST_LOAD
from waystone.plans import queries, sql
from waystone.plans.nightly import run_nightly_refresh
from waystone.sources.published import AppendLog, VersionedTable
from waystone.sources.schemas import SchemaMismatchError
from waystone.sources.tables import read_table, table_path


def versions(spark, location):
    return len(VersionedTable(spark, str(location)).parts())


def test_failed_model_keeps_previous_version_and_skips_only_downstream_models(
    spark, awkward_dir, tmp_path
):
    row_counts = {
        row.model: row.row_count
        for row in queries.model_build(spark, awkward_dir, str(tmp_path)).collect()
    }
    for view in ("osm_typed", "shrine_records", "death_periods"):
        assert spark.sql(f"SELECT count(*) FROM {view}").first()[0] == row_counts[view]

    with stopped_at("persons_table"):
        queries.model_build(spark, awkward_dir, str(tmp_path))
    assert (
        VersionedTable(spark, f"{tmp_path}/staging/persons_table").read().count()
        == row_counts["persons_table"]
    )
    assert versions(spark, tmp_path / "marts/death_timeline") == 1
    assert versions(spark, tmp_path / "marts/map_layer") == 2


def test_build_fails_on_missing_source_column(spark, awkward_dir, tmp_path):
    objects_df = read_table(spark, awkward_dir, "registry_objects")
    objects_df.drop("Persons").write.parquet(
        table_path(str(tmp_path), "registry_objects")
    )
    with pytest.raises(SchemaMismatchError, match="Persons"):
        queries.model_build(spark, str(tmp_path))


def test_interrupted_nightly_refresh_resumes_without_reapplying_batches(
    spark, awkward_dir, tmp_path
):
    refresh_args = (spark, awkward_dir, str(tmp_path), date(2025, 7, 3))
    with stopped_at("raw/osm_objects", "2025-07-03", after_writing=True):
        run_nightly_refresh(*refresh_args)
    assert not (tmp_path / "marts").exists()
    assert_same_table(
        run_nightly_refresh(*refresh_args).toArrow(),
        run_sql(sql.NIGHTLY_REFRESH, awkward_dir),
    )
    assert versions(spark, tmp_path / "raw/registry_objects") == 1
    assert versions(spark, tmp_path / "reports/osm_sync/summary") == 3

    row_counts = {
        row.table_name: row.row_count
        for row in sync_status(spark, f"{tmp_path}/raw").collect()
    }
    assert row_counts["registry_census"] == run_sql(CENSUS_SYNC, awkward_dir).num_rows


def test_pipelined_steps_preserve_order_and_stop_on_failure(spark):
    processed = {"first": [], "second": []}

    def second_step(item):
        processed["second"].append(1 / item)

    with pytest.raises(ZeroDivisionError):
        run_pipelined(spark, [1, 2, 0, 4, 5], processed["first"].append, second_step)
    assert processed == {"first": [1, 2, 0, 4], "second": [1, 0.5]}


def run_command(spark, command):
    args = cli.build_parser().parse_args(command.split())
    args.run(spark, args)


def test_cli_imports_feed_and_snapshot(spark, awkward_dir, tmp_path):
    run_command(
        spark,
        f"import-feed registry_census --source {awkward_dir}/registry_census_changes.parquet"
        f" --seed {awkward_dir}/registry_census.parquet --landing {tmp_path}/landed --target {tmp_path}/census",
    )
    assert_same_table(
        VersionedTable(spark, f"{tmp_path}/census").read().toArrow(),
        run_sql(CENSUS_SYNC, awkward_dir),
    )
    run_command(
        spark,
        f"import-snapshot --source {awkward_dir}/osm_elements.parquet --boxes {awkward_dir}/region_boxes.parquet"
        f" --landing {tmp_path}/batch --target {tmp_path}/map --log {tmp_path}/log --run-time 2025-07-07T05:00+02:00",
    )
    assert_same_table(
        VersionedTable(spark, f"{tmp_path}/map").read().toArrow(),
        run_sql(OSM_FIRST_LOAD, awkward_dir),
    )


def test_cli_imports_daily_batches(spark, awkward_dir, tmp_path):
    run_command(
        spark,
        f"import-feed registry_objects --source {awkward_dir}/registry_object_changes.parquet"
        f" --landing {tmp_path}/landed --target {tmp_path}/objects --ledger {tmp_path}/ledger",
    )
    run_command(
        spark,
        f"import-responses --source {awkward_dir}/osm_responses.parquet --boxes {awkward_dir}/region_boxes.parquet"
        f" --landing {tmp_path}/batch --target {tmp_path}/map --log {tmp_path}/log --reports {tmp_path}",
    )
    assert versions(spark, tmp_path / "ledger") == 3
    sync_modes_df = (
        AppendLog(spark, f"{tmp_path}/summary")
        .read()
        .select("run_date", "sync_mode")
        .distinct()
    )
    assert [mode for _, mode in to_sorted_rows(sync_modes_df)] == [
        "full",
        "incremental",
        "incremental",
    ]


def test_cli_builds_models_and_duplicate_report(spark, empty_dir, tmp_path):
    run_command(spark, f"build-models --data {empty_dir} --output {tmp_path}")
    candidates_path = f"{tmp_path}/marts/duplicate_candidates"
    run_command(
        spark,
        f"report-duplicates --candidates {candidates_path} --output {tmp_path} --run-date 2025-07-07",
    )
    assert to_sorted_rows(VersionedTable(spark, f"{tmp_path}/header").read()) == [
        (date(2025, 7, 7), 0)
    ]


def test_cli_writes_query_result(spark, awkward_dir, tmp_path):
    run_command(spark, f"query sync_status --data {awkward_dir} --output {tmp_path}")
    assert VersionedTable(spark, f"{tmp_path}/sync_status").read().count() == 3
