"""Tests for warehouse catalog registration and table version retention."""

import json
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)
from tests.support.plans import (
    get_bytes_read,
    measure_shuffle_bytes,
    capture_write_plans,
)
from tests.support.stopping import stopped_at
from tests.support.tables import create_arrow_table, create_table_df
from waystone import cli
from waystone.imports.sql import OBJECTS_DAILY_RUNS
from waystone.people.mentions import persons_table
from waystone.people.timeline import death_periods
from waystone.plans.catalog import FEEDS
from waystone.plans.models import build_models
from waystone.plans.retention import ImportWithRetention
from waystone.settings import BLOOM_FILTER_MIN_ROWS
from waystone.sites.duplicates import duplicate_candidates
from waystone.sites.pins import map_layer
from waystone.sites.shrines import osm_typed, shrine_records
from waystone.sources import catalog, storage
from waystone.sources.published import VersionedTable
from waystone.sources.scratch import staged
from waystone.sources.tables import read_table, table_path
from waystone.streaming.sql import STREAMED_DEATH_TIMELINE, STREAMED_OBJECTS


def test_republished_warehouse_is_queryable_from_new_session(
    spark, awkward_dir, awkward_tables, tmp_path
):
    command = f"publish-catalog --feeds {tmp_path} --data {awkward_dir} --warehouse {tmp_path}/warehouse --prefix tested"
    args = cli.build_parser().parse_args(command.split())
    for days in ({3}, {1, 2}):
        for feed in FEEDS.values():
            (tmp_path / feed).mkdir(exist_ok=True)
            rows = [row for row in awkward_tables[feed] if row["run_date"].day in days]
            pq.write_table(
                create_arrow_table(feed, rows), tmp_path / feed / f"{min(days)}.parquet"
            )
        args.run(spark, args)

    read_catalog_table = spark.newSession().table
    expected_objects = run_sql(STREAMED_OBJECTS, awkward_dir)
    assert_same_table(
        read_catalog_table("tested_raw.registry_objects").toArrow(), expected_objects
    )
    assert_same_table(
        read_catalog_table("tested_marts.death_timeline").toArrow(),
        run_sql(STREAMED_DEATH_TIMELINE, awkward_dir),
    )
    assert_same_rows(
        read_catalog_table("tested_staging.shrine_records"),
        shrine_records(read_catalog_table("tested_raw.registry_objects")),
    )
    assert_same_rows(
        read_catalog_table("tested_staging.osm_typed"),
        osm_typed(read_catalog_table("tested_raw.osm_objects")),
    )
    assert_same_rows(
        read_catalog_table("tested_intermediate.death_periods"),
        death_periods(read_catalog_table("tested_staging.persons_table")),
    )

    data_dictionary = (
        VersionedTable(spark, f"{tmp_path}/warehouse/reports/data_dictionary")
        .read()
        .collect()
    )
    materializations = {
        row.relation_name: row.materialization for row in data_dictionary
    }
    assert sorted(materializations.values()) == ["table"] * 9 + ["view"] * 3
    assert sorted(
        row[1:] for row in data_dictionary if row.relation_name == "registry_objects"
    ) == sorted(
        (
            name,
            "raw",
            "table",
            position,
            len(expected_objects),
            expected_objects[name].null_count,
        )
        for position, name in enumerate(expected_objects.column_names)
    )


def test_build_models_parses_shrines_once_and_retains_invalid_records(spark, tmp_path):
    # Synthetic data: a null key, a duplicate key, and out-of-range, unparseable or missing coordinates.
    latitudes = [
        ("a", "50"),
        ("b", "50"),
        ("b", "50"),
        (None, "50"),
        ("c", "95"),
        ("d", "95"),
        ("e", "?"),
        ("f", None),
    ]
    rows = [
        {"_uid": uid, "CustomDocumentTypeID": "1", "GeoLat": lat, "GeoLon": "20"}
        for uid, lat in latitudes
    ]
    objects = staged(create_table_df(spark, "registry_objects", rows))
    census, nodes = (
        create_table_df(spark, name, []) for name in ("registry_census", "osm_objects")
    )
    models = {}
    plans = capture_write_plans(
        lambda: models.update(build_models(objects, census, nodes, str(tmp_path)))
    )
    assert_same_rows(
        models["map_layer"].rows, map_layer(osm_typed(nodes), shrine_records(objects))
    )
    assert_same_rows(
        models["duplicate_candidates"].rows,
        duplicate_candidates(shrine_records(objects)),
    )
    assert set(
        to_sorted_rows(
            models["duplicate_candidates"].rows, "record_uid_a", "record_uid_b"
        )
    ) == {("a", "b")}
    assert models["shrine_records"].rows.count() == len(rows)
    assert plans.count("AdditionalInfo:string") == 1


def test_register_view_does_not_replace_unowned_entry(spark):
    spark.sql("CREATE VIEW default.theirs AS SELECT 1 AS answer")
    with pytest.raises(catalog.CatalogOwnershipError):
        catalog.register_view(spark, "default.theirs", "SELECT 2 AS answer")
    assert spark.table("default.theirs").first().answer == 1


def test_version_expiry_survives_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    changes = read_table(spark, awkward_dir, "registry_object_changes")
    seed_path = table_path(awkward_dir, "registry_objects")
    job = ImportWithRetention(spark, str(tmp_path), seed=seed_path)
    with stopped_at("persons_table", "2025-07-03"):
        job.run(changes)
    versions = job.run(changes)

    first_date = date(2025, 7, 1)
    last_date = date(2025, 7, 3)
    version_statuses = (first_date, "expired", last_date), (last_date, "kept", None)
    expected = [
        (name, *status) for name in sorted(job.tables) for status in version_statuses
    ]
    assert (
        to_sorted_rows(versions, "table_name", "run_date", "status", "expired_on")
        == expected
    )
    assert all(
        [path.name for path in (tmp_path / name).iterdir()] == ["000002_2025-07-03"]
        for name in job.tables
    )
    row_counts = {
        (row.table_name, row.run_date): row.row_count for row in versions.collect()
    }
    for run in run_sql(
        f"FROM ({OBJECTS_DAILY_RUNS}) WHERE batch_rows > 0", awkward_dir
    ).to_pylist():
        assert row_counts["landing", run["run_date"]] == run["batch_rows"]
        assert row_counts["registry_objects", run["run_date"]] == run["table_rows"]
    assert_same_rows(job.persons.read(), persons_table(job.importer.target.read()))
    assert_same_rows(
        ImportWithRetention(spark, str(tmp_path), seed=seed_path).run(changes), versions
    )


def test_small_batch_does_not_shuffle_target_tables(measured_spark, tmp_path):
    # Use random synthetic surnames so the data is incompressible.
    rng = random.Random(1)
    payloads = [
        json.dumps([{"LastName": rng.randbytes(200).hex()}]) for _ in range(2000)
    ]
    seed_rows = [
        {"_uid": f"d{n}", "_updatedAt": datetime(2025, 1, 1), "Persons": payload}
        for n, payload in enumerate(payloads)
    ]
    seed_path = str(tmp_path / "seed")
    create_table_df(measured_spark, "registry_objects", seed_rows).write.parquet(
        seed_path
    )
    changes = [
        {
            "_uid": uid,
            "run_date": date(2025, 7, day),
            "_updatedAt": f"2025-07-0{day} 01:00:00",
            "Persons": payloads[0],
        }
        for day in (1, 2)
        for uid in (f"d{day}", f"new{day}")
    ]
    measured_spark.conf.set(BLOOM_FILTER_MIN_ROWS.key, 1000)
    job = ImportWithRetention(measured_spark, str(tmp_path / "kept"), seed=seed_path)
    shuffle_bytes = measure_shuffle_bytes(
        job.spark,
        lambda: job.run(create_table_df(job.spark, "registry_object_changes", changes)),
    )
    assert shuffle_bytes < sum(map(len, payloads)) / 10
    expected = {row["_uid"]: row["Persons"] for row in seed_rows + changes}
    assert to_sorted_rows(job.importer.target.read(), "_uid", "Persons") == sorted(
        expected.items()
    )
    assert_same_rows(job.persons.read(), persons_table(job.importer.target.read()))


def make_document(uid, surname, updated_at=datetime(2025, 1, 1)):
    return {
        "_uid": uid,
        "_updatedAt": updated_at,
        "Persons": surname and json.dumps([{"LastName": surname}]),
    }


def make_change(uid, surname, day):
    return make_document(uid, surname, f"2025-07-0{day} 01:00:00") | {
        "run_date": date(2025, 7, day)
    }


def test_incremental_run_scans_documents_twice_and_persons_once(
    measured_spark, tmp_path
):
    # Use random synthetic surnames so the data is incompressible.
    rng = random.Random(2)
    seed_rows = [make_document(f"d{n}", rng.randbytes(1000).hex()) for n in range(4000)]
    seed_path = str(tmp_path / "seed")
    create_table_df(measured_spark, "registry_objects", seed_rows).write.parquet(
        seed_path
    )
    measured_spark.conf.set(BLOOM_FILTER_MIN_ROWS.key, 1000)
    job = ImportWithRetention(measured_spark, str(tmp_path / "kept"), seed=seed_path)
    job.run(
        create_table_df(
            job.spark, "registry_object_changes", [make_change("d1", "Nowak", 1)]
        )
    )
    documents_bytes, persons_bytes = (
        storage.get_total_bytes(job.spark, table.location)
        for table in (job.importer.target, job.persons)
    )

    bytes_read_before = get_bytes_read(job.spark)
    job.run(
        create_table_df(
            job.spark, "registry_object_changes", [make_change("d2", "Kowal", 2)]
        )
    )
    assert get_bytes_read(job.spark) - bytes_read_before < 1.25 * (
        2 * documents_bytes + persons_bytes
    )


@pytest.mark.parametrize("rows_to_sift", [10, 10_000])
def test_retention_import_handles_null_keys_duplicate_keys_and_null_timestamps(
    measured_spark, tmp_path, rows_to_sift
):
    # All documents are synthetic. Some of the unchanged rows are Bloom filter false positives.
    unchanged_rows = [(f"d{n}", f"Name{n}") for n in range(3000)]
    edge_cases = [
        (None, "Keyless"),
        ("twice", "One"),
        ("twice", "Two"),
        ("emptied", "Gone"),
        ("blank", None),
    ]
    seed_rows = [
        *(make_document(*row) for row in unchanged_rows + edge_cases),
        make_document("unstamped", "Stays", None),
    ]
    seed_path = str(tmp_path / "seed")
    create_table_df(measured_spark, "registry_objects", seed_rows).write.parquet(
        seed_path
    )
    second_batch = {
        None: "Late",
        "twice": "Both",
        "emptied": None,
        "blank": "Filled",
        "unstamped": "Ignored",
    }
    changes = [
        make_change("new", "Added", 1),
        *(make_change(uid, surname, 2) for uid, surname in second_batch.items()),
    ]
    changes.append(make_change("d0", "Skipped", 2) | {"run_date": date(2025, 7, 3)})
    measured_spark.conf.set(BLOOM_FILTER_MIN_ROWS.key, rows_to_sift)
    job = ImportWithRetention(measured_spark, str(tmp_path / "kept"), seed=seed_path)
    versions = job.run(create_table_df(job.spark, "registry_object_changes", changes))

    expected = [
        *unchanged_rows,
        *[("twice", "Both")] * 2,
        ("blank", "Filled"),
        ("unstamped", "Stays"),
        ("new", "Added"),
    ]
    assert to_sorted_rows(
        job.persons.read().filter("record_uid IS NOT NULL"), "record_uid", "last_name"
    ) == sorted(expected)
    assert to_sorted_rows(
        job.persons.read().filter("record_uid IS NULL"), "record_uid", "last_name"
    ) == [(None, "Keyless")]
    # A batch row is counted once per matching target row, so the duplicate key counts twice.
    expected_counts = {
        "landing": len(second_batch) + 1,
        "persons_table": len(expected) + 1,
        "registry_objects": len(seed_rows) + 2,
    }
    assert (
        dict(
            to_sorted_rows(
                versions.filter("status = 'kept'"), "table_name", "row_count"
            )
        )
        == expected_counts
    )
