"""Tests for schema validation, published tables and scratch storage."""

import pytest
from pyspark.sql.functions import lit, raise_error, upper
from pyspark.sql.types import LongType

from tests.support.comparing import to_sorted_rows
from tests.support.plans import get_bytes_read
from tests.support.tables import create_df
from waystone.sources import schemas, storage
from waystone.sources.published import (
    AppendLog,
    PatchedTable,
    VersionedTable,
    open_published_table,
)
from waystone.sources.scratch import resolve_scratch_root, staged
from waystone.sources.tables import read_table, table_path

KEY_VALUE_SCHEMA = schemas.columns("key value", key=LongType())


def create_key_value_df(spark, *rows):
    return create_df(spark, "key long, value string", rows)


def test_read_fails_on_missing_column_or_type_mismatch(spark, awkward_dir, tmp_path):
    boxes_df = (
        read_table(spark, awkward_dir, "region_boxes")
        .drop("west")
        .withColumn("priority", lit("high"))
    )
    boxes_df.write.parquet(table_path(str(tmp_path), "region_boxes"))
    with pytest.raises(
        schemas.SchemaMismatchError,
        match="west should be double but is missing; priority .* int",
    ):
        read_table(spark, str(tmp_path), "region_boxes")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.create(create_key_value_df(spark, (1, "a")))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn("value", raise_error("lost").cast("string"))
        )
    assert to_sorted_rows(table.read()) == [(1, "a")]

    table.replace(table.read().withColumn("value", upper("value")))
    assert to_sorted_rows(VersionedTable(spark, str(tmp_path)).read()) == [(1, "A")]
    assert [path.rpartition("/")[2] for path in table.superseded()] == ["000001"]
    with pytest.raises(FileExistsError):
        table.create(create_key_value_df(spark))


def test_append_log_includes_seed_and_is_idempotent_per_label(spark, tmp_path):
    create_key_value_df(spark, (0, "seed")).write.parquet(f"{tmp_path}/seed")
    log = AppendLog(spark, f"{tmp_path}/log", KEY_VALUE_SCHEMA, f"{tmp_path}/seed")
    for key, label in ((1, "monday"), (2, "tuesday"), (3, "monday")):
        log.append(create_key_value_df(spark, (key, label)), label)
    assert to_sorted_rows(log.read()) == [(0, "seed"), (1, "monday"), (2, "tuesday")]
    assert to_sorted_rows(log.read(before="tuesday")) == [(0, "seed"), (1, "monday")]
    assert to_sorted_rows(
        open_published_table(spark, f"{tmp_path}/log").read()
    ) == to_sorted_rows(log.read())


def test_patches_upsert_by_key_before_and_after_snapshot(spark, tmp_path):
    table = PatchedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", max_patches=3)
    table.patch(
        create_key_value_df(spark, (1, "a"), (1, "a"), (2, "a"), (None, "a")), "a"
    )
    table.patch(create_key_value_df(spark, (1, "b"), (None, "b")), "b")
    table.patch(create_key_value_df(spark, (3, "c")), "c")
    table.patch(create_key_value_df(spark, (2, "d")), "d")
    table.patch(create_key_value_df(spark, (2, "again")), "b")
    assert [part.label for part in table.parts()] == ["a", "b", "c", "snapshot", "d"]
    assert to_sorted_rows(table.read()) == [
        (1, "b"),
        (2, "d"),
        (3, "c"),
        (None, "a"),
        (None, "b"),
    ]
    assert to_sorted_rows(table.read(before="c")) == [
        (1, "b"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
    ]
    assert to_sorted_rows(
        open_published_table(spark, str(tmp_path)).read()
    ) == to_sorted_rows(table.read())


def test_small_patches_avoid_full_table_scan_and_rewrite(measured_spark, tmp_path):
    spark = measured_spark
    spark.range(400_000).selectExpr(
        "id AS key", "sha2(string(id), 256) AS value"
    ).write.parquet(f"{tmp_path}/seed")
    table = PatchedTable(
        spark,
        f"{tmp_path}/table",
        KEY_VALUE_SCHEMA,
        "key",
        f"{tmp_path}/seed",
        max_patches=2,
    )
    for key, label in ((7, "a"), (8, "b"), (7, "c")):
        table.patch(create_key_value_df(spark, (key, label)), label)
    assert [part.label for part in table.parts()] == [
        "snapshot",
        "a",
        "b",
        "fold-2",
        "c",
        "fold-2",
    ]

    bytes_before = get_bytes_read(spark)
    values_by_key = dict(
        table.lookup(create_key_value_df(spark, (7, ""), (8, ""))).collect()
    )
    assert (
        0
        < get_bytes_read(spark) - bytes_before
        < storage.get_total_bytes(spark, f"{tmp_path}/seed") / 10
    )
    assert (values_by_key[7], values_by_key[8], table.read().count()) == (
        "c",
        "b",
        400_000,
    )


def test_expire_deletes_only_superseded_versions_written_by_same_instance(
    spark, tmp_path
):
    VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
        create_key_value_df(spark, (0, "a")), "foreign"
    )
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for label in "abc":
        table.replace(create_key_value_df(spark, (1, label)), label)
    table.expire(keep=2)
    table.expire(keep=2)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "000001_foreign",
        "000003_b",
        "000004_c",
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in staged(spark.range(3)).inputFiles()
    )


def test_scratch_root_has_no_local_fallback_on_cluster():
    assert resolve_scratch_root("hdfs:///checkpoints/", "yarn") == "hdfs:///checkpoints"
    assert resolve_scratch_root(None, "local[2]").startswith("file://")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            resolve_scratch_root(None, master)
