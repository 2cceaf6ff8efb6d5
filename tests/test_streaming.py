"""Tests for the streaming jobs under out-of-order files, failure after a write and duplicate delivery."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import assert_same_table, to_sorted_rows, run_sql
from tests.support.plans import get_bytes_read, capture_write_plans
from tests.support.stopping import stopped_at
from tests.support.tables import create_arrow_table
from waystone.sources import storage
from waystone.sources.published import AppendLog
from waystone.sources.schemas import SCHEMA_BY_TABLE, REGISTRY_OBJECTS
from waystone.sources.tables import read_table, table_path
from waystone.streaming import activity, records, sites, sql
from waystone.streaming.feeds import read_file_stream

FEEDS = ("registry_object_changes", "registry_census_changes", "osm_responses")

EXPECTED_SQL = {
    "objects": sql.STREAMED_OBJECTS,
    "timeline": sql.STREAMED_DEATH_TIMELINE,
    "user_stats": sql.STREAMED_USER_STATS,
    "map": sql.STREAMED_MAP_TABLE,
    "worklist": sql.UNREGISTERED_NODES,
    "hourly_edits": sql.HOURLY_EDITS,
    "sessions": sql.CONTRIBUTOR_SESSIONS,
}


class StreamingHarness:
    """Write input files to feed directories and run the streaming jobs that read them."""

    def __init__(self, spark, folder, data_dir, tables):
        self.spark = spark
        self.folder = folder
        self.data_dir = data_dir
        self.tables = tables
        self.location = str(folder / "job")
        for feed in FEEDS:
            (folder / feed).mkdir()

    def deliver(self, feed, rows):
        file_index = len(list((self.folder / feed).iterdir()))
        pq.write_table(
            create_arrow_table(feed, rows), self.folder / feed / f"{file_index}.parquet"
        )

    def deliver_days(self, *days):
        for feed in FEEDS:
            self.deliver(
                feed, [row for row in self.tables[feed] if row["run_date"].day in days]
            )

    def run(self, job):
        changes_df, census_df, responses_df = (
            read_file_stream(
                self.spark, str(self.folder / feed), SCHEMA_BY_TABLE[feed], 1
            )
            for feed in FEEDS
        )
        objects_df, boxes_df = (
            read_table(self.spark, self.data_dir, name)
            for name in ("registry_objects", "region_boxes")
        )
        seed_paths = [
            table_path(self.data_dir, name)
            for name in ("registry_objects", "registry_census", "osm_objects")
        ]
        jobs = {
            "objects": lambda: records.maintain_records(
                changes_df, REGISTRY_OBJECTS, self.location, seed_paths[0]
            ),
            "timeline": lambda: records.maintain_death_timeline(
                changes_df, self.location, seed_paths[0]
            ),
            "user_stats": lambda: records.maintain_user_stats(
                changes_df, census_df, self.location, *seed_paths[:2]
            ),
            "map": lambda: sites.maintain_map_table(
                responses_df, boxes_df, self.location, seed_paths[2]
            ),
            "alerts": lambda: sites.alert_on_duplicates(
                changes_df, objects_df, self.location
            ),
            "worklist": lambda: sites.maintain_unregistered_nodes(
                responses_df, objects_df, self.location
            ),
            "hourly_edits": lambda: activity.maintain_hourly_edits(
                changes_df, self.location
            ),
            "sessions": lambda: activity.maintain_contributor_sessions(
                changes_df, self.location
            ),
        }
        return jobs[job]()


@pytest.fixture
def inbox(spark, tmp_path, awkward_dir, awkward_tables):
    return StreamingHarness(spark, tmp_path, awkward_dir, awkward_tables)


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_is_idempotent_under_batch_replay_and_duplicate_delivery(inbox, job):
    inbox.deliver_days(3)
    with stopped_at("table", "batch-0", after_writing=True):
        inbox.run(job)
    inbox.deliver_days(1, 2, 3)
    assert_same_table(
        inbox.run(job).toArrow(), run_sql(EXPECTED_SQL[job], inbox.data_dir)
    )


def test_restart_does_not_repeat_alerts(inbox):
    inbox.deliver_days(3)
    initial_alert_count = inbox.run("alerts").count()
    inbox.deliver_days(1, 2, 3)
    alerts = inbox.run("alerts").toArrow()
    assert 0 < initial_alert_count < alerts.num_rows
    assert_same_table(alerts, run_sql(sql.DUPLICATE_ALERTS, inbox.data_dir))


def test_restart_reads_only_new_files_and_quarantines_once(inbox):
    inbox.deliver_days(1, 2, 3)
    inbox.run("map")
    quarantined = to_sorted_rows(
        AppendLog(inbox.spark, f"{inbox.location}/quarantine").read(), "response_id"
    )
    (inbox.folder / "osm_responses/0.parquet").write_text(
        "damaged for the test, so that reading it again would fail"
    )
    inbox.deliver_days(1)
    assert_same_table(
        inbox.run("map").toArrow(), run_sql(sql.STREAMED_MAP_TABLE, inbox.data_dir)
    )
    assert (
        to_sorted_rows(
            AppendLog(inbox.spark, f"{inbox.location}/quarantine").read(), "response_id"
        )
        == quarantined
        != []
    )


def test_response_batch_scans_map_table_once(inbox):
    inbox.deliver_days(1, 2, 3)
    assert capture_write_plans(lambda: inbox.run("map")).count("/000001_snapshot") == 1
    assert_same_table(
        inbox.run("map").toArrow(), run_sql(sql.STREAMED_MAP_TABLE, inbox.data_dir)
    )


def test_job_fails_when_output_exists_without_checkpoint(inbox):
    AppendLog(inbox.spark, f"{inbox.location}/table").append(
        inbox.spark.range(1), "batch-0"
    )
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        inbox.run("objects")


def test_late_event_merges_adjacent_sessions_and_preserves_others(inbox):
    def write_changes(*times):
        timestamps = {
            int(time.replace(":", "")): f"2025-07-01 {time}" for time in times
        }
        record = {"_uid": "a", "CreateUserID": "u"}
        rows = [
            {"change_id": change_id, "_updatedAt": ts, **record}
            for change_id, ts in timestamps.items()
        ]
        inbox.deliver("registry_object_changes", rows)

    write_changes("08:00:00", "10:00:00", "11:00:00", "11:30:01")
    assert [row[3] for row in to_sorted_rows(inbox.run("sessions"))] == [1, 1, 1, 1]
    write_changes("10:30:00")
    assert [row[3:] for row in to_sorted_rows(inbox.run("sessions"))] == [
        (1, 1),
        (3, 1),
        (1, 1),
    ]


def test_multi_day_session_is_fully_recomputed(inbox):
    def write_changes(*half_hour_offsets):
        timestamps = {
            offset: datetime(2025, 7, 1) + timedelta(minutes=30 * offset)
            for offset in half_hour_offsets
        }
        rows = [
            {"change_id": offset, "_updatedAt": str(ts), "_uid": str(offset % 7)}
            for offset, ts in timestamps.items()
        ]
        inbox.deliver(
            "registry_object_changes", [{**row, "CreateUserID": "u"} for row in rows]
        )

    write_changes(*range(40, 50), *range(60, 200), 201)
    inbox.run("sessions")
    write_changes(200)
    assert [row[3:] for row in to_sorted_rows(inbox.run("sessions"))] == [
        (10, 7),
        (142, 7),
    ]


def test_small_batch_avoids_full_scan_of_edit_log(
    measured_spark, tmp_path, awkward_dir
):
    harness = StreamingHarness(measured_spark, tmp_path, awkward_dir, {})
    timestamp_expr = "string(TIMESTAMP_NTZ '2025-01-01 00:00:00' + id * INTERVAL 10 SECONDS) AS _updatedAt"
    history_df = measured_spark.range(60_000, numPartitions=1).selectExpr(
        "id AS change_id",
        timestamp_expr,
        "sha2(string(id), 512) AS _uid",
        "string(id % 50) AS CreateUserID",
    )
    history_df.write.parquet(str(tmp_path / "registry_object_changes"), mode="append")
    harness.run("sessions")
    change = {
        "change_id": -1,
        "_updatedAt": "2025-07-01 10:00:00",
        "_uid": "a",
        "CreateUserID": "1",
    }
    harness.deliver("registry_object_changes", [change])
    bytes_before = get_bytes_read(measured_spark)
    sessions_df = harness.run("sessions")
    assert (
        get_bytes_read(measured_spark) - bytes_before
        < storage.get_total_bytes(measured_spark, f"{harness.location}/edits") / 2
    )
    assert sessions_df.count() == 51
