"""Import OpenStreetMap (OSM) nodes into the stored OSM table from a snapshot or saved API responses.

The cursor is stored in an append-only sync log and written only after the merge. A failure between
the two steps reprocesses a batch but never skips one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, now, unix_micros

from waystone.concurrency import run_pipelined, run_concurrently
from waystone.imports import osm_elements, osm_responses
from waystone.operators.columns import alias_expressions, alias_columns
from waystone.operators.merge import upsert_always
from waystone.sources.bucketed import BucketedTable
from waystone.sources.parquet import create_single_row_df
from waystone.sources.published import AppendLog, VersionedTable
from waystone.sources.schemas import (
    OSM_OBJECTS,
    OSM_RESPONSES,
    OSM_SYNC_LOG,
    OSM_SYNC_SUMMARY,
)
from waystone.sources.scratch import staged, stage_with_count

log = logging.getLogger(__name__)


def latest_cursor(sync_log: DataFrame) -> DataFrame:
    """Return one row with the latest run's `sync_cursor`, which is not necessarily the maximum in the log."""
    return sync_log.agg(
        expr(
            "max(struct(run_at, osm_base_timestamp)).osm_base_timestamp AS sync_cursor"
        )
    )


def get_sync_cursor(sync_log: DataFrame) -> datetime | None:
    """Return the latest run's cursor as a UTC datetime, or `None` if the log is empty."""
    return _instant(
        latest_cursor(sync_log).select(_to_epoch_micros("sync_cursor")).first()[0]
    )


def region_counts(parsed: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the element count, including zero, and the latest snapshot time per run and active bounding box."""
    received_counts = parsed.groupBy("run_date", "voivodeship").agg(
        *alias_expressions(
            elements="sum(array_size(array_compact(elements)))",
            snapshot_at="max(snapshot_at)",
        )
    )
    # There is one entry per day, so the set stays small regardless of the number of responses.
    run_dates = parsed.agg(collect_set("run_date")).scalar()
    active_regions = boxes.filter("active").select(
        "voivodeship", run_dates.alias("run_dates")
    )
    return (
        active_regions.selectExpr("explode(run_dates) AS run_date", "voivodeship")
        .join(received_counts, ["run_date", "voivodeship"], "left")
        .selectExpr(
            "run_date",
            "voivodeship",
            "coalesce(elements, 0) AS region_rows",
            "snapshot_at",
        )
    )


def next_cursor(counts: DataFrame, *, cautious: bool = False) -> DataFrame:
    """Return `batch_rows` and the snapshot time to resume from for each run in `region_counts`.

    The default is the latest time across all boxes. Boxes are fetched sequentially, so an edit made between two
    fetches can be missed; `cautious` uses the earliest time instead, at the cost of rereading some rows.
    """
    agg_func = F.min if cautious else F.max
    return counts.groupBy("run_date").agg(
        *alias_columns(
            batch_rows=F.sum("region_rows"), snapshot_at=agg_func("snapshot_at")
        )
    )


@dataclass
class ResponseRun:
    """State of one daily import of saved responses. `landed` and `table_rows` are set during the run."""

    run_date: date
    label: str
    batch_rows: int
    previous_cursor: datetime | None
    logged_cursor: datetime | None
    landed: DataFrame | None = None
    table_rows: int | None = None


def sync_summary(counts: DataFrame, run: ResponseRun) -> DataFrame:
    """Build a run summary with one row per box in `region_counts`, or a single row if the batch was empty."""
    if run.batch_rows:
        regions = counts.filter(col("run_date") == run.run_date)
    else:
        regions = create_single_row_df(
            counts.sparkSession, voivodeship=lit(None), region_rows=lit(None)
        )
    run_metadata = {
        "run_date": run.run_date,
        "sync_mode": "full" if run.previous_cursor is None else "incremental",
        "previous_cursor": run.previous_cursor,
        "next_cursor": run.logged_cursor or run.previous_cursor,
        "batch_rows": run.batch_rows,
        "table_rows": run.table_rows,
    }
    return regions.withColumns(
        {name: lit(value) for name, value in run_metadata.items()}
    )


class _ResponseLogs(NamedTuple):
    received: AppendLog
    quarantine: AppendLog
    summaries: AppendLog


class MapImport:
    """Import OSM nodes into `target` through the `landing` table, tracking the cursor in `sync_log`.

    `seed` and `log_seed` are paths to plain Parquet tables with the initial contents of the target and the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        target: str,
        sync_log: str,
        seed: str | None = None,
        log_seed: str | None = None,
    ) -> None:
        self.spark = spark
        self.landing = VersionedTable(spark, landing, OSM_OBJECTS)
        self.target = BucketedTable(spark, target, OSM_OBJECTS, "osm_id", seed)
        self.sync_log = AppendLog(spark, sync_log, OSM_SYNC_LOG, log_seed)

    def run_snapshot(
        self, elements: DataFrame, boxes: DataFrame, run_time: datetime
    ) -> None:
        """Import the nodes edited since the cursor from a snapshot that is current as of `run_time`.

        If the cursor or the target table is missing, all nodes in the active boxes are loaded. An empty
        batch writes nothing, not even a sync log entry.
        """
        if run_time.tzinfo is None:
            raise ValueError("The run time needs a time zone")
        label = run_time.astimezone(UTC).strftime("%Y-%m-%dT%H%M%SZ")
        since = get_sync_cursor(self.sync_log.read()) if self.target.exists() else None
        batch, batch_rows = stage_with_count(
            osm_elements.build_snapshot_batch(elements, boxes, run_time, since)
        )
        if not batch_rows:
            log.info("%s: no node was edited after %s", self.target.location, since)
            return
        self._merge(self.landing.replace(batch, label), label)
        self._log_cursor(run_time, label)

    def run_responses(
        self,
        responses: DataFrame,
        boxes: DataFrame,
        reports_dir: str,
        *,
        cautious: bool = False,
    ) -> DataFrame:
        """Import unprocessed saved responses run by run, and return all run summaries.

        Under `reports_dir`, `received` stores each call's new responses as one delivery, and `quarantine` stores the
        malformed ones. Each run writes a directory to `summary` as its last step, so an interrupted import resumes
        from the incomplete run. See `next_cursor` for `cautious`.

        Late-arriving responses for an already delivered date form an additional run with its own summary. The final
        table is the same as if they had arrived on time, and they never move the cursor backwards.
        """
        schema = (
            osm_responses.parse_responses(responses)
            .schema.toNullable()
            .add("delivery", "integer")
        )
        logs = _ResponseLogs(
            received=AppendLog(self.spark, f"{reports_dir}/received", schema),
            quarantine=AppendLog(
                self.spark, f"{reports_dir}/quarantine", OSM_RESPONSES
            ),
            summaries=AppendLog(self.spark, f"{reports_dir}/summary", OSM_SYNC_SUMMARY),
        )
        latest_delivery_id = len(logs.received.parts())
        if latest_delivery_id:
            self._import_delivery(logs, latest_delivery_id, boxes, cautious)
        new_responses = responses.join(
            logs.received.read().select("response_id"), "response_id", "left_anti"
        )
        if not new_responses.select("response_id").isEmpty():
            parsed = osm_responses.parse_distinct_responses(new_responses)
            logs.received.append(
                parsed.withColumn("delivery", lit(latest_delivery_id + 1))
            )
            self._import_delivery(logs, latest_delivery_id + 1, boxes, cautious)
        return logs.summaries.read()

    def _import_delivery(
        self, logs: _ResponseLogs, delivery_id: int, boxes: DataFrame, cautious: bool
    ) -> None:
        """Import the runs of the latest delivery that have no summary yet."""
        received = logs.received.read()
        # Only one row per run date and delivery is collected to the driver.
        run_deliveries = sorted(
            received.select("run_date", "delivery").distinct().collect()
        )
        earlier_dates = {
            run_date for run_date, delivery in run_deliveries if delivery < delivery_id
        }
        labels = {
            day: f"{day}-late-{delivery_id}" if day in earlier_dates else str(day)
            for day, delivery in run_deliveries
            if delivery == delivery_id
        }
        completed_labels = logs.summaries.labels()
        labels = {
            run_date: label
            for run_date, label in labels.items()
            if label not in completed_labels
        }
        if not labels:
            return

        parsed = received.filter(col("delivery") == delivery_id)
        prior_responses = received.filter(
            (col("delivery") < delivery_id) & (col("run_date") >= min(labels))
        )
        deduplicated = osm_responses.deduplicate_elements(
            osm_responses.get_active_elements(parsed, boxes), per_run=True
        )
        deduplicated = osm_responses.drop_superseded_rows(
            deduplicated, osm_responses.get_active_elements(prior_responses, boxes)
        )
        counts, batches, _ = run_concurrently(
            self.spark,
            lambda: staged(region_counts(parsed, boxes)),
            lambda: staged(deduplicated, partition_by="run_date"),
            lambda: quarantine(logs.quarantine, parsed),
        )
        # Merging a run twice would duplicate its rows with a null id, since null keys never match.
        merged_labels = self.target.labels()

        def land_batch(run: ResponseRun) -> None:
            if run.batch_rows and run.label not in merged_labels:
                run.landed = self.landing.replace(
                    batches.filter(col("run_date") == run.run_date), run.label
                )

        def merge_batch(run: ResponseRun) -> None:
            if run.landed is not None:
                run.table_rows = self._merge(run.landed, run.label)
            else:
                later_labels = (
                    label
                    for run_date, label in labels.items()
                    if run_date > run.run_date
                )
                next_merged_label = next(
                    (label for label in later_labels if label in merged_labels), None
                )
                run.table_rows = self.target.read(before=next_merged_label).count()

        def log_cursor(run: ResponseRun) -> None:
            if run.logged_cursor is not None:
                self._log_cursor(run.logged_cursor, run.label)

        def write_summary(run: ResponseRun) -> None:
            logs.summaries.append(sync_summary(counts, run), run.label)

        runs = self._runs(
            labels, max(earlier_dates, default=date.min), counts, cautious
        )
        run_pipelined(
            self.spark, runs, land_batch, merge_batch, log_cursor, write_summary
        )

    def _runs(
        self,
        labels: dict[date, str],
        late_cutoff_date: date,
        counts: DataFrame,
        cautious: bool,
    ) -> Iterator[ResponseRun]:
        """Yield the runs in order, carrying the cursor forward. An empty run does not advance it."""
        # Only one row per run date is collected to the driver.
        daily_totals = next_cursor(counts, cautious=cautious).select(
            "run_date", "batch_rows", _to_epoch_micros("snapshot_at")
        )
        totals_by_date = {
            run_date: (row_count, _instant(micros))
            for run_date, row_count, micros in daily_totals.collect()
            if row_count
        }
        cursor = get_sync_cursor(self.sync_log.read(before=labels[min(labels)]))
        for run_date, label in labels.items():
            batch_rows, snapshot_at = totals_by_date.get(run_date, (0, None))
            if (
                run_date <= late_cutoff_date
                and cursor
                and snapshot_at
                and (cautious or snapshot_at <= cursor)
            ):
                snapshot_at = None
            yield ResponseRun(run_date, label, batch_rows, cursor, snapshot_at)
            cursor = snapshot_at or cursor

    def _merge(self, batch: DataFrame, label: str) -> int:
        """Upsert a batch with one row per node, creating the target if needed. Return the target's row count."""
        observation = Observation()
        merged = upsert_always(
            self.target.read_for_merge(), batch, "osm_id", known_unique=True
        )
        write = self.target.replace if self.target.exists() else self.target.create
        write(merged.observe(observation, expr("count(*) AS table_rows")), label)
        table_rows = observation.get["table_rows"]
        log.info("%s: %d rows after run %s", self.target.location, table_rows, label)
        return table_rows

    def _log_cursor(self, cursor: datetime, label: str) -> None:
        self.sync_log.append(
            create_single_row_df(
                self.spark, osm_base_timestamp=lit(cursor), run_at=now()
            ),
            label,
        )


def quarantine(table: AppendLog, parsed: DataFrame) -> None:
    """Append malformed responses to the quarantine table, skipping those already in it."""
    table.append(
        osm_responses.get_unreadable_responses(parsed).join(
            table.read(), "response_id", "left_anti"
        )
    )


def _to_epoch_micros(column: str) -> Column:
    """Convert to epoch microseconds, since Spark would collect timestamps in the system time zone."""
    return unix_micros(column)


def _instant(micros: int | None) -> datetime | None:
    return (
        None
        if micros is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)
    )
