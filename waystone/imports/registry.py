"""Incremental import of a registry collection: read the cursor, extract, normalize, land, merge.

Documents and census pages go through the same steps and differ only in their schema. The cursor is
not persisted: it is the maximum `_updatedAt` of the table itself, so the two cannot get out of sync.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from waystone.functions.parsing import local_time, local_timestamp_literal
from waystone.operators.columns import alias_expressions
from waystone.operators.merge import deduplicate_by_key, upsert_changed
from waystone.operators.sieve import BloomFilter
from waystone.settings import BLOOM_FILTER_MIN_ROWS
from waystone.sources.bucketed import BucketedTable
from waystone.sources.parquet import create_single_row_df
from waystone.sources.published import AppendLog, Commit, VersionedTable
from waystone.sources.scratch import release_staged, staged

log = logging.getLogger(__name__)

KEY_COLUMN = "_uid"
UPDATED_AT_COLUMN = "_updatedAt"
# An update never changes a record's creation time, even if the source sends a different one.
INSERT_ONLY_COLUMNS = ("_createdAt",)
# Delivery metadata from a change feed. A database extract has neither column.
DELIVERY_COLUMNS = ("change_id", "run_date")
# Stage the candidate rows if the batch is at most this fraction of the table. Above that, rescanning is cheaper.
MAX_STAGED_FRACTION = 0.1


def normalize_registry(changes: DataFrame, schema: StructType) -> DataFrame:
    """Cast incoming rows to the stored table's `schema`, with any delivery columns first.

    Timestamp strings are parsed, or become null if malformed. Arrays and other nested values are serialized
    to JSON. Columns outside the schema are dropped, and schema columns missing from the input are not added.
    """
    source_types = {field.name: field.dataType for field in changes.schema}
    return changes.select(
        *(name for name in DELIVERY_COLUMNS if name in source_types),
        *(
            _cast_column(field.name, source_types[field.name], field.dataType)
            for field in schema
            if field.name in source_types
        ),
    )


def _cast_column(
    name: str, source_type: DataType, target_type: DataType
) -> Column | str:
    if source_type == target_type:
        return name
    if isinstance(source_type, (ArrayType, MapType, StructType)):
        return to_json(name).alias(name)
    if isinstance(source_type, StringType) and isinstance(
        target_type, TimestampNTZType
    ):
        return local_time(col(name)).alias(name)
    return col(name).try_cast(target_type).alias(name)


def deduplicate_changes(changes: DataFrame, schema: StructType) -> DataFrame:
    """Normalize and deduplicate the changes. Rows that share a `change_id` are exact duplicates."""
    return normalize_registry(changes, schema).dropDuplicates(["change_id"])


def high_water_mark(table: DataFrame) -> DataFrame:
    """Return one row with the table's `row_count` and `sync_cursor`, which is null if no row has a timestamp."""
    return table.agg(
        *alias_expressions(
            row_count="count(*)", sync_cursor=f"max({UPDATED_AT_COLUMN})"
        )
    )


def cursor_of(table: DataFrame) -> datetime | None:
    """Return the timestamp after which the table's next import starts."""
    return high_water_mark(table).first()["sync_cursor"]


def incremental_scan(
    changes: DataFrame, schema: StructType, cursor: datetime | None
) -> DataFrame:
    """Return the normalized changes strictly newer than the cursor, or all of them if there is no cursor.

    This skips late-arriving changes and those without a timestamp; `audits.missed_changes` lists them.
    """
    if cursor is None:
        return normalize_registry(changes, schema)
    if isinstance(changes.schema[UPDATED_AT_COLUMN].dataType, StringType):
        # Unlike the filter on the parsed timestamp, this one is pushed down. Valid timestamps start with their date.
        changes = changes.filter(col(UPDATED_AT_COLUMN) >= cursor.date().isoformat())
    return normalize_registry(changes, schema).filter(
        col(UPDATED_AT_COLUMN) > local_timestamp_literal(cursor)
    )


def land_extract(
    source: DataFrame, schema: StructType, cursor: datetime | None, landing: str
) -> DataFrame:
    """Overwrite the table at `landing` with the `incremental_scan` of a source, and return it as read back."""
    return VersionedTable(source.sparkSession, landing, schema).replace(
        incremental_scan(source, schema, cursor)
    )


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return the latest normalized change for each record. On a timestamp tie, keep the last one delivered."""
    return deduplicate_by_key(
        changes,
        [KEY_COLUMN],
        [UPDATED_AT_COLUMN, "change_id" if "change_id" in changes.columns else "_id"],
    )


def merge_batch(
    stored: DataFrame,
    batch: DataFrame,
    *,
    known_unique: bool = False,
    may_match: Column | None = None,
) -> DataFrame:
    """Upsert a batch of one row per record into the stored table, and add each row's `merge_action`."""
    return upsert_changed(
        stored,
        batch,
        KEY_COLUMN,
        UPDATED_AT_COLUMN,
        INSERT_ONLY_COLUMNS,
        known_unique=known_unique,
        may_match=may_match,
    )


def get_effective_changes(
    stored: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the given columns of the rows that importing `changes` inserts or updates, as they will be stored."""
    stored = stored.select(
        *dict.fromkeys((KEY_COLUMN, UPDATED_AT_COLUMN, *INSERT_ONLY_COLUMNS, *columns))
    )
    batch = get_latest_versions(
        incremental_scan(changes, stored.schema, cursor_of(stored))
    )
    merged = merge_batch(stored, batch, known_unique=True)
    return merged.filter(
        "merge_action = 'inserted' OR merge_action = 'updated'"
    ).select(*columns)


@dataclass(frozen=True)
class RunMetrics:
    """Metrics for one import run. The last three counts add up to `batch_rows`."""

    cursor_before: datetime | None
    cursor_after: datetime | None
    table_rows: int
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0

    @property
    def batch_rows(self) -> int:
        """The number of records in the run's batch."""
        return self.inserted + self.updated + self.unchanged


class PrefilteredRows(NamedTuple):
    """A Bloom filter (`sieve`) over a batch's keys, and all `rows` of the merged table that pass it."""

    sieve: BloomFilter
    rows: DataFrame


class _MergeState(NamedTuple):
    """A table version, with the metrics and prefiltered rows captured while writing it."""

    version: Commit
    account: RunMetrics
    sifted: PrefilteredRows | None


class RegistryImport:
    """Imports one collection into the table at `target`, via the table at `landing`.

    `seed` is the path of a plain Parquet table used as the initial state while `target` is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        landing: str,
        target: str,
        seed: str | None = None,
    ):
        self.schema = schema
        self.landing = VersionedTable(spark, landing, schema)
        self.target = BucketedTable(spark, target, schema, KEY_COLUMN, seed)
        self._last: _MergeState | None = None

    def run(self, changes: DataFrame, label: str = "") -> RunMetrics:
        """Import the changes newer than the cursor, or create the table from all of them if it does not exist.

        An empty batch writes nothing. An interrupted run leaves the table unchanged and can be retried.
        A `label` that is already committed is not run again, since later runs may depend on it.
        """
        table_rows, cursor = self._mark_before(label)
        if label and label in self.target.labels():
            merged = merge_batch(
                self.target.read(before=label),
                self.landing.read_version(label),
                known_unique=True,
            )
            return _build_run_metrics(
                cursor, merged.agg(*_merge_metric_exprs()).first().asDict()
            )

        pending = incremental_scan(changes, self.schema, cursor)
        if pending.isEmpty():
            log.info("%s: nothing is stamped after %s", self.target.location, cursor)
            return RunMetrics(cursor, cursor, table_rows)

        # Merging from the landed copy gives the whole plan a consistent snapshot of a live source.
        landing_observation = Observation()
        batch = self.landing.replace(
            get_latest_versions(pending).observe(
                landing_observation, expr("count(*) AS row_count")
            ),
            label,
        )
        merged, prefiltered = self._merged(
            batch, landing_observation.get["row_count"], table_rows
        )
        merge_observation = Observation()
        write = self.target.replace if self.target.exists() else self.target.create
        write(merged.observe(merge_observation, *_merge_metric_exprs()), label)

        metrics = _build_run_metrics(cursor, merge_observation.get)
        log.info("%s: %s", self.target.location, metrics)
        if self._last and self._last.sifted:
            release_staged(self._last.sifted.rows)
        self._last = _MergeState(self.target.parts()[-1], metrics, prefiltered)
        return metrics

    def sifted(self, label: str, batch_rows: int | None = None) -> PrefilteredRows:
        """Return the rows that a completed run may have changed. Staged rows stay valid until the next merge."""
        if self._last and self._last.sifted and self._last.version.label == label:
            return self._last.sifted
        bloom_filter = BloomFilter(
            self.landing.read_version(label).select(KEY_COLUMN), batch_rows
        )
        return PrefilteredRows(
            bloom_filter,
            self.target.read_version(label).filter(bloom_filter.admits(KEY_COLUMN)),
        )

    def run_daily(self, changes: DataFrame, run_log: AppendLog) -> DataFrame:
        """Import each `run_date` of the feed that is not yet in the run log, in order, and return the log.

        A date is logged only after its merge, so an interrupted series resumes from the unfinished date.
        """
        completed_labels = run_log.labels()
        # Only one row per day is collected to the driver.
        daily_counts = (
            changes.groupBy("run_date").agg(count_distinct("change_id")).collect()
        )
        for run_date, delivered_count in sorted(daily_counts):
            label = run_date.isoformat()
            if label not in completed_labels:
                metrics = self.run(changes.filter(col("run_date") == run_date), label)
                run_log.append(
                    _build_run_log_entry(
                        changes.sparkSession, run_date, delivered_count, metrics
                    ),
                    label,
                )
        return run_log.read()

    def _mark_before(self, label: str) -> tuple[int, datetime | None]:
        """Return the `high_water_mark` that a run starts from, reusing the last write's metrics when possible."""
        if self._last and self.target.parts(before=label)[-1:] == [self._last.version]:
            return self._last.account.table_rows, self._last.account.cursor_after
        return high_water_mark(self.target.read(before=label)).first()

    def _merged(
        self, batch: DataFrame, batch_rows: int, table_rows: int
    ) -> tuple[DataFrame, PrefilteredRows | None]:
        """Return the table with the batch merged in, and the rows staged during the merge, if any."""
        stored = self.target.read_for_merge()
        if (
            table_rows <= BLOOM_FILTER_MIN_ROWS.of(batch.sparkSession)
            or self.target.merges_in_buckets()
        ):
            return merge_batch(stored, batch, known_unique=True), None
        bloom_filter = BloomFilter(batch.select(KEY_COLUMN), batch_rows)
        may_match = bloom_filter.admits(KEY_COLUMN)
        if batch_rows > MAX_STAGED_FRACTION * table_rows:
            return (
                merge_batch(stored, batch, known_unique=True, may_match=may_match),
                None,
            )
        candidates = staged(stored.filter(may_match))
        merged_candidates = staged(merge_batch(candidates, batch, known_unique=True))
        release_staged(candidates)
        untouched = stored.filter(~may_match).withColumn(
            "merge_action", lit("untouched")
        )
        return untouched.unionByName(merged_candidates), PrefilteredRows(
            bloom_filter, merged_candidates
        )


def _merge_metric_exprs() -> list[Column]:
    action_counts = {
        action: f"count_if(merge_action = '{action}')"
        for action in ("inserted", "updated", "unchanged")
    }
    return alias_expressions(
        cursor_after=f"CAST(max({UPDATED_AT_COLUMN}) AS STRING)",
        table_rows="count(*)",
        **action_counts,
    )


def _build_run_metrics(cursor_before: datetime | None, totals: dict) -> RunMetrics:
    cursor_after = totals.pop("cursor_after")
    return RunMetrics(
        cursor_before, cursor_after and datetime.fromisoformat(cursor_after), **totals
    )


def _build_run_log_entry(
    spark: SparkSession, run_date: date, delivered_count: int, metrics: RunMetrics
) -> DataFrame:
    count_fields = ("batch_rows", "inserted", "updated", "unchanged", "table_rows")
    return create_single_row_df(
        spark,
        run_date=lit(run_date),
        cursor_before=local_timestamp_literal(metrics.cursor_before),
        cursor_after=local_timestamp_literal(metrics.cursor_after),
        delivered=lit(delivered_count),
        **{name: lit(getattr(metrics, name)) for name in count_fields},
    )
