"""Incrementally maintain a registry table and its aggregate counts from a change feed.

Unlike the daily import, these jobs use no cursor, so late-arriving rows are included. Versions can therefore
arrive out of order, so a change is applied only if it is newer than the stored version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import BooleanType, LongType, StructType

from waystone.concurrency import run_concurrently
from waystone.contributors.statistics import (
    get_document_contributions,
    get_census_contributions,
)
from waystone.imports.registry import (
    INSERT_ONLY_COLUMNS,
    KEY_COLUMN,
    UPDATED_AT_COLUMN,
    get_latest_versions,
    normalize_registry,
)
from waystone.people import mentions
from waystone.people.timeline import (
    TIMELINE_CELL_COLUMNS,
    death_periods,
    timeline_cells,
)
from waystone.sources.parquet import repartition_for_parallelism
from waystone.sources.published import PatchedTable, VersionedTable
from waystone.sources.schemas import REGISTRY_CENSUS, REGISTRY_OBJECTS
from waystone.sources.scratch import staged
from waystone.streaming.feeds import for_each_batch


class RecordTable:
    """A registry table initialized from the Parquet table `seed` and updated by upserting batches of changes.

    If `columns` is given, only those columns are stored, plus the key and timestamps. Each row also tracks its
    source `change_id` and whether the feed inserted the record; both are null for unmodified seed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        location: str,
        seed: str | None,
        columns: Sequence[str] | None = None,
    ) -> None:
        selected_columns = {
            KEY_COLUMN,
            UPDATED_AT_COLUMN,
            *INSERT_ONLY_COLUMNS,
            *(columns or schema.names),
        }
        self.schema = StructType(
            [field for field in schema if field.name in selected_columns]
        )
        table_schema = (
            StructType(list(self.schema))
            .add("change_id", LongType())
            .add("is_from_feed", BooleanType())
        )
        self.table = PatchedTable(
            spark, location, table_schema, KEY_COLUMN, seed, seed_schema=self.schema
        )

    def read(self) -> DataFrame:
        """Return the current version of every record."""
        return self.table.read().select(*self.schema.names)

    def merge(self, changes: DataFrame, label: str) -> DataFrame:
        """Upsert new records and newer versions as a single patch. Idempotent per `label`.

        Returns the applied versions with a `sign` of 1 and the versions they replaced with a `sign` of -1.
        """
        changes = staged(get_latest_versions(normalize_registry(changes, self.schema)))
        current = self.table.lookup(changes, before=label)
        stored_versions = current.join(
            changes.select(KEY_COLUMN), KEY_COLUMN, "left_semi"
        ).select(
            KEY_COLUMN,
            struct(
                UPDATED_AT_COLUMN, *INSERT_ONLY_COLUMNS, "change_id", "is_from_feed"
            ).alias("held"),
        )
        should_apply = f"""CASE WHEN held IS NULL THEN true
                                WHEN held.change_id IS NULL THEN {UPDATED_AT_COLUMN} > held.{UPDATED_AT_COLUMN}
                                ELSE ({UPDATED_AT_COLUMN}, change_id) > (held.{UPDATED_AT_COLUMN}, held.change_id) END"""
        patch = (
            stored_versions.join(changes, KEY_COLUMN, "right")
            .filter(should_apply)
            .withColumn(
                "is_from_feed", expr("held IS NULL OR held.is_from_feed IS TRUE")
            )
            .withColumns(
                {
                    name: expr(f"IF(is_from_feed, {name}, held.{name})")
                    for name in INSERT_ONLY_COLUMNS
                }
            )
        )
        upserted = self.table.patch(patch, label)
        replaced = current.join(upserted.select(KEY_COLUMN), KEY_COLUMN, "left_semi")
        return _with_sign(upserted, 1).unionByName(_with_sign(replaced, -1))


def _with_sign(records: DataFrame, sign: int) -> DataFrame:
    return records.selectExpr("*", f"{sign}L AS sign")


class RunningCounts:
    """A persisted table of counts, updated incrementally by summing signed deltas.

    A row's `sign` marks it as an addition or a retraction; all other columns are grouping keys.
    """

    def __init__(self, location: str, count_column: str, initial: DataFrame) -> None:
        self.count_column = count_column
        counts = self._summed(initial)
        self.table = VersionedTable(
            initial.sparkSession, location, counts.schema.toNullable()
        )
        if not self.table.exists():
            self.table.create(counts)

    def move(self, deltas: DataFrame, label: str) -> None:
        """Apply a batch of deltas, dropping rows whose count reaches 0. Idempotent per `label`."""
        if label not in self.table.labels():
            current_counts = self.table.read().withColumnRenamed(
                self.count_column, "sign"
            )
            self.table.replace(self._summed(current_counts.unionByName(deltas)), label)

    def _summed(self, deltas: DataFrame) -> DataFrame:
        keys = [name for name in deltas.columns if name != "sign"]
        return (
            deltas.groupBy(*keys)
            .agg(F.sum("sign").alias(self.count_column))
            .filter(f"{self.count_column} != 0")
        )


def maintain_records(
    changes: DataFrame, schema: StructType, location: str, seed: str | None = None
) -> DataFrame:
    """Merge a stream of changes into the registry table at `location`, and return the table."""
    records = RecordTable(changes.sparkSession, schema, f"{location}/table", seed)
    for_each_batch(changes, location, records.merge)
    return records.read()


def maintain_death_timeline(
    changes: DataFrame, location: str, seed: str | None = None
) -> DataFrame:
    """Incrementally update the death timeline from a stream of document changes, and return it.

    Each micro-batch parses only the person lists of the document versions it upserts or replaces.
    """

    def build_deltas(documents: DataFrame) -> DataFrame:
        deaths = death_periods(mentions.persons_table(documents, sign=col("sign")))
        return timeline_cells(deaths).select(*TIMELINE_CELL_COLUMNS, "sign")

    records = RecordTable(
        changes.sparkSession,
        REGISTRY_OBJECTS,
        f"{location}/records",
        seed,
        mentions.SOURCE_COLUMNS,
    )
    stored = (
        repartition_for_parallelism(records.read(), seed) if seed else records.read()
    )
    counts = RunningCounts(
        f"{location}/table", "persons_count", build_deltas(_with_sign(stored, 1))
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        counts.move(build_deltas(records.merge(batch, label)), label)

    for_each_batch(normalize_registry(changes, records.schema), location, process_batch)
    return counts.table.read()


def maintain_user_stats(
    object_changes: DataFrame,
    census_changes: DataFrame,
    location: str,
    objects_seed: str | None = None,
    census_seed: str | None = None,
) -> DataFrame:
    """Incrementally update contributor statistics from the object and census change streams, and return them."""
    spark = object_changes.sparkSession
    stats_columns = ("CreateUserID", "CustomDocumentTypeID")
    objects = RecordTable(
        spark, REGISTRY_OBJECTS, f"{location}/objects", objects_seed, stats_columns
    )
    census = RecordTable(
        spark, REGISTRY_CENSUS, f"{location}/census", census_seed, stats_columns
    )

    def get_contributions(documents: DataFrame, pages: DataFrame) -> DataFrame:
        return get_document_contributions(documents, "sign").unionByName(
            get_census_contributions(pages, "sign")
        )

    initial_contributions = get_contributions(
        _with_sign(objects.read(), 1), _with_sign(census.read(), 1)
    )
    counts = RunningCounts(f"{location}/table", "records_count", initial_contributions)

    def process_batch(batch: DataFrame, label: str) -> None:
        document_deltas, census_deltas = run_concurrently(
            spark,
            partial(objects.merge, batch.filter("NOT is_census"), label),
            partial(census.merge, batch.filter("is_census"), label),
        )
        counts.move(get_contributions(document_deltas, census_deltas), label)

    document_feed = normalize_registry(object_changes, objects.schema).withColumn(
        "is_census", lit(False)
    )
    census_feed = normalize_registry(census_changes, census.schema).withColumn(
        "is_census", lit(True)
    )
    for_each_batch(
        document_feed.unionByName(census_feed, allowMissingColumns=True),
        location,
        process_batch,
    )
    return counts.table.read()
