"""Daily imports with a retention policy that limits the number of stored table versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, expr, isnotnull, lit
from pyspark.sql.types import DateType, LongType

from waystone.imports.registry import KEY_COLUMN, RegistryImport
from waystone.operators.columns import alias_expressions, union_all
from waystone.people.mentions import persons_table, refreshed_persons
from waystone.sources.parquet import create_empty_df, create_single_row_df
from waystone.sources.published import AppendLog, VersionedTable
from waystone.sources.schemas import REGISTRY_OBJECTS, columns

TABLES = ("landing", "registry_objects", "persons_table")
# Each log entry sets either `row_count` (version published) or `expired_on` (version expired).
VERSION_LOG_SCHEMA = columns(
    "table_name run_date row_count expired_on",
    run_date=DateType(),
    row_count=LongType(),
    expired_on=DateType(),
)


class ImportWithRetention:
    """Daily document import and persons table refresh under `location`, retaining `keep` versions per table.

    Only versions written by this job are ever deleted. Versions left by an earlier application are retained
    and reported as `kept`.
    """

    def __init__(
        self, spark: SparkSession, location: str, keep: int = 1, seed: str | None = None
    ) -> None:
        if keep < 1:
            raise ValueError("The current version must be kept")
        self.spark, self.keep = spark, keep
        landing_path, target_path, persons_path = (
            f"{location}/{name}" for name in TABLES
        )
        self.importer = RegistryImport(
            spark, REGISTRY_OBJECTS, landing_path, target_path, seed
        )
        self.persons = VersionedTable(spark, persons_path)
        self.tables = dict(
            zip(TABLES, (self.importer.landing, self.importer.target, self.persons))
        )
        self.ledger = AppendLog(spark, f"{location}/versions", VERSION_LOG_SCHEMA)

    def run(self, changes: DataFrame) -> DataFrame:
        """Process each `run_date` not yet in the version log, in order, and return the version history.

        Each run publishes its versions, logs both the new and the superseded versions, and only then deletes the
        superseded ones. An interruption therefore leaves the current versions readable, and calling again resumes.
        """
        completed_dates = self.ledger.labels()
        for run_date in sorted(changes.agg(collect_set("run_date")).first()[0]):
            if run_date.isoformat() not in completed_dates:
                row_counts = self._publish(
                    changes.filter(col("run_date") == run_date), run_date.isoformat()
                )
                self.ledger.append(
                    self._entries(run_date, row_counts), run_date.isoformat()
                )
                self._expire()
        self._expire()
        return self.versions()

    def versions(self) -> DataFrame:
        """Return every version ever published, with its `row_count` and status (`kept` or `expired`)."""
        retained_versions = [
            f"{name}/{label}"
            for name, table in self.tables.items()
            for label in table.labels()
        ]
        return (
            self.ledger.read()
            .groupBy("table_name", "run_date")
            .agg(
                *alias_expressions(
                    row_count="max(row_count)", expired_on="max(expired_on)"
                )
            )
            .withColumn(
                "is_kept",
                concat_ws("/", "table_name", "run_date").isin(retained_versions),
            )
            .selectExpr(
                *("table_name", "run_date", "row_count"),
                *(
                    "IF(is_kept, 'kept', 'expired') AS status",
                    "IF(is_kept, NULL, expired_on) AS expired_on",
                ),
            )
        )

    def _publish(self, changes: DataFrame, label: str) -> dict[str, int]:
        """Write one run's table versions, unless its batch is empty, and return their row counts."""
        import_stats = self.importer.run(changes, label)
        if not import_stats.batch_rows:
            return {}
        mention_count = self._publish_persons(label, import_stats.batch_rows)
        return dict(
            zip(
                TABLES,
                (import_stats.batch_rows, import_stats.table_rows, mention_count),
            )
        )

    def _publish_persons(self, label: str, batch_rows: int) -> int:
        """Write a run's version of the persons table, unless it already exists, and return its row count."""
        if label in self.persons.labels():
            return self.persons.read_version(label).count()
        if self.persons.exists():
            write = self.persons.replace
            persons = self._refreshed(label, batch_rows)
        else:
            write = self.persons.create
            persons = persons_table(self.importer.target.read_version(label))
        observation = Observation()
        write(persons.observe(observation, expr("count(*) AS row_count")), label)
        return observation.get["row_count"]

    def _refreshed(self, label: str, batch_rows: int) -> DataFrame:
        """Return the incrementally refreshed persons table. Null keys never match, so their mentions are unchanged.

        The few unchanged documents that pass the Bloom filter (false positives) are also reparsed. Excluding them
        would require a join and a second scan of the persons table.
        """
        key_filter, candidates = self.importer.sifted(label, batch_rows)
        is_candidate = isnotnull("record_uid") & key_filter.admits("record_uid")
        return refreshed_persons(
            self.persons.read(), candidates.filter(isnotnull(KEY_COLUMN)), is_candidate
        )

    def _entries(self, run_date: date, row_counts: dict[str, int]) -> DataFrame:
        entries = [
            (name, run_date, row_count, None) for name, row_count in row_counts.items()
        ]
        for name, table in self.tables.items():
            entries += [
                (name, date.fromisoformat(part.label), None, run_date)
                for part in table.expirable(self.keep)
            ]
        dfs = (
            create_single_row_df(
                self.spark, **dict(zip(VERSION_LOG_SCHEMA.names, map(lit, entry)))
            )
            for entry in entries
        )
        return union_all([create_empty_df(self.spark, VERSION_LOG_SCHEMA), *dfs])

    def _expire(self) -> None:
        for table in self.tables.values():
            table.expire(self.keep)
