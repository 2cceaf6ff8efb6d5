"""Output tables with atomic commits, so that an interrupted job cannot corrupt them.

Overwriting a Parquet directory deletes the old files before the new ones exist. Here every write goes
to a new numbered subdirectory instead, such as `000004_2025-07-03`, and is committed only once Spark has
written its `_SUCCESS` marker. Readers therefore never see partial writes, and a job may read the table that
it is replacing. Concurrent writers are not supported. Only `VersionedTable.expire` deletes data.

A commit can have a label, usually a run date or a batch ID. Reading `before` a label returns the
table as of that run's first attempt, so a rerun starts from the same state.
"""

from __future__ import annotations

import uuid
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64
from pyspark.sql.types import IntegerType, StructType

from waystone.operators.columns import union_all
from waystone.sources import storage
from waystone.sources.parquet import (
    create_empty_df,
    repartition_for_parallelism,
    validate_parquet_columns,
)
from waystone.sources.scratch import new_scratch_path
from waystone.sources.slots import (
    SLOT_COLUMN,
    build_slot_filter,
    create_sorted_writer,
    with_slot,
)

# Some clusters disable the `_SUCCESS` marker by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Empty marker files that tell `open_published_table` the table type. The second is suffixed with the key column name.
_LOG_MARKER = "_LOG"
_PATCHED_MARKER = "_PATCHED_BY_"


class Commit(NamedTuple):
    """The path and label of a committed write."""

    path: str
    label: str


class _CommitStore:
    """A directory of numbered commits, optionally initialized from a plain Parquet seed table."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        seed: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.schema = schema
        self.seed = seed
        self._seed_schema = schema
        self._seed_rows: DataFrame | None = None
        self._own_writes: list[Commit] = []

    def parts(self, before: str | None = None) -> list[Commit]:
        """List the commits in order, up to but excluding the first one labelled `before`."""
        paths = storage.list_committed_writes(self.spark, self.location)
        commits = (
            Commit(path, path.rpartition("/")[2].partition("_")[2]) for path in paths
        )
        return list(
            takewhile(lambda commit: not before or commit.label != before, commits)
        )

    def labels(self) -> set[str]:
        """Return the labels of all commits."""
        return {commit.label for commit in self.parts()}

    def exists(self) -> bool:
        """Return whether the table has a seed or at least one commit."""
        return self.seed is not None or bool(self.parts())

    def _write(self, df: DataFrame, label: str) -> DataFrame:
        existing_paths = storage.glob_paths(self.spark, f"{self.location}/[0-9]*")
        next_version = max(map(storage.write_number, existing_paths), default=0) + 1
        path = f"{self.location}/{next_version:06d}" + (f"_{label}" if label else "")
        if self.schema is not None and df.schema.toNullable() != self.schema:
            df = df.selectExpr(*self.schema.names).to(self.schema)
        self._save(df, path)
        self._own_writes.append(Commit(path, label))
        return self.spark.read.schema(df.schema).parquet(path)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)

    def _write_once(self, df: DataFrame, label: str) -> DataFrame:
        for commit in self.parts():
            if label and commit.label == label:
                return self._read(commit)
        return self._write(df, label)

    def _read(self, *commits: Commit) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*(commit.path for commit in commits))

    def _initial_rows(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been published at {self.location}")
        if self.seed is None:
            return create_empty_df(self.spark, self.schema)
        if self._seed_rows is None:
            validate_parquet_columns(self.spark, self.seed, self._seed_schema)
            self._seed_rows = self.spark.read.schema(self.schema).parquet(self.seed)
        return self._seed_rows


class VersionedTable(_CommitStore):
    """A table in which every commit is a full snapshot."""

    def read(self, before: str | None = None, *, spread: bool = False) -> DataFrame:
        """Read the latest committed version, falling back to the seed and then to an empty DataFrame.

        For `spread`, see `repartition_for_parallelism`.
        """
        commits = self.parts(before)
        df, path = (
            (self._read(commits[-1]), commits[-1].path)
            if commits
            else (self._initial_rows(), self.seed)
        )
        return repartition_for_parallelism(df, path) if spread and path else df

    def read_version(self, label: str) -> DataFrame:
        """Read the latest committed version with the given label."""
        matching_commits = [commit for commit in self.parts() if commit.label == label]
        if not matching_commits:
            raise FileNotFoundError(f"{self.location} has no version {label}")
        return self._read(matching_commits[-1])

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Write a new version and read it back."""
        return self._write(df, label)

    def create(self, df: DataFrame, label: str = "") -> DataFrame:
        """Write the first version. Raises `FileExistsError` if the table exists."""
        if self.exists():
            raise FileExistsError(f"{self.location} already holds a table")
        return self._write(df, label)

    def superseded(self) -> list[str]:
        """List the paths of all versions except the latest."""
        return [commit.path for commit in self.parts()[:-1]]

    def expirable(self, keep: int) -> list[Commit]:
        """List the versions written by this instance that are older than the latest `keep` commits."""
        if keep < 1:
            raise ValueError("The current version must be kept")
        oldest_retained = min(
            (storage.write_number(commit.path) for commit in self.parts()[-keep:]),
            default=0,
        )
        return [
            commit
            for commit in self._own_writes
            if storage.write_number(commit.path) < oldest_retained
        ]

    def expire(self, keep: int) -> None:
        """Delete the `expirable` versions, provided the current one is readable. Safe to retry if interrupted.

        Everything else at the location is retained, including versions written by earlier applications.
        """
        for commit in self.expirable(keep):
            self.spark.read.parquet(self.parts()[-1].path).isEmpty()
            storage.remove_write(self.spark, commit.path)
            self._own_writes.remove(commit)


class AppendLog(_CommitStore):
    """An append-only table."""

    def _save(self, df: DataFrame, path: str) -> None:
        storage.create_empty_file(self.spark, f"{self.location}/{_LOG_MARKER}")
        if self.seed and not _find_seed_copy(self.spark, self.location):
            super()._save(
                self._initial_rows(), f"{self.location}/seed-{uuid.uuid4().hex}"
            )
        super()._save(df, path)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the union of the seed and all commits."""
        commits = self.parts(before)
        if not commits:
            return self._initial_rows()
        committed_df = self._read(*commits)
        return (
            committed_df
            if self.seed is None
            else self._initial_rows().unionByName(committed_df)
        )

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df` unless a commit with this label already exists, and read that commit back."""
        return self._write_once(df, label)


class PatchedTable(_CommitStore):
    """A merge-on-read table for data that changes too often to rewrite in full, such as on every micro-batch.

    Each write is a patch: its rows replace all earlier rows with the same non-null `key`, or are appended if the
    table has no key. Files are sorted by a slot derived from the integer `slot_by`, by default a hash of the key, so
    that `lookup` can skip most data. The seed needs only the columns of `seed_schema`; missing ones are read as null.

    Once there are `max_patches` patches, the newest are compacted into one. Compaction includes an older layer only
    if it is no larger than all newer layers combined, so each row is rewritten a logarithmic number of times.
    """

    SNAPSHOT = "snapshot"
    FOLD = "fold-"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: str | None,
        seed: str | None = None,
        seed_schema: StructType | None = None,
        max_patches: int = 12,
        slot_by: Column | None = None,
    ) -> None:
        super().__init__(spark, location, schema, seed)
        self._seed_schema = seed_schema or schema
        self.key = key
        self.max_patches = max_patches
        self.slot_by = xxhash64(key or schema.names[0]) if slot_by is None else slot_by

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the seed if there is none, with all later committed patches applied."""
        return self._applied(self._layers(before), lit(True))

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Read only the slots that `keys_df` maps to. Returns all rows with matching keys, and possibly others."""
        self._adopt_seed()
        layers = self._layers(before)
        return self._applied(
            layers,
            (
                build_slot_filter(with_slot(keys_df, self.slot_by))
                if layers
                else lit(True)
            ),
        )

    def patch(self, df: DataFrame, label: str) -> DataFrame:
        """Commit `df` as a patch unless one with this label already exists, and read that patch back."""
        self._adopt_seed()
        patch_df = self._write_once(df, label)
        layers = self._layers()
        if sum(layer.label != self.SNAPSHOT for layer in layers) >= self.max_patches:
            self._fold(layers)
        return patch_df

    def _adopt_seed(self) -> None:
        """Write the seed once as the initial slot-sorted snapshot, making the location self-contained."""
        if self.seed and not self.parts():
            self._write(self._initial_rows(), self.SNAPSHOT)

    def _fold(self, layers: list[Commit]) -> None:
        sizes = [storage.get_total_bytes(self.spark, layer.path) for layer in layers]
        num_to_compact = 2
        while num_to_compact < len(layers) and sizes[-num_to_compact - 1] <= sum(
            sizes[-num_to_compact:]
        ):
            num_to_compact += 1
        label = (
            self.SNAPSHOT
            if num_to_compact >= len(layers)
            else f"{self.FOLD}{num_to_compact}"
        )
        self._write(self._applied(layers[-num_to_compact:], lit(True)), label)

    def _layers(self, before: str | None = None) -> list[Commit]:
        """List the commits not superseded by a snapshot or compaction, oldest first."""
        layers: list[Commit] = []
        for commit in self.parts(before):
            if commit.label == self.SNAPSHOT:
                layers.clear()
            elif commit.label.startswith(self.FOLD):
                del layers[-int(commit.label.removeprefix(self.FOLD)) :]
            layers.append(commit)
        return layers

    def _applied(self, layers: list[Commit], slot_filter: Column) -> DataFrame:
        if not layers:
            return self._initial_rows()
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(SLOT_COLUMN, IntegerType())
        )
        layer_dfs = [
            reader.parquet(layer.path).withColumn("_layer", lit(i))
            for i, layer in enumerate(layers)
        ]
        df = union_all(layer_dfs).filter(slot_filter)
        if self.key and len(layers) > 1:
            patch_keys = (
                union_all(layer_dfs[1:])
                .filter(slot_filter)
                .selectExpr(f"{self.key} AS _key", "_layer AS _later")
            )
            df = df.join(
                patch_keys, expr(f"{self.key} = _key AND _layer < _later"), "left_anti"
            )
        return df.drop("_layer", SLOT_COLUMN)

    def _save(self, df: DataFrame, path: str) -> None:
        storage.create_empty_file(
            self.spark, f"{self.location}/{_PATCHED_MARKER}{self.key or ''}"
        )
        create_sorted_writer(with_slot(df, self.slot_by)).options(
            **SUCCESS_MARKER_OPTIONS
        ).parquet(path)


def open_published_table(
    spark: SparkSession, location: str
) -> VersionedTable | AppendLog | PatchedTable:
    """Detect the type of the table at `location` and open it for full-table reads."""
    if storage.exists(spark, f"{location}/{_LOG_MARKER}"):
        log = AppendLog(spark, location)
        return (
            AppendLog(
                spark, location, log.read().schema, _find_seed_copy(spark, location)
            )
            if log.exists()
            else log
        )
    table = VersionedTable(spark, location)
    markers = storage.glob_paths(spark, f"{location}/{_PATCHED_MARKER}*")
    if markers and table.exists():
        key = markers[0].rpartition(_PATCHED_MARKER)[2] or None
        return PatchedTable(spark, location, table.read().drop(SLOT_COLUMN).schema, key)
    return table


def _find_seed_copy(spark: SparkSession, location: str) -> str | None:
    """Return the path of a log's seed copy, if any. The copy lets the full log be read from its location alone."""
    markers = storage.glob_paths(spark, f"{location}/seed-*/_SUCCESS")
    return markers[0].removesuffix("/_SUCCESS") if markers else None


def publish_table(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write a new version of table `name` under `output_dir` (scratch space by default) and read it back."""
    spark = df.sparkSession
    location = f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)
    return VersionedTable(spark, location).replace(df)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
