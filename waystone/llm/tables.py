"""Corpus table schemas and readers, plus helpers that isolate input columns from an operator's internal columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnull, struct, xxhash64

from waystone.operators.columns import alias_columns
from waystone.sources.parquet import repartition_for_parallelism
from waystone.sources.tables import table_path

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table's declared columns, raising if any is missing. For `spread`, see `repartition_for_parallelism`."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path).select(
        *(col(column).cast(dtype) for column, dtype in COLUMNS[table_name].items())
    )
    return repartition_for_parallelism(df, path) if spread else df


def document_identity() -> Column:
    """Return a non-null key that identifies documents and sorts them by `doc_id`, with null ids last.

    Rows with the same `doc_id` and `text` share a key. Different texts with the same id are ordered by their hash.
    """
    return struct(
        *alias_columns(
            unnumbered=isnull("doc_id"),
            doc_id=col("doc_id"),
            text_hash=xxhash64("text"),
        )
    )


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct alongside an operator's internal `columns` to avoid name collisions."""
    return df.select(struct("*").alias("row"), *alias_columns(**columns))


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Undo `wrap_rows` and add `results`. A result replaces any input column of the same name, keeping its position."""
    row = col("row")
    columns = {
        name.lower(): row[name].alias(name) for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )
