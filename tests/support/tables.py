"""Helpers for building small test tables from Python rows."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waystone.sources.schemas import SCHEMA_BY_TABLE
from waystone.sources.tables import table_path


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the named table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMA_BY_TABLE[name]))


def create_table_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, using `create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMA_BY_TABLE[name])


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema. Converting through Arrow avoids starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def write_data_dir(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all declared tables to `data_dir` as Parquet. Those missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMA_BY_TABLE:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
