"""Register published tables and views in the caller's Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from waystone.functions.text import sql_literal

# Table property that marks a catalog entry as owned by this library. Entries without it are never replaced.
OWNER_PROPERTY = "waystone.published"
_OWNER_TBLPROPERTIES = f"TBLPROPERTIES ('{OWNER_PROPERTY}' = 'true')"


class CatalogOwnershipError(ValueError):
    """Raised when a name belongs to a table or view that this library does not own."""


def require_owned_or_absent(spark: SparkSession, name: str) -> None:
    """Raise `CatalogOwnershipError` if the qualified name exists and is not owned by this library."""
    if not spark.catalog.tableExists(name):
        return
    if OWNER_PROPERTY not in dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()):
        raise CatalogOwnershipError(
            f"{name} exists and was not published by this library"
        )


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Create or update a table over a Parquet directory. The table is external, so dropping it keeps the files."""
    require_owned_or_absent(spark, name)
    schema = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {sql_literal(path)} {_OWNER_TBLPROPERTIES}"
        )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view over other catalog entries."""
    require_owned_or_absent(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} {_OWNER_TBLPROPERTIES} AS {query}")
