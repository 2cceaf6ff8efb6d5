"""Entry points that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waystone.concurrency import run_concurrently
from waystone.operators.columns import union_all
from waystone.quality import checks, repairs
from waystone.sources.tables import read_table


def source_quality_checks(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Validate the schemas and rows of the three raw tables, and quarantine failing rows."""

    def run_checks(name: str) -> DataFrame:
        return checks.check_table(
            name, read_table(spark, data_dir, name, spread=True), quarantine_dir
        )

    return union_all(
        run_concurrently(
            spark, *(partial(run_checks, name) for name in checks.CHECKS_BY_TABLE)
        )
    )


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shrine records dropped or misplaced due to bad coordinates, with a suggested repair where possible."""
    objects = read_table(spark, data_dir, "registry_objects")
    return repairs.coordinate_repairs(
        objects, read_table(spark, data_dir, "region_boxes")
    )
