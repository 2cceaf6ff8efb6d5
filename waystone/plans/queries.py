"""Entry points for the multi-step jobs, which read from a data directory and write to scratch space."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from waystone.plans.catalog import FEEDS, layer_namespaces, publish_warehouse
from waystone.plans.models import build_models, model_counts
from waystone.plans.nightly import run_nightly_refresh
from waystone.plans.retention import ImportWithRetention
from waystone.sources.scratch import new_scratch_path
from waystone.sources.tables import find_table, read_table
from waystone.streaming.feeds import replay_feed


def model_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all nine models from the raw tables and return their row counts."""
    objects = read_table(spark, data_dir, "registry_objects", spread=True)
    census = read_table(spark, data_dir, "registry_census")
    osm_objects = read_table(spark, data_dir, "osm_objects")
    models = build_models(
        objects, census, osm_objects, output_dir or new_scratch_path(spark, "models")
    )
    return model_counts(models.values())


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline for the current UTC date and return each output's row count."""
    return run_nightly_refresh(
        spark, data_dir, new_scratch_path(spark, "warehouse"), datetime.now(UTC).date()
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models on the streamed tables, register all in new namespaces, and return the data dictionary."""
    return publish_warehouse(
        feeds={
            table: replay_feed(spark, data_dir, feed) for table, feed in FEEDS.items()
        },
        seeds={table: find_table(spark, data_dir, table) for table in FEEDS},
        boxes=read_table(spark, data_dir, "region_boxes"),
        warehouse=new_scratch_path(spark, "warehouse"),
        namespaces=layer_namespaces(f"heritage_{uuid.uuid4().hex[:8]}"),
    )


def version_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the document feed in daily batches, retain only the current versions, and return the version history."""
    job = ImportWithRetention(
        spark,
        new_scratch_path(spark, "retained"),
        seed=find_table(spark, data_dir, "registry_objects"),
    )
    return job.run(read_table(spark, data_dir, "registry_object_changes"))
