"""Nightly pipeline: run the three imports, build all models, then publish the duplicate report."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waystone.concurrency import run_concurrently
from waystone.imports.osm import MapImport
from waystone.imports.registry import RegistryImport
from waystone.operators.columns import union_all
from waystone.plans.models import build_models, row_count
from waystone.sites.report import publish_duplicate_report
from waystone.sources import schemas
from waystone.sources.published import publish_table
from waystone.sources.tables import find_table, read_table


def run_nightly_refresh(
    spark: SparkSession, data_dir: str, warehouse: str, run_date: date
) -> DataFrame:
    """Refresh the `warehouse` directory from the feeds in `data_dir` and return each output's row count.

    The warehouse contains `landing/`, `raw/`, the model layers and `reports/`. On the first run, its raw
    tables are seeded from those in `data_dir`, if present.

    Each stage reads the previous stage's output, and a failure aborts the remaining stages.
    Rerunning the same date skips completed imports and rebuilds everything downstream.
    """
    import_collection = partial(_import_collection, label=run_date.isoformat())
    imports = {
        "registry_objects": import_collection,
        "registry_census": import_collection,
        "osm_objects": _import_map,
    }
    raw_dfs = run_concurrently(
        spark,
        *(
            partial(run, spark, data_dir, warehouse, table)
            for table, run in imports.items()
        ),
    )
    models = build_models(*raw_dfs, warehouse)
    report = publish_duplicate_report(
        models["duplicate_candidates"].rows, f"{warehouse}/reports/duplicates", run_date
    )
    return union_all(
        [
            *(
                row_count(df, output_name=table, stage="import")
                for table, df in zip(imports, raw_dfs)
            ),
            *(
                row_count(model.rows, output_name=model.name, stage="model")
                for model in models.values()
            ),
            row_count(report, output_name="duplicate_report", stage="report"),
        ]
    )


def _import_collection(
    spark: SparkSession, data_dir: str, warehouse: str, table: str, label: str
) -> DataFrame:
    job = RegistryImport(
        spark,
        schemas.SCHEMA_BY_TABLE[table],
        landing=f"{warehouse}/landing/{table}",
        target=f"{warehouse}/raw/{table}",
        seed=find_table(spark, data_dir, table),
    )
    if label not in job.target.labels():
        job.run(read_table(spark, data_dir, schemas.CHANGE_FEED_BY_TABLE[table]), label)
    return job.target.read()


def _import_map(
    spark: SparkSession, data_dir: str, warehouse: str, table: str
) -> DataFrame:
    job = MapImport(
        spark,
        landing=f"{warehouse}/landing/{table}",
        target=f"{warehouse}/raw/{table}",
        sync_log=f"{warehouse}/raw/osm_sync_log",
        seed=find_table(spark, data_dir, table),
        log_seed=find_table(spark, data_dir, "osm_sync_log"),
    )
    responses = read_table(spark, data_dir, "osm_responses")
    boxes = publish_table(
        read_table(spark, data_dir, "region_boxes"), "region_boxes", f"{warehouse}/raw"
    )
    job.run_responses(responses, boxes, f"{warehouse}/reports/osm_sync")
    return job.target.read()
