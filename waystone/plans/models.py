"""Build and publish the nine models from the three raw tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from waystone.concurrency import run_concurrently
from waystone.contributors.statistics import user_stats_long
from waystone.operators.columns import union_all
from waystone.people.mentions import persons_table
from waystone.people.timeline import calendar_years, death_periods, death_timeline
from waystone.sites.duplicates import duplicate_candidates
from waystone.sites.pins import map_layer
from waystone.sites.shrines import osm_typed, shrine_records
from waystone.sources.published import publish_table, publish_view
from waystone.sources.scratch import release_staged, staged


class Model(NamedTuple):
    """A published model's metadata and a DataFrame that reads its output."""

    name: str
    layer: str
    materialization: str
    rows: DataFrame


def build_models(
    objects: DataFrame, census: DataFrame, osm_objects: DataFrame, output_dir: str
) -> dict[str, Model]:
    """Publish three views in the session and rebuild six tables under `<output_dir>/<layer>/<name>`.

    Independent models are built concurrently. A failed model keeps its previous table and its
    downstream models are skipped; the others finish before the exception is raised.
    """
    spark = objects.sparkSession
    models: dict[str, Model] = {}

    def create_view(layer: str, name: str, df: DataFrame) -> DataFrame:
        models[name] = Model(name, layer, "view", publish_view(df, name))
        return models[name].rows

    def create_table(layer: str, name: str, df: DataFrame) -> DataFrame:
        models[name] = Model(
            name, layer, "table", publish_table(df, name, f"{output_dir}/{layer}")
        )
        return models[name].rows

    def build_people_models() -> DataFrame:
        persons = create_table("staging", "persons_table", persons_table(objects))
        deaths = create_view("intermediate", "death_periods", death_periods(persons))
        return create_table("marts", "death_timeline", death_timeline(deaths))

    def build_site_models() -> None:
        records = staged(shrines.filter("lat IS NOT NULL AND lon IS NOT NULL"))
        run_concurrently(
            spark,
            lambda: create_table(
                "marts",
                "duplicate_candidates",
                duplicate_candidates(records, is_staged=True),
            ),
            lambda: create_table("marts", "map_layer", map_layer(osm, records)),
        )
        release_staged(records)

    osm = create_view("staging", "osm_typed", osm_typed(osm_objects))
    shrines = create_view("staging", "shrine_records", shrine_records(objects))
    run_concurrently(
        spark,
        build_people_models,
        build_site_models,
        lambda: create_table(
            "marts", "user_stats_long", user_stats_long(objects, census)
        ),
        lambda: create_table("marts", "calendar_years", calendar_years(spark)),
    )
    return models


def model_counts(models: Iterable[Model]) -> DataFrame:
    """Return one row per model with its layer, materialization and row count."""
    return union_all(
        row_count(
            model.rows,
            model=model.name,
            layer=model.layer,
            materialization=model.materialization,
        )
        for model in models
    )


def row_count(df: DataFrame, **labels: str) -> DataFrame:
    """Return a single row with `labels` as literal columns and the DataFrame's `row_count`."""
    return df.agg(
        *(lit(label).alias(name) for name, label in labels.items()),
        expr("count(*) AS row_count"),
    )
