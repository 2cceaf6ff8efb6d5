"""Register the raw tables and models in the persistent catalog and build the data dictionary."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit

from waystone.concurrency import run_concurrently
from waystone.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN
from waystone.functions.text import WHITE_SPACE, sql_literal
from waystone.operators.columns import alias_columns, union_all
from waystone.people.timeline import (
    FIRST_PLAUSIBLE_YEAR,
    LAST_PLAUSIBLE_YEAR,
    death_period_columns,
)
from waystone.plans.models import Model, build_models
from waystone.sites.shrines import (
    FIRST_SHRINE_TYPE,
    LAST_SHRINE_TYPE,
    OSM_TYPED_COLUMNS,
)
from waystone.sources import catalog, schemas
from waystone.sources.published import VersionedTable, publish_table
from waystone.streaming.records import maintain_records
from waystone.streaming.sites import maintain_map_table

LAYERS = ("raw", "staging", "intermediate", "marts")
# Maps each raw table to its source feed.
FEEDS = {**schemas.CHANGE_FEED_BY_TABLE, "osm_objects": "osm_responses"}


def layer_namespaces(prefix: str) -> dict[str, str]:
    """Return the namespace for each layer, such as `<prefix>_marts`."""
    return {layer: f"{prefix}_{layer}" for layer in LAYERS}


def publish_warehouse(
    feeds: Mapping[str, DataFrame],
    seeds: Mapping[str, str | None],
    boxes: DataFrame,
    warehouse: str,
    namespaces: Mapping[str, str],
) -> DataFrame:
    """Process the available data in the three streams, build the models, and register all twelve relations.

    `feeds` and `seeds` are keyed by raw table name. Returns the `data_dictionary`, which is also
    published under `<warehouse>/reports`.
    """
    spark = boxes.sparkSession

    def ingest_stream(name: str) -> Model:
        location = f"{warehouse}/streams/{name}"
        if name == "osm_objects":
            df = maintain_map_table(feeds[name], boxes, location, seeds[name])
        else:
            df = maintain_records(
                feeds[name], schemas.SCHEMA_BY_TABLE[name], location, seeds[name]
            )
        return Model(name, "raw", "table", publish_table(df, name, f"{warehouse}/raw"))

    raw_tables = run_concurrently(
        spark, *(partial(ingest_stream, name) for name in FEEDS)
    )
    models = [
        *raw_tables,
        *build_models(*(table.rows for table in raw_tables), warehouse).values(),
    ]
    register_models(models, warehouse, namespaces)
    publish_table(
        data_dictionary(spark.newSession(), models, namespaces),
        "data_dictionary",
        f"{warehouse}/reports",
    )
    return VersionedTable(spark, f"{warehouse}/reports/data_dictionary").read()


def register_models(
    models: list[Model], warehouse: str, namespaces: Mapping[str, str]
) -> None:
    """Register the raw tables and models. Fail before making changes if any name has a different owner."""
    spark = models[0].rows.sparkSession
    qualified_names = {
        model.name: f"{namespaces[model.layer]}.{model.name}" for model in models
    }
    for name in qualified_names.values():
        catalog.require_owned_or_absent(spark, name)
    for layer in LAYERS:
        location = sql_literal(f"{warehouse}/namespaces/{layer}")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespaces[layer]} LOCATION {location}"
        )
    for model in models:
        if model.materialization == "table":
            latest_version = VersionedTable(
                spark, f"{warehouse}/{model.layer}/{model.name}"
            ).parts()[-1]
            catalog.register_table(
                spark, qualified_names[model.name], latest_version.path
            )
    for view, query in _view_queries(spark, qualified_names).items():
        catalog.register_view(spark, qualified_names[view], query)


def data_dictionary(
    spark: SparkSession, models: list[Model], namespaces: Mapping[str, str]
) -> DataFrame:
    """Return row and null counts for every column of every relation, resolved through the session's catalog."""

    def profile_model(model: Model) -> DataFrame:
        name = f"{namespaces[model.layer]}.{model.name}"
        df = spark.table(name)
        counts = df.agg(
            expr("count(*) AS row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        return counts.selectExpr(
            "row_count", "posexplode(filled) AS (position, filled)"
        ).select(
            *alias_columns(
                relation_name=lit(model.name),
                column_name=lit(df.columns)[col("position")],
            ),
            lit(model.layer).alias("layer"),
            lit(
                "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
            ).alias("materialization"),
            *alias_columns(
                position=col("position").cast("bigint"), row_count=col("row_count")
            ),
            expr("row_count - filled AS null_count"),
        )

    return union_all(map(profile_model, models))


def _view_queries(
    spark: SparkSession, qualified_names: Mapping[str, str]
) -> dict[str, str]:
    """Return the SQL definitions of the three views, since a catalog can only persist views as SQL."""

    def trim_sql(column: str) -> str:
        return f"btrim({column}, {sql_literal(WHITE_SPACE)})"

    def parse_sql(column: str, pattern: str, sql_type: str) -> str:
        anchored_pattern = sql_literal(rf"\A{pattern}\z")
        return f"try_cast(regexp_substr({trim_sql(column)}, {anchored_pattern}) AS {sql_type})"

    def parse_coordinate_sql(column: str) -> str:
        return f"nullif(nullif({parse_sql(column, NUMBER_PATTERN, 'DOUBLE')}, double('inf')), double('-inf'))"

    return {
        "osm_typed": f"SELECT {', '.join(OSM_TYPED_COLUMNS)} FROM {qualified_names['osm_objects']}",
        "shrine_records": f"""
            SELECT * FROM (
                SELECT _uid AS record_uid,
                       {parse_sql("CustomDocumentTypeID", INTEGER_PATTERN, "BIGINT")} AS custom_document_type_id,
                       nullif({trim_sql("Place")}, '') AS place, nullif({trim_sql("Address")}, '') AS address,
                       nullif({trim_sql("AdditionalInfo")}, '') AS additional_info, `Year` AS year_raw,
                       {parse_coordinate_sql("GeoLat")} AS lat, {parse_coordinate_sql("GeoLon")} AS lon
                FROM {qualified_names["registry_objects"]})
            WHERE custom_document_type_id BETWEEN {FIRST_SHRINE_TYPE} AND {LAST_SHRINE_TYPE}""",
        "death_periods": f"""
            SELECT {", ".join(death_period_columns(spark.table(qualified_names["persons_table"]).columns))}
            FROM {qualified_names["persons_table"]} WHERE death_year BETWEEN {FIRST_PLAUSIBLE_YEAR} AND {LAST_PLAUSIBLE_YEAR}""",
    }
