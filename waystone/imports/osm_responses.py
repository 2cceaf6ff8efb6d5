"""Parse saved Overpass API responses. All functions except `deduplicate_elements` also support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, try_to_timestamp

from waystone.functions.parsing import integer, number, parse_utc_timestamp
from waystone.imports.osm_elements import TAG_COLUMNS
from waystone.operators.columns import alias_columns
from waystone.operators.json_text import with_parsed_json
from waystone.operators.merge import deduplicate_by_key
from waystone.sources.schemas import OSM_OBJECTS, OSM_RESPONSES

# The fields parsed from an Overpass API response. Numbers are read as strings because some are quoted.
BODY_SCHEMA = (
    "STRUCT<osm3s: STRUCT<timestamp_osm_base: STRING>,"
    " elements: ARRAY<STRUCT<id: STRING, type: STRING, lat: STRING, lon: STRING,"
    f" tags: STRUCT<{', '.join(f'{key}: STRING' for key in TAG_COLUMNS.values())}>>>>"
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add `readable`, `snapshot_at` and the `elements` array. Only malformed responses keep their raw body.

    A body is readable if it is a single complete JSON object, even if it has no elements or snapshot time.
    """
    return with_parsed_json(responses, "body", "answer", BODY_SCHEMA).select(
        *(name for name in OSM_RESPONSES.names if name != "body"),
        *alias_columns(
            body=expr("IF(answer IS NULL, body, NULL)"),
            readable=isnotnull("answer"),
            snapshot_at=parse_utc_timestamp(col("answer.osm3s.timestamp_osm_base")),
        ),
        "answer.elements",
    )


def parse_distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate and parse responses. Rows that share a `response_id` are assumed to be identical."""
    return parse_responses(responses.dropDuplicates(["response_id"]))


def get_unreadable_responses(parsed: DataFrame) -> DataFrame:
    """Return malformed responses in their raw form for quarantine."""
    return parsed.filter("NOT readable").select(*OSM_RESPONSES.names)


def normalize_osm(df: DataFrame) -> DataFrame:
    """Cast the id, coordinates and fetch time to their target types. Invalid values become null."""
    fetched_at = try_to_timestamp("fetched_at")
    return df.withColumns(
        {
            "osm_id": integer("osm_id"),
            "lat": number("lat"),
            "lon": number("lon"),
            "fetched_at": fetched_at,
        }
    )


def explode_elements(parsed: DataFrame) -> DataFrame:
    """Explode each response into one typed row per non-null element, without further filtering or deduplication."""
    exploded = (
        parsed.selectExpr("*", "posexplode_outer(elements) AS (index, element)")
        .filter("element IS NOT NULL")
        .selectExpr(
            *("response_id", "run_date", "voivodeship", "fetched_at", "snapshot_at"),
            "CAST(index AS BIGINT) AS position",
            *(
                "element.id AS osm_id",
                "element.type AS osm_type",
                "element.lat",
                "element.lon",
            ),
            *(f"element.tags.{key} AS {column}" for column, key in TAG_COLUMNS.items()),
        )
    )
    return normalize_osm(exploded).select(
        "response_id", "position", "run_date", *OSM_OBJECTS.names, "snapshot_at"
    )


def get_active_elements(parsed: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the exploded elements of all active boxes, including duplicates, each with its box's `priority`."""
    return explode_elements(parsed).join(
        boxes.filter("active").select("voivodeship", "priority"), "voivodeship"
    )


def dedup_order() -> Column:
    """Return the deduplication sort key. The maximum is kept: latest run, preferred box, then last delivered."""
    return expr(
        "struct(run_date, -CAST(priority AS BIGINT) AS preference, response_id, position)"
    )


def deduplicate_elements(elements: DataFrame, *, per_run: bool = False) -> DataFrame:
    """Deduplicate `get_active_elements` rows by node, or by run and node. Each element with a null id is kept once."""
    with_origin = elements.withColumn(
        "_origin", expr("IF(osm_id IS NULL, struct(response_id, position), NULL)")
    )
    keys = ["run_date", "osm_id", "_origin"] if per_run else ["osm_id", "_origin"]
    return deduplicate_by_key(with_origin, keys, [dedup_order()]).drop("_origin")


def drop_superseded_rows(deduplicated: DataFrame, imported: DataFrame) -> DataFrame:
    """Keep the deduplicated rows whose `dedup_order` exceeds that of every `imported` active element for the same node."""
    max_imported_order = (
        imported.filter("osm_id IS NOT NULL")
        .groupBy("osm_id")
        .agg(F.max(dedup_order()).alias("_held"))
    )
    return (
        deduplicated.join(max_imported_order, "osm_id", "left")
        .filter(isnull("_held") | (dedup_order() > col("_held")))
        .drop("_held")
    )
