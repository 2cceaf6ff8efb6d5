"""Build the map layer, with one pin per registry or OSM shrine, and its tile pyramid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from waystone.functions.geo import format_coordinate
from waystone.operators.columns import alias_expressions
from waystone.sites.shrines import TYPE_PREFIX

# Default region filter for the OSM nodes in the map layer.
DEFAULT_MAP_REGION = "malopolskie"
# Tooltip field separator and fallback text (Polish for "no description").
SEPARATOR = " | "
NO_DESCRIPTION = "brak opisu"

# Maximum latitude covered by Web Mercator tiles.
MAX_TILE_LAT = 85.05

_HAS_POINT = "lat IS NOT NULL AND lon IS NOT NULL"


def _to_pins(df: DataFrame, source: str, id_column: str) -> DataFrame:
    """Project to the map layer schema. A null type gives a null tooltip; an empty description is not replaced."""
    tooltip_fields = f"historic_type, ifnull(description, '{NO_DESCRIPTION}'), ifnull(start_date, '')"
    tooltip = f"concat_ws('{SEPARATOR}', {tooltip_fields})"
    return df.select(
        lit(source).alias("pin_source"),
        expr(f"CAST({id_column} AS STRING) AS source_record_id"),
        *("lat", "lon", "historic_type", "start_date", "description"),
        concat(format_coordinate("lat"), lit(", "), format_coordinate("lon")).alias(
            "lat_lon"
        ),
        expr(f"IF(historic_type IS NULL, NULL, {tooltip}) AS tooltip_text"),
    )


def build_osm_pins(
    osm_objects: DataFrame, region: str = DEFAULT_MAP_REGION
) -> DataFrame:
    """Build a pin for each OSM row in the region with non-null coordinates."""
    return _to_pins(
        osm_objects.filter(col("voivodeship") == region).filter(_HAS_POINT),
        "osm",
        "osm_id",
    )


def build_record_descriptions(shrines: DataFrame) -> DataFrame:
    """Keep shrines with non-null coordinates and concatenate their text fields into `description` (null if empty)."""
    description = expr(
        f"nullif(concat_ws('{SEPARATOR}', place, address, additional_info), '')"
    )
    return shrines.filter(_HAS_POINT).withColumn("description", description)


def build_registry_pins(shrines: DataFrame, source: str = "registry") -> DataFrame:
    """Build a pin for each shrine record with non-null coordinates, without region or range checks."""
    pin_records = build_record_descriptions(shrines).selectExpr(
        "*",
        f"concat('{TYPE_PREFIX}', custom_document_type_id) AS historic_type",
        "year_raw AS start_date",
    )
    return _to_pins(pin_records, source, "record_uid")


def map_layer(
    osm_objects: DataFrame, shrines: DataFrame, region: str = DEFAULT_MAP_REGION
) -> DataFrame:
    """Union the OSM and registry pins. An object present in both sources appears twice."""
    return build_osm_pins(osm_objects, region).unionByName(build_registry_pins(shrines))


def count_pins_by_tile(pins: DataFrame, max_zoom: int = 14) -> DataFrame:
    """Compute pin counts by source and the mean position for each Web Mercator tile, from zoom 0 to `max_zoom`.

    Pins are aggregated once at `max_zoom`, and those partial aggregates are rolled up to the lower zoom levels.
    """
    tiles_per_axis = 2**max_zoom
    max_zoom_tiles = (
        pins.filter(f"abs(lat) <= {MAX_TILE_LAT}D AND abs(lon) <= 180")
        .groupBy(
            *alias_expressions(
                x=f"least(floor({tiles_per_axis} * (lon + 180) / 360), {tiles_per_axis - 1})",
                y=f"floor({tiles_per_axis} * (1 - asinh(tan(radians(lat))) / pi()) / 2)",
            )
        )
        .agg(
            *alias_expressions(
                pins="count(*)",
                osm="count_if(pin_source = 'osm')",
                lats="sum(lat)",
                lons="sum(lon)",
            )
        )
    )
    return (
        max_zoom_tiles.withColumn("zoom", expr(f"explode(sequence(0, {max_zoom}))"))
        .selectExpr(
            "*",
            *(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}" for axis in "xy"),
        )
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            *alias_expressions(
                osm_pins="sum(osm)",
                registry_pins="sum(pins - osm)",
                mean_lat="sum(lats) / sum(pins)",
                mean_lon="sum(lons) / sum(pins)",
            )
        )
    )
