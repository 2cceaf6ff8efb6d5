"""DuckDB reference queries used to test the data quality checks."""

from __future__ import annotations

from waystone.functions.sql import (
    in_box,
    parse_integer,
    is_valid_point,
    json_of_type,
    non_blank,
    parse_number,
)
from waystone.sites.sql import shrine_records_sql


def _collection_checks(list_column: str) -> dict[str, str]:
    return {
        "no_creator": f"{non_blank('CreateUserID')} IS NULL",
        "unstamped": "_updatedAt IS NULL",
        "bad_point": f"NOT {is_valid_point(parse_number('GeoLat'), parse_number('GeoLon'))}",
        "bad_list": f"{list_column} IS NOT NULL AND {json_of_type(list_column, 'ARRAY')} IS NULL",
    }


_CHECKS = {
    "registry_objects": {
        **_collection_checks("Persons"),
        "bad_type": f"{parse_integer('CustomDocumentTypeID')} IS NULL",
    },
    "registry_census": _collection_checks("FamilyInfo"),
    "osm_objects": {
        "no_id": "osm_id IS NULL",
        "repeated_id": "osm_id IN (SELECT osm_id FROM osm_objects GROUP BY 1 HAVING count(*) > 1)",
        "bad_point": f"NOT {is_valid_point()}",
    },
}

SOURCE_QUALITY_CHECKS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS check_name, (SELECT count(*) FROM {table}) AS checked_rows,
               count(*) AS failed_rows FROM {table} WHERE {failure_condition}"""
    for table, checks in _CHECKS.items()
    for name, failure_condition in checks.items()
)


def _fits(lat: str, lon: str) -> str:
    return f"EXISTS (SELECT 1 FROM region_boxes WHERE {in_box(lat, lon)})"


COORDINATE_REPAIRS = f"""
SELECT * EXCLUDE (y, x), CASE problem WHEN 'decimal_comma' THEN y WHEN 'swapped' THEN x END AS repaired_lat,
       CASE problem WHEN 'decimal_comma' THEN x WHEN 'swapped' THEN y END AS repaired_lon
FROM (
    SELECT record_uid, GeoLat AS geo_lat_raw, GeoLon AS geo_lon_raw, y, x,
           CASE WHEN {non_blank("GeoLat")} IS NULL OR {non_blank("GeoLon")} IS NULL THEN 'missing'
                WHEN y IS NULL OR x IS NULL THEN 'unreadable' WHEN {_fits("y", "x")} THEN 'decimal_comma'
                WHEN {_fits("x", "y")} THEN 'swapped' WHEN y = 0 AND x = 0 THEN 'zero'
                WHEN NOT {is_valid_point("y", "x")} THEN 'out_of_range' ELSE 'outside_boxes' END AS problem
    FROM (SELECT *, {parse_number("replace(GeoLat, ',', '.')")} AS y, {parse_number("replace(GeoLon, ',', '.')")} AS x
          FROM ({shrine_records_sql("registry_objects", "GeoLat, GeoLon")}) WHERE NOT {_fits("lat", "lon")}))"""
