"""DuckDB reference SQL for the shrine and map queries, used to compute expected results in tests."""

from __future__ import annotations

from waystone.functions.sql import (
    WHITE_SPACE,
    distance_m,
    first_year,
    parse_integer,
    is_valid_point,
    non_blank,
    parse_number,
)
from waystone.imports.sql import OBJECTS_SYNC, OSM_UNIQUE_NODES


def shrine_records_sql(objects_table: str, extra_columns: str = "") -> str:
    return f"""
    SELECT _uid AS record_uid, {parse_integer("CustomDocumentTypeID")} AS custom_document_type_id,
           {non_blank("Place")} AS place, {non_blank("Address")} AS address,
           {non_blank("AdditionalInfo")} AS additional_info,
           Year AS year_raw, {parse_number("GeoLat")} AS lat, {parse_number("GeoLon")} AS lon, {extra_columns}
    FROM {objects_table} WHERE custom_document_type_id IN (1, 2, 3, 4, 5)"""


def valid_points_sql(objects_table: str, extra_columns: str = "") -> str:
    return f"""SELECT *, 'typ_' || custom_document_type_id AS object_type
               FROM ({shrine_records_sql(objects_table, extra_columns)}) WHERE {is_valid_point()}"""


def is_within(a: str, b: str, radius_m: int) -> str:
    """Build a distance predicate. The latitude prefilter is only an optimization: 0.01 degrees is over 1 km."""
    return f"{b}.lat BETWEEN {a}.lat - 0.01 AND {a}.lat + 0.01 AND {distance_m(a, b)} <= {radius_m}"


def bucketed_distance_sql(a: str, b: str) -> str:
    return f"""round({distance_m(a, b)}, 2) AS distance_m,
        CASE WHEN distance_m > 25 THEN '25-50m' WHEN distance_m > 10 THEN '10-25m' WHEN distance_m > 5 THEN '5-10m'
             ELSE '0-5m' END AS distance_bucket"""


def duplicate_candidates_sql(objects_table: str) -> str:
    pair_columns = (
        "record_uid",
        "custom_document_type_id",
        "object_type",
        "place",
        "address",
        "additional_info",
    )
    return f"""
    WITH points AS ({valid_points_sql(objects_table)})
    SELECT {", ".join(f"{side}.{name} AS {name}_{side}" for name in pair_columns for side in "ab")},
           a.year_raw AS year_a, b.year_raw AS year_b, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
           {bucketed_distance_sql("a", "b")}
    FROM points a JOIN points b ON a.object_type = b.object_type AND {is_within("a", "b", 50)}
    WHERE a.record_uid < b.record_uid"""


def _format_degrees(degrees: str) -> str:
    return f"regexp_replace(try_cast({degrees}::VARCHAR AS DECIMAL(18, 7))::VARCHAR, '[.]?0*$', '')"


def map_layer_sql(objects_table: str, osm_table: str) -> str:
    return f"""
    SELECT *, {_format_degrees("lat")} || ', ' || {_format_degrees("lon")} AS lat_lon,
           historic_type || ' | ' || ifnull(description, 'brak opisu')
               || ' | ' || ifnull(start_date, '') AS tooltip_text
    FROM (SELECT 'osm' AS pin_source, osm_id::VARCHAR AS source_record_id, lat, lon, historic_type, start_date,
                description
          FROM {osm_table} WHERE voivodeship = 'malopolskie'
          UNION ALL
          SELECT 'registry', record_uid, lat, lon, 'typ_' || custom_document_type_id, year_raw,
                 nullif(concat_ws(' | ', place, address, additional_info), '')
          FROM ({shrine_records_sql(objects_table)}))
    WHERE lat + lon IS NOT NULL"""


OSM_TYPED = "SELECT * FROM osm_objects"
SHRINE_RECORDS = shrine_records_sql("registry_objects")
VALID_POINTS = valid_points_sql("registry_objects")
DUPLICATE_CANDIDATES = duplicate_candidates_sql("registry_objects")
MAP_LAYER = map_layer_sql("registry_objects", "osm_objects")
OSM_PINS = f"SELECT * FROM ({MAP_LAYER}) WHERE pin_source = 'osm'"
REGISTRY_PINS = f"SELECT * FROM ({MAP_LAYER}) WHERE pin_source = 'registry'"

_VALID_NODES = f"SELECT * FROM ({OSM_UNIQUE_NODES}) WHERE osm_id IS NOT NULL AND {is_valid_point()}"


def _cell(name: str) -> str:
    cell = f"coalesce({name}::VARCHAR, '')"
    for character, entity in (
        ("&", "amp"),
        ("<", "lt"),
        (">", "gt"),
        ('"', "quot"),
        ("''", "#x27"),
    ):
        cell = f"replace({cell}, '{character}', '&{entity};')"
    return f"{cell} AS {name}"


_REPORT_COLUMNS = [
    f"{name}_{side}"
    for name in ("record_uid", "custom_document_type_id", "address", "place", "year")
    for side in "ab"
]

DUPLICATE_REPORT = f"""
SELECT row_no, {", ".join(map(_cell, _REPORT_COLUMNS))}, {_cell("distance_m")}, pair_count
FROM (SELECT *, row_number() OVER (ORDER BY distance_m, record_uid_a, record_uid_b) AS row_no,
            count(*) OVER () AS pair_count
      FROM ({DUPLICATE_CANDIDATES}))"""


def _word_set(text: str) -> str:
    return f"list_distinct(regexp_split_to_array(lower({text}), '{WHITE_SPACE}+'))"


def _encode_single_byte(text: str) -> str:
    """Encode each code point as its index in the pair's alphabet, since DuckDB computes edit distance in bytes."""
    characters = f"regexp_extract_all(lower({text}), '(?s).')"
    return f"array_to_string([chr(list_position(alphabet, letter)::INT) FOR letter IN {characters}], '')"


DUPLICATE_EVIDENCE = f"""
SELECT record_uid_a, record_uid_b, distance_m, a.CreateUserID = b.CreateUserID AS same_creator,
       {first_year("year_a")} = {first_year("year_b")} AS same_year,
       levenshtein({_encode_single_byte("address_a")}, {_encode_single_byte("address_b")}) AS address_edits,
       if(additional_info_a || additional_info_b IS NULL, NULL,
          len(list_intersect(words_a, words_b)) / len(list_distinct(words_a || words_b))) AS info_similarity
FROM (SELECT *, {_word_set("additional_info_a")} AS words_a, {_word_set("additional_info_b")} AS words_b,
             list_sort(list_distinct(regexp_extract_all(lower(address_a || address_b), '(?s).'))) AS alphabet
      FROM ({DUPLICATE_CANDIDATES}))
JOIN registry_objects a ON a._uid = record_uid_a JOIN registry_objects b ON b._uid = record_uid_b"""

DUPLICATE_CANDIDATES_DELTA = f"""
SELECT record_uid_a, record_uid_b,
       CASE WHEN earlier.distance_m IS NULL THEN 'new' WHEN later.distance_m IS NULL THEN 'resolved'
            ELSE 'moved' END AS pair_change,
       earlier.distance_m AS distance_before_m, later.distance_m AS distance_after_m
FROM ({DUPLICATE_CANDIDATES}) earlier
FULL JOIN ({duplicate_candidates_sql(f"({OBJECTS_SYNC})")}) later USING (record_uid_a, record_uid_b)
WHERE earlier.distance_m IS DISTINCT FROM later.distance_m"""

OSM_DUPLICATE_CANDIDATES = f"""
WITH nodes AS ({_VALID_NODES})
SELECT a.osm_id AS osm_id_a, b.osm_id AS osm_id_b, a.historic_type, a.voivodeship AS voivodeship_a,
       b.voivodeship AS voivodeship_b, {bucketed_distance_sql("a", "b")}
FROM nodes a JOIN nodes b ON a.historic_type = b.historic_type AND a.osm_id < b.osm_id AND {is_within("a", "b", 50)}"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE pairs AS ({DUPLICATE_CANDIDATES}),
links AS (SELECT unnest([record_uid_a, record_uid_b]) AS here, unnest([record_uid_b, record_uid_a]) AS there
    FROM pairs),
reached(origin, record_uid) AS (SELECT here, here FROM links UNION SELECT origin, there FROM reached
    JOIN links ON here = record_uid),
members AS (SELECT record_uid, min(origin) AS cluster_uid, count(*) AS cluster_size FROM reached GROUP BY ALL),
totals AS (
    SELECT cluster_uid, count(*) AS cluster_pairs, min(custom_document_type_id_a) AS custom_document_type_id
    FROM members JOIN pairs ON record_uid = record_uid_a GROUP BY 1)
SELECT * FROM members JOIN totals USING (cluster_uid)"""

_OLDEST_FIRST = "ORDER BY _createdAt NULLS LAST, record_uid"

DUPLICATE_MERGED_RECORDS = f"""
SELECT first(record_uid {_OLDEST_FIRST}) AS record_uid,
       first(s.custom_document_type_id {_OLDEST_FIRST}) AS custom_document_type_id,
       any_value(place {_OLDEST_FIRST}) AS place, any_value(address {_OLDEST_FIRST}) AS address,
       any_value(additional_info {_OLDEST_FIRST}) AS additional_info, any_value(year_raw {_OLDEST_FIRST}) AS year_raw,
       first(lat {_OLDEST_FIRST}) AS lat, first(lon {_OLDEST_FIRST}) AS lon, count(*) AS members
FROM ({shrine_records_sql("registry_objects", "_createdAt")}) s LEFT JOIN ({DUPLICATE_CLUSTERS}) USING (record_uid)
GROUP BY coalesce(cluster_uid, record_uid)"""

SHRINE_ENSEMBLES = f"""
WITH RECURSIVE points AS ({VALID_POINTS}),
links AS (SELECT a.record_uid AS here, b.record_uid AS there FROM points a JOIN points b ON {is_within("a", "b", 100)}),
counted AS (SELECT here AS record_uid, count(*) AS neighbours FROM links GROUP BY ALL),
cores AS (SELECT record_uid FROM counted WHERE neighbours >= 5),
reached(origin, record_uid) AS (
    SELECT record_uid, record_uid FROM cores
    UNION SELECT origin, there FROM reached JOIN cores USING (record_uid) JOIN links ON here = record_uid)
SELECT record_uid, CASE WHEN neighbours >= 5 THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'alone' END AS role,
       neighbours, min(origin) AS ensemble_uid
FROM counted LEFT JOIN reached USING (record_uid) GROUP BY record_uid, neighbours"""

COVERAGE_GAPS = f"""
WITH pins AS (SELECT * FROM ({MAP_LAYER}) WHERE {is_valid_point()})
SELECT *, if(pin_source = 'osm', 'registry', 'osm') AS missing_in
FROM pins a ANTI JOIN pins b ON a.pin_source <> b.pin_source AND {is_within("a", "b", 50)}"""

COVERAGE_BY_CELL = f"""
SELECT floor(lat * 10)::BIGINT AS cell_lat, floor(lon * 10)::BIGINT AS cell_lon,
       count(*) FILTER (pin_source = 'osm' AND missing_in IS NULL) AS osm_pins,
       count(*) FILTER (pin_source = 'registry' AND missing_in IS NULL) AS registry_pins,
       count(*) FILTER (missing_in = 'registry') AS osm_only, count(*) FILTER (missing_in = 'osm') AS registry_only,
       1 - osm_only / nullif(osm_pins, 0) AS registry_coverage,
       1 - registry_only / nullif(registry_pins, 0) AS osm_coverage
FROM (SELECT * FROM ({COVERAGE_GAPS}) UNION ALL BY NAME SELECT * FROM ({MAP_LAYER}) WHERE {is_valid_point()})
GROUP BY 1, 2"""

MAP_TILE_COUNTS = f"""
SELECT zoom::INT AS zoom, least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1)::BIGINT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::BIGINT AS tile_y,
       count(*) FILTER (pin_source = 'osm') AS osm_pins, count(*) FILTER (pin_source = 'registry') AS registry_pins,
       avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM (SELECT *, unnest(range(15)) AS zoom FROM ({MAP_LAYER}) WHERE abs(lat) <= 85.05 AND abs(lon) <= 180)
GROUP BY 1, 2, 3"""

NEAREST_OSM_NODE = f"""
SELECT record_uid, best.osm_id, best.historic_type, best.distance_m
FROM (SELECT record_uid,
            min({{'distance_m': round({distance_m("a", "b")}, 2), 'osm_id': osm_id, 'historic_type': historic_type}})
                             FILTER (osm_id IS NOT NULL) AS best
      FROM ({VALID_POINTS}) a LEFT JOIN ({_VALID_NODES}) b ON true GROUP BY 1)"""

# Greedy matching: each step accepts the closest remaining pair and drops the pairs that share its record or node.
CONFLATED_SITES = f"""
WITH RECURSIVE records AS ({VALID_POINTS}), nodes AS ({_VALID_NODES}),
walk(step, record_uid, osm_id, distance_m) AS (
    SELECT 0, record_uid, osm_id, round({distance_m("a", "b")}, 2) FROM records a
    JOIN nodes b ON {is_within("a", "b", 50)}
    UNION ALL
    SELECT step + 1, record_uid, osm_id, distance_m FROM walk
    WINDOW turn AS (ORDER BY distance_m, record_uid, osm_id)
    QUALIFY record_uid <> first_value(record_uid) OVER turn AND osm_id <> first_value(osm_id) OVER turn),
accepted AS (SELECT * FROM walk
    QUALIFY row_number() OVER (PARTITION BY step ORDER BY distance_m, record_uid, osm_id) = 1)
SELECT record_uid, osm_id, CASE WHEN osm_id IS NULL THEN 'registry' WHEN record_uid IS NULL THEN 'osm'
       ELSE 'both' END AS known_to,
       coalesce(records.lat, nodes.lat) AS lat, coalesce(records.lon, nodes.lon) AS lon, distance_m
FROM records LEFT JOIN accepted USING (record_uid) FULL JOIN nodes USING (osm_id)"""

PLACE_GAZETTEER = f"""
WITH records AS (
    SELECT {non_blank("Place")} AS spelling, is_census, {parse_number("GeoLat")} AS lat, {parse_number("GeoLon")} AS lon,
           {is_valid_point()} AND NOT (lat = 0 AND lon = 0) AS is_located
    FROM (SELECT Place, GeoLat, GeoLon, false AS is_census FROM registry_objects
          UNION ALL SELECT Place, GeoLat, GeoLon, true FROM registry_census))
SELECT lower(spelling) AS place_key, first(spelling ORDER BY uses DESC, spelling) AS place_name,
       count(*) FILTER (NOT is_census) AS object_records, count(*) FILTER (is_census) AS census_records,
       count(*) FILTER (is_located) AS located_records,
       median(lat) FILTER (is_located) AS lat, median(lon) FILTER (is_located) AS lon
FROM (SELECT *, count(*) OVER (PARTITION BY spelling) AS uses FROM records WHERE spelling IS NOT NULL) GROUP BY 1"""
