"""DuckDB reference queries that give the tests the expected results of the imports and their audits."""

from __future__ import annotations

from waystone.functions.sql import (
    distance_m,
    in_box,
    parse_integer,
    is_valid_point,
    json_of_type,
    json_scalar,
    local_time,
    parse_number,
)
from waystone.sources.schemas import OSM_OBJECTS, REGISTRY_OBJECTS

_TIMESTAMP_COLUMNS = f"{local_time('_createdAt')} AS _createdAt, {local_time('_updatedAt')} AS _updatedAt"
_LIST_COLUMNS = ", ".join(
    f"to_json({name})::VARCHAR AS {name}"
    for name in ("personsTAGS", "yearTAGS", "extraTags")
)

OBJECTS_LANDING = f"""
SELECT DISTINCT * EXCLUDE (GeoLocalization) REPLACE ({_TIMESTAMP_COLUMNS}, {_LIST_COLUMNS}) FROM registry_object_changes"""
CENSUS_LANDING = f"SELECT DISTINCT * EXCLUDE (GeoLocalization) REPLACE ({_TIMESTAMP_COLUMNS}) FROM registry_census_changes"


def build_latest_versions_sql(
    changes_sql: str, order: str = "_updatedAt DESC NULLS LAST, change_id DESC"
) -> str:
    return f"""SELECT * EXCLUDE (change_id, run_date) FROM ({changes_sql})
               QUALIFY row_number() OVER (PARTITION BY _uid ORDER BY {order}) = 1"""


def build_merge_sql(target_table: str, batch_sql: str, comparison: str = "<>") -> str:
    """Build the merge query, with `merge_action`. Rows update if `comparison` holds for new vs. stored timestamp."""
    return f"""
    SELECT unnest(CASE WHEN merge_action = 'inserted' THEN b
                       WHEN merge_action = 'updated' THEN struct_update(b, _createdAt := s._createdAt) ELSE s END),
           merge_action
    FROM (SELECT s, b, CASE WHEN s._uid IS NULL THEN 'inserted' WHEN b._uid IS NULL THEN 'untouched'
                            WHEN b._updatedAt {comparison} s._updatedAt THEN 'updated'
                            ELSE 'unchanged' END AS merge_action
          FROM {target_table} s FULL JOIN ({batch_sql}) b ON s._uid = b._uid)"""


def _build_incremental_sql(changes_sql: str, target_table: str) -> str:
    cursor_sql = f"(SELECT max(_updatedAt) FROM {target_table})"
    return f"SELECT * FROM ({changes_sql}) WHERE _updatedAt > {cursor_sql} OR {cursor_sql} IS NULL"


def _build_sync_sql(target_table: str, changes_sql: str) -> str:
    return build_merge_sql(
        target_table,
        build_latest_versions_sql(_build_incremental_sql(changes_sql, target_table)),
    )


PENDING_OBJECT_CHANGES = _build_incremental_sql(OBJECTS_LANDING, "registry_objects")
OBJECTS_SYNC = f"SELECT * EXCLUDE (merge_action) FROM ({_build_sync_sql('registry_objects', OBJECTS_LANDING)})"
CENSUS_SYNC = f"SELECT * EXCLUDE (merge_action) FROM ({_build_sync_sql('registry_census', CENSUS_LANDING)})"
OBJECTS_FIRST_LOAD = build_latest_versions_sql(OBJECTS_LANDING)
OBJECTS_UPSERT_CHANGED = build_merge_sql(
    "registry_objects", build_latest_versions_sql(OBJECTS_LANDING, "change_id DESC")
)

# The recursive CTE tracks the timestamp of every record after each day's run.
OBJECTS_DAILY_RUNS = f"""
WITH RECURSIVE offers AS (
    SELECT run_date, _uid, max(_updatedAt) AS stamp, count(*) AS changes FROM ({OBJECTS_LANDING}) GROUP BY ALL),
days AS (SELECT run_date, sum(changes)::BIGINT AS delivered, row_number() OVER (ORDER BY run_date) AS day
    FROM offers GROUP BY 1),
state(day, _uid, is_stored, stamp, action) AS (
    SELECT 0::BIGINT, _uid, _id IS NOT NULL, _updatedAt, NULL::VARCHAR
    FROM registry_objects FULL JOIN (SELECT DISTINCT _uid FROM offers) USING (_uid)
    UNION ALL
    SELECT day, _uid, is_stored OR action IS NOT NULL, if(action IN ('inserted', 'updated'), offered, stamp), action
    FROM (SELECT days.day, s._uid, s.is_stored, s.stamp, o.stamp AS offered,
                 CASE WHEN o._uid IS NULL OR NOT coalesce(o.stamp > s.newest, s.newest IS NULL) THEN NULL
                      WHEN NOT s.is_stored THEN 'inserted' WHEN o.stamp <> s.stamp THEN 'updated'
                      ELSE 'unchanged' END AS action
          FROM (SELECT *, max(stamp) OVER () AS newest FROM state) s
          JOIN days ON days.day = s.day + 1
          LEFT JOIN offers o ON o.run_date = days.run_date AND o._uid = s._uid)),
accounts AS (
    SELECT day, lag(max(stamp)) OVER (ORDER BY day) AS cursor_before, max(stamp) AS cursor_after,
           count(action) AS batch_rows,
           count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'updated') AS updated,
           count(*) FILTER (action = 'unchanged') AS unchanged, count(*) FILTER (is_stored) AS table_rows
    FROM state GROUP BY day)
SELECT run_date, cursor_before, cursor_after, delivered, batch_rows, inserted, updated, unchanged, table_rows
FROM days JOIN accounts USING (day)"""

MISSED_CHANGES = f"""
WITH landed AS (
    SELECT *, (SELECT max(_updatedAt) FROM registry_objects) AS newest,
           max(_updatedAt) OVER (PARTITION BY _uid) AS last_change
    FROM ({OBJECTS_LANDING}))
SELECT change_id, c._uid AS record_uid, c._updatedAt AS updated_at, s._updatedAt AS stored_updated_at,
       CASE WHEN s._uid IS NULL THEN 'unknown_record'
            WHEN updated_at IS NULL OR stored_updated_at IS NULL THEN 'unstamped'
            WHEN updated_at > stored_updated_at THEN 'newer' WHEN updated_at = stored_updated_at THEN 'same'
            ELSE 'older' END AS reason,
       coalesce(last_change > newest, false) AS superseded
FROM landed c LEFT JOIN registry_objects s ON s._uid = c._uid
WHERE coalesce(c._updatedAt, newest) <= newest"""


def _build_history_sql(target_table: str, changes_sql: str) -> str:
    return f"""
    WITH versions AS (
        SELECT * FROM (SELECT *, NULL::BIGINT AS change_id FROM {target_table}
                       UNION ALL BY NAME SELECT * EXCLUDE (run_date) FROM ({changes_sql}))
        WHERE _updatedAt IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY _uid, _updatedAt ORDER BY change_id DESC NULLS FIRST) = 1)
    SELECT *, row_number() OVER record AS version_no, lead(_updatedAt) OVER record AS valid_to,
           valid_to IS NULL AS is_current
    FROM versions WINDOW record AS (PARTITION BY _uid ORDER BY _updatedAt)"""


OBJECT_VERSION_HISTORY = _build_history_sql("registry_objects", OBJECTS_LANDING)
CENSUS_VERSION_HISTORY = _build_history_sql("registry_census", CENSUS_LANDING)

_FIELD_PAIRS = ", ".join(
    f"{{'column_name': '{name}', 'old_value': earlier.{name}, 'new_value': later.{name}}}"
    for name in REGISTRY_OBJECTS.names[4:]
)

OBJECT_FIELD_CHANGES = f"""
WITH history AS ({OBJECT_VERSION_HISTORY})
SELECT record_uid, version_no, column_name, updated_at, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'edited' END AS change_kind
FROM (SELECT later._uid AS record_uid, later.version_no, later._updatedAt AS updated_at,
            unnest([{_FIELD_PAIRS}], recursive := true)
      FROM history later
          JOIN history earlier ON later._uid = earlier._uid AND later.version_no = earlier.version_no + 1)
WHERE old_value IS DISTINCT FROM new_value"""

_OSM_COLUMNS = ", ".join(OSM_OBJECTS.names)
_LOGGED_CURSOR = "(SELECT osm_base_timestamp FROM osm_sync_log ORDER BY run_at DESC, osm_base_timestamp DESC LIMIT 1)"

SYNC_STATUS = f"""
SELECT *, if(sync_cursor IS NULL, 'full', 'incremental') AS next_mode
FROM (SELECT 'registry_objects' AS table_name, count(*) AS row_count, max(_updatedAt) AS sync_cursor
            FROM registry_objects
      UNION ALL SELECT 'registry_census', count(*), max(_updatedAt) FROM registry_census
      UNION ALL SELECT 'osm_objects', count(*), make_timestamp(epoch_us({_LOGGED_CURSOR})) FROM osm_objects)"""


def _build_tag_value_sql(key: str) -> str:
    return f"[tag FOR tag IN tags IF tag.key = '{key}'][1].value"


WAYSIDE_NODES = f"""
SELECT DISTINCT id AS osm_id, type AS osm_type, lat, lon, {_build_tag_value_sql("historic")} AS historic_type,
       {", ".join(f"{_build_tag_value_sql(key)} AS {key}" for key in ("name", "material", "start_date", "description"))}, edited_at
FROM osm_elements WHERE type = 'node' AND historic_type IN ('wayside_cross', 'wayside_shrine')"""

EDITED_WAYSIDE_NODES = f"""
SELECT * EXCLUDE (edited_at) FROM ({WAYSIDE_NODES}) WHERE edited_at > {_LOGGED_CURSOR} OR {_LOGGED_CURSOR} IS NULL"""

TAG_REGIONS = f"""
SELECT osm_id, voivodeship, active, historic_type, lat, lon, count(*) OVER (PARTITION BY osm_id) AS box_count
FROM ({WAYSIDE_NODES}) JOIN region_boxes ON {in_box("lat", "lon")}"""


def _build_snapshot_batch_sql(nodes_sql: str) -> str:
    return f"""
    SELECT {_OSM_COLUMNS} FROM (SELECT *, TIMESTAMPTZ '2025-07-07 03:00:00+00' AS fetched_at FROM ({nodes_sql}))
    JOIN region_boxes ON active AND {in_box("lat", "lon")}
    QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY priority, voivodeship) = 1"""


def _build_upsert_sql(batch_sql: str) -> str:
    return f"""
    WITH batch AS ({batch_sql})
    SELECT * FROM osm_objects ANTI JOIN batch USING (osm_id)
    UNION ALL SELECT batch.* FROM batch LEFT JOIN osm_objects stored ON stored.osm_id = batch.osm_id"""


OSM_FIRST_LOAD = _build_snapshot_batch_sql(WAYSIDE_NODES)
OSM_ELEMENT_SYNC = _build_upsert_sql(_build_snapshot_batch_sql(EDITED_WAYSIDE_NODES))

_READABLE_RESPONSES = f"""
SELECT *, try_cast(regexp_extract({json_scalar("answer", "osm3s.timestamp_osm_base")},
    '^[0-9]{{4}}(-[0-9]{{2}}){{2}}T([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}Z$') AS TIMESTAMPTZ) AS snapshot_at
FROM (SELECT DISTINCT * EXCLUDE (body), {json_of_type("body", "OBJECT")} AS answer FROM osm_responses)
WHERE answer IS NOT NULL"""

OSM_RESPONSE_ROWS = f"""
SELECT response_id, position, run_date, {parse_integer(json_scalar("element", "id"))} AS osm_id,
       {json_scalar("element", "type")} AS osm_type, {json_scalar("element", "tags.historic")} AS historic_type,
       {parse_number(json_scalar("element", "lat"))} AS lat, {parse_number(json_scalar("element", "lon"))} AS lon,
       {json_scalar("element", "tags.name")} AS name, {json_scalar("element", "tags.material")} AS material,
       {json_scalar("element", "tags.start_date")} AS start_date,
       {json_scalar("element", "tags.description")} AS description,
       voivodeship, fetched_at, snapshot_at
FROM (SELECT * EXCLUDE (answer, elements), unnest(elements) AS element, unnest(range(len(elements))) AS position
      FROM (SELECT *, json_extract(answer, '$.elements[*]') AS elements FROM ({_READABLE_RESPONSES})))
WHERE json_type(element) = 'OBJECT'"""

_ACTIVE_ROWS = f"""
SELECT r.*, priority FROM ({OSM_RESPONSE_ROWS}) r JOIN region_boxes b ON b.voivodeship = r.voivodeship AND active"""

OSM_RESPONSE_SYNC = _build_upsert_sql(
    f"""SELECT {_OSM_COLUMNS} FROM ({_ACTIVE_ROWS})
        QUALIFY osm_id IS NULL
             OR row_number() OVER (PARTITION BY osm_id
                                   ORDER BY run_date DESC, priority, response_id DESC, position DESC) = 1"""
)

REGION_COUNTS = f"""
SELECT run_date, voivodeship, coalesce(elements, 0) AS region_rows, snapshot_at
FROM (SELECT DISTINCT run_date FROM osm_responses) JOIN region_boxes ON active
LEFT JOIN (SELECT run_date, voivodeship, count(*) AS elements FROM ({OSM_RESPONSE_ROWS}) GROUP BY ALL)
    USING (run_date, voivodeship)
LEFT JOIN (SELECT run_date, voivodeship, max(snapshot_at) AS snapshot_at FROM ({_READABLE_RESPONSES}) GROUP BY ALL)
    USING (run_date, voivodeship)"""

NEXT_CURSORS = f"""
SELECT run_date, sum(region_rows)::BIGINT AS batch_rows, max(snapshot_at) AS snapshot_at
FROM ({REGION_COUNTS}) GROUP BY ALL"""

OSM_SYNC_SUMMARY = f"""
WITH unknown AS (SELECT run_date, osm_id FROM ({_ACTIVE_ROWS}) ANTI JOIN osm_objects USING (osm_id)),
runs AS (
    SELECT run_date, coalesce(batch_rows, 0) AS batch_rows,
           coalesce(last_value(if(batch_rows > 0, snapshot_at, NULL) IGNORE NULLS) OVER (ORDER BY run_date),
               {_LOGGED_CURSOR}) AS next_cursor,
           (SELECT count(*) FROM osm_objects)
           + (SELECT count(DISTINCT osm_id) + count(*) - count(osm_id) FROM unknown
               WHERE unknown.run_date <= days.run_date) AS table_rows
    FROM (SELECT DISTINCT run_date FROM osm_responses) days LEFT JOIN ({NEXT_CURSORS}) USING (run_date)),
chained AS (SELECT *, coalesce(lag(next_cursor) OVER (ORDER BY run_date), {_LOGGED_CURSOR}) AS previous_cursor
    FROM runs)
SELECT chained.run_date, voivodeship, if(previous_cursor IS NULL, 'full', 'incremental') AS sync_mode,
       previous_cursor, next_cursor, region_rows, batch_rows, table_rows
FROM chained LEFT JOIN ({REGION_COUNTS}) counts ON counts.run_date = chained.run_date AND batch_rows > 0"""

OSM_UNIQUE_NODES = f"""
SELECT o.*, if(osm_id IS NULL, 1, count(*) OVER (PARTITION BY osm_id)) AS stored_rows
FROM osm_objects o LEFT JOIN region_boxes b ON b.voivodeship = o.voivodeship
QUALIFY osm_id IS NULL OR row_number() OVER (
    PARTITION BY osm_id
    ORDER BY priority, fetched_at DESC NULLS LAST, osm_type, historic_type, lat, lon, name, material, start_date,
             description, o.voivodeship) = 1"""

_CHANGED_COLUMNS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM c.{name}, '{name}', NULL)"
    for name in (
        "lat",
        "lon",
        "historic_type",
        "name",
        "material",
        "start_date",
        "description",
    )
)

OSM_DRIFT = f"""
WITH stored AS (SELECT * FROM ({OSM_UNIQUE_NODES}) WHERE osm_id IS NOT NULL), fresh AS ({OSM_FIRST_LOAD})
SELECT osm_id, 'changed' AS drift, concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
       if({is_valid_point("s.lat", "s.lon")} AND {is_valid_point("c.lat", "c.lon")},
          round({distance_m("s", "c")}, 2), NULL) AS moved_m
FROM stored s JOIN fresh c USING (osm_id) WHERE changed_columns <> ''
UNION ALL SELECT osm_id, 'missing', NULL, NULL FROM fresh ANTI JOIN stored USING (osm_id)
UNION ALL
SELECT osm_id, if(osm_id IN (SELECT id FROM osm_elements WHERE type = 'node'), 'deselected', 'removed'), NULL, NULL
FROM stored ANTI JOIN fresh USING (osm_id)"""
