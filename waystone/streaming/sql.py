"""DuckDB reference queries for tests: the expected output of each streaming job after all files are processed."""

from __future__ import annotations

from waystone.contributors.sql import build_user_stats_sql
from waystone.functions.sql import is_valid_point
from waystone.imports.sql import (
    CENSUS_LANDING,
    OBJECTS_LANDING,
    OSM_RESPONSE_ROWS,
    OSM_RESPONSE_SYNC,
    build_merge_sql,
    build_latest_versions_sql,
)
from waystone.people.sql import death_timeline_sql
from waystone.sites.sql import (
    VALID_POINTS,
    bucketed_distance_sql,
    is_within,
    valid_points_sql,
)


def _merge_changes_sql(target: str, changes: str) -> str:
    return f"SELECT * EXCLUDE (merge_action) FROM ({build_merge_sql(target, build_latest_versions_sql(changes), '>')})"


STREAMED_OBJECTS = _merge_changes_sql("registry_objects", OBJECTS_LANDING)
STREAMED_CENSUS = _merge_changes_sql("registry_census", CENSUS_LANDING)
STREAMED_MAP_TABLE = OSM_RESPONSE_SYNC
STREAMED_DEATH_TIMELINE = death_timeline_sql(f"({STREAMED_OBJECTS})")
STREAMED_USER_STATS = build_user_stats_sql(
    f"({STREAMED_OBJECTS})", f"({STREAMED_CENSUS})"
)

DUPLICATE_ALERTS = f"""
SELECT change_id, b.record_uid AS stored_uid, a.record_uid, a.custom_document_type_id, {bucketed_distance_sql("a", "b")}
FROM ({valid_points_sql(f"({OBJECTS_LANDING})", "change_id")}) a
JOIN ({VALID_POINTS}) b
    ON a.object_type = b.object_type AND a.record_uid <> b.record_uid AND {is_within("a", "b", 50)}"""

UNREGISTERED_NODES = f"""
SELECT * FROM (
    SELECT osm_id, historic_type, lat, lon, min(fetched_at) OVER node AS first_seen_at, fetched_at AS last_seen_at
    FROM ({OSM_RESPONSE_ROWS}) WHERE osm_id IS NOT NULL AND {is_valid_point()}
    WINDOW node AS (PARTITION BY osm_id)
    QUALIFY row_number() OVER (node ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1) a
ANTI JOIN ({VALID_POINTS}) b ON {is_within("a", "b", 50)}"""

HOURLY_EDITS = f"""
SELECT date_trunc('hour', _updatedAt) AS hour_start, count(*) AS changes, count(DISTINCT _uid) AS records,
       count(*) FILTER (_updatedAt < (run_date - 1) + TIME '02:00') AS late_changes
FROM ({OBJECTS_LANDING}) WHERE _updatedAt IS NOT NULL GROUP BY 1"""

CONTRIBUTOR_SESSIONS = f"""
WITH paced AS (
    SELECT CreateUserID AS create_user_id, _uid, _updatedAt AS stamp,
           _updatedAt > lag(_updatedAt) OVER (PARTITION BY CreateUserID ORDER BY _updatedAt) + INTERVAL 30 MINUTE
               AS after_pause
    FROM ({OBJECTS_LANDING}) WHERE _updatedAt IS NOT NULL AND CreateUserID IS NOT NULL)
SELECT create_user_id, min(stamp) AS session_start, max(stamp) AS session_end, count(*) AS changes,
       count(DISTINCT _uid) AS records
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY create_user_id ORDER BY stamp) AS session FROM paced)
GROUP BY create_user_id, session"""
