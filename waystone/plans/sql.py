"""DuckDB reference queries used to test the multi-step jobs."""

from __future__ import annotations

from waystone.contributors.sql import build_user_stats_sql
from waystone.imports.sql import CENSUS_SYNC, OBJECTS_SYNC, OSM_RESPONSE_SYNC
from waystone.people.sql import death_periods_sql, death_timeline_sql, persons_sql
from waystone.sites.sql import (
    duplicate_candidates_sql,
    map_layer_sql,
    shrine_records_sql,
)


def _model_counts_sql(objects: str, census: str, osm_objects: str) -> str:
    models = (
        ("osm_typed", "staging", "view", f"SELECT * FROM {osm_objects}"),
        ("shrine_records", "staging", "view", shrine_records_sql(objects)),
        ("persons_table", "staging", "table", persons_sql(objects)),
        ("death_periods", "intermediate", "view", death_periods_sql(objects)),
        ("death_timeline", "marts", "table", death_timeline_sql(objects)),
        ("duplicate_candidates", "marts", "table", duplicate_candidates_sql(objects)),
        ("map_layer", "marts", "table", map_layer_sql(objects, osm_objects)),
        ("user_stats_long", "marts", "table", build_user_stats_sql(objects, census)),
        ("calendar_years", "marts", "table", "SELECT * FROM range(1600, 2031)"),
    )
    return "\nUNION ALL ".join(
        f"""SELECT '{name}' AS model, '{layer}' AS layer, '{materialization}' AS materialization, count(*) AS row_count
            FROM ({query})"""
        for name, layer, materialization, query in models
    )


MODEL_BUILD = _model_counts_sql("registry_objects", "registry_census", "osm_objects")

NIGHTLY_REFRESH = f"""
WITH documents AS ({OBJECTS_SYNC}), pages AS ({CENSUS_SYNC}), map_rows AS ({OSM_RESPONSE_SYNC}),
models AS ({_model_counts_sql("documents", "pages", "map_rows")})
SELECT model AS output_name, 'model' AS stage, row_count FROM models
UNION ALL SELECT 'duplicate_report', 'report', row_count FROM models WHERE model = 'duplicate_candidates'
UNION ALL SELECT 'registry_objects', 'import', count(*) FROM documents
UNION ALL SELECT 'registry_census', 'import', count(*) FROM pages
UNION ALL SELECT 'osm_objects', 'import', count(*) FROM map_rows"""
