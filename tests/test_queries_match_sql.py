"""Compare every query that has an exact expected result with its brute-force reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.comparing import assert_same_table, run_sql
from tests.support.sessions import create_stress_session
from waystone.contributors import queries as contributors
from waystone.contributors import sql as contributors_sql
from waystone.imports import queries as imports
from waystone.imports import sql as imports_sql
from waystone.people import queries as people
from waystone.people import sql as people_sql
from waystone.plans import queries as plans
from waystone.plans import sql as plans_sql
from waystone.quality import queries as quality
from waystone.quality import sql as quality_sql
from waystone.sites import queries as sites
from waystone.sites import sql as sites_sql
from waystone.streaming import queries as streaming
from waystone.streaming import sql as streaming_sql

SQL_BY_QUERY = {
    imports.objects_sync: imports_sql.OBJECTS_SYNC,
    imports.census_sync: imports_sql.CENSUS_SYNC,
    imports.objects_first_load: imports_sql.OBJECTS_FIRST_LOAD,
    imports.objects_daily_runs: imports_sql.OBJECTS_DAILY_RUNS,
    imports.objects_landing: imports_sql.OBJECTS_LANDING,
    imports.objects_upsert_changed: imports_sql.OBJECTS_UPSERT_CHANGED,
    imports.pending_object_changes: imports_sql.PENDING_OBJECT_CHANGES,
    imports.missed_changes: imports_sql.MISSED_CHANGES,
    imports.object_version_history: imports_sql.OBJECT_VERSION_HISTORY,
    imports.census_version_history: imports_sql.CENSUS_VERSION_HISTORY,
    imports.object_field_changes: imports_sql.OBJECT_FIELD_CHANGES,
    imports.osm_response_sync: imports_sql.OSM_RESPONSE_SYNC,
    imports.osm_element_sync: imports_sql.OSM_ELEMENT_SYNC,
    imports.osm_first_load: imports_sql.OSM_FIRST_LOAD,
    imports.osm_sync_summary: imports_sql.OSM_SYNC_SUMMARY,
    imports.osm_response_rows: imports_sql.OSM_RESPONSE_ROWS,
    imports.pending_osm_nodes: imports_sql.EDITED_WAYSIDE_NODES,
    imports.region_counts: imports_sql.REGION_COUNTS,
    imports.next_cursors: imports_sql.NEXT_CURSORS,
    imports.tag_regions: imports_sql.TAG_REGIONS,
    imports.osm_drift: imports_sql.OSM_DRIFT,
    imports.sync_status: imports_sql.SYNC_STATUS,
    plans.model_build: plans_sql.MODEL_BUILD,
    plans.nightly_refresh: plans_sql.NIGHTLY_REFRESH,
    people.person_entries: people_sql.PERSON_ENTRIES,
    people.persons_table: people_sql.PERSONS_TABLE,
    people.persons_incremental: people_sql.PERSONS_INCREMENTAL,
    people.census_members: people_sql.CENSUS_MEMBERS,
    people.death_periods: people_sql.DEATH_PERIODS,
    people.banded_deaths: people_sql.BANDED_DEATHS,
    people.death_timeline: people_sql.DEATH_TIMELINE,
    people.death_timeline_dense: people_sql.DEATH_TIMELINE_DENSE,
    people.timeline_exclusions: people_sql.TIMELINE_EXCLUSIONS,
    people.deaths_by_region_century: people_sql.DEATHS_BY_REGION_CENTURY,
    people.excess_death_years: people_sql.EXCESS_DEATH_YEARS,
    people.living_by_year: people_sql.LIVING_BY_YEAR,
    people.cohort_life_table: people_sql.COHORT_LIFE_TABLE,
    people.age_quantiles: people_sql.AGE_QUANTILES,
    people.top_surnames_by_place: people_sql.TOP_SURNAMES_BY_PLACE,
    people.surname_variants: people_sql.SURNAME_VARIANTS,
    people.frequent_surnames: people_sql.FREQUENT_SURNAMES,
    people.distinct_persons: people_sql.DISTINCT_PERSONS,
    people.census_person_links: people_sql.CENSUS_PERSON_LINKS,
    people.family_record_groups: people_sql.FAMILY_RECORD_GROUPS,
    people.similar_person_lists: people_sql.SIMILAR_PERSON_LISTS,
    sites.shrine_records: sites_sql.SHRINE_RECORDS,
    sites.located_shrines: sites_sql.VALID_POINTS,
    sites.osm_typed: sites_sql.OSM_TYPED,
    sites.osm_unique_nodes: sites_sql.OSM_UNIQUE_NODES,
    sites.osm_pins: sites_sql.OSM_PINS,
    sites.registry_pins: sites_sql.REGISTRY_PINS,
    sites.map_layer: sites_sql.MAP_LAYER,
    sites.map_tile_counts: sites_sql.MAP_TILE_COUNTS,
    sites.duplicate_candidates: sites_sql.DUPLICATE_CANDIDATES,
    sites.duplicate_report: sites_sql.DUPLICATE_REPORT,
    sites.duplicate_evidence: sites_sql.DUPLICATE_EVIDENCE,
    sites.duplicate_candidates_delta: sites_sql.DUPLICATE_CANDIDATES_DELTA,
    sites.duplicate_clusters: sites_sql.DUPLICATE_CLUSTERS,
    sites.duplicate_merged_records: sites_sql.DUPLICATE_MERGED_RECORDS,
    sites.osm_duplicate_candidates: sites_sql.OSM_DUPLICATE_CANDIDATES,
    sites.shrine_ensembles: sites_sql.SHRINE_ENSEMBLES,
    sites.coverage_gaps: sites_sql.COVERAGE_GAPS,
    sites.coverage_by_cell: sites_sql.COVERAGE_BY_CELL,
    sites.nearest_osm_node: sites_sql.NEAREST_OSM_NODE,
    sites.conflated_sites: sites_sql.CONFLATED_SITES,
    sites.place_gazetteer: sites_sql.PLACE_GAZETTEER,
    contributors.user_type_counts: contributors_sql.USER_TYPE_COUNTS,
    contributors.user_census_counts: contributors_sql.USER_CENSUS_COUNTS,
    contributors.user_stats_long: contributors_sql.USER_STATS_LONG,
    contributors.user_stats_wide: contributors_sql.USER_STATS_WIDE,
    contributors.contributor_leaderboard: contributors_sql.CONTRIBUTOR_LEADERBOARD,
    contributors.contributor_monthly_activity: contributors_sql.CONTRIBUTOR_MONTHLY_ACTIVITY,
    contributors.contributor_duplicate_rates: contributors_sql.CONTRIBUTOR_DUPLICATE_RATES,
    quality.source_quality_checks: quality_sql.SOURCE_QUALITY_CHECKS,
    quality.coordinate_repairs: quality_sql.COORDINATE_REPAIRS,
    streaming.stream_objects_upsert: streaming_sql.STREAMED_OBJECTS,
    streaming.stream_osm_upsert: streaming_sql.STREAMED_MAP_TABLE,
    streaming.stream_user_stats: streaming_sql.STREAMED_USER_STATS,
    streaming.stream_death_timeline: streaming_sql.STREAMED_DEATH_TIMELINE,
    streaming.stream_duplicate_alerts: streaming_sql.DUPLICATE_ALERTS,
    streaming.stream_unregistered_nodes: streaming_sql.UNREGISTERED_NODES,
    streaming.stream_hourly_edits: streaming_sql.HOURLY_EDITS,
    streaming.stream_contributor_sessions: streaming_sql.CONTRIBUTOR_SESSIONS,
}


@pytest.fixture(scope="module")
def data_dirs(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward_with_every_key_hot": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future per selected test case. Cases run concurrently because planning dominates small queries."""

    def run_query(query, tables):
        session = (
            spark.newSession() if tables == "sample" else create_stress_session(spark)
        )
        return query(session, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward_with_every_key_hot"])
def test_query_matches_reference_sql(results, data_dirs, query, tables):
    assert_same_table(
        results[query, tables].result(), run_sql(SQL_BY_QUERY[query], data_dirs[tables])
    )
