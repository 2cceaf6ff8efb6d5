"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tests.support.plans import get_formatted_plan
from waystone.contributors import queries as contributors
from waystone.imports import queries as imports
from waystone.people import queries as people
from waystone.quality import queries as quality
from waystone.sites import queries as sites


@pytest.mark.parametrize(
    "query",
    [
        people.death_timeline_dense,
        people.timeline_exclusions,
        people.distinct_persons,
        people.census_members,
    ],
    ids=lambda query: query.__name__,
)
def test_json_is_parsed_once(spark, sample_dir, query):
    assert get_formatted_plan(query(spark, sample_dir)).count("parseJson(") == 1


def test_timeline_scan_prunes_columns_and_pushes_down_filter(spark, awkward_dir):
    plan = get_formatted_plan(people.death_timeline_dense(spark, awkward_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<Persons:string>"]
    assert "Not(EqualTo(Persons,[]))" in plan


def test_cursor_and_region_filters_are_pushed_down(spark, sample_dir):
    assert "GreaterThanOrEqual(_updatedAt," in get_formatted_plan(
        imports.pending_object_changes(spark, sample_dir)
    )
    assert "GreaterThan(edited_at," in get_formatted_plan(
        imports.pending_osm_nodes(spark, sample_dir)
    )
    assert "EqualTo(voivodeship,malopolskie)" in get_formatted_plan(
        sites.osm_pins(spark, sample_dir)
    )


def test_distance_join_is_equi_join_on_salted_cells(strained_spark, awkward_dir):
    join_keys = re.findall(
        r"Left keys .*",
        get_formatted_plan(sites.duplicate_evidence(strained_spark, awkward_dir)),
    )
    assert any("_cell_x" in line and "_salt" in line for line in join_keys)


def test_pair_generation_does_not_reparse_documents(spark, awkward_dir):
    assert "GeoLat" not in get_formatted_plan(
        sites.duplicate_evidence(spark, awkward_dir)
    )


def test_grid_cell_shuffle_excludes_free_text_columns(strained_spark, awkward_dir):
    plan = get_formatted_plan(sites.duplicate_evidence(strained_spark, awkward_dir))
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan)
    cell_shuffle_columns = [columns for columns, keys in shuffles if "_cell_x" in keys]
    assert cell_shuffle_columns and not re.search(
        "(?i)place|address|additional", " ".join(cell_shuffle_columns)
    )


@pytest.mark.parametrize(
    "query",
    [
        contributors.contributor_duplicate_rates,
        imports.region_counts,
        imports.sync_status,
        imports.tag_regions,
        people.deaths_by_region_century,
        people.living_by_year,
        quality.coordinate_repairs,
        sites.coverage_gaps,
        sites.nearest_osm_node,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_formatted_plan(query(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [people.top_surnames_by_place, sites.duplicate_review_sample],
    ids=lambda query: query.__name__,
)
def test_window_group_limit_applies_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_formatted_plan(query(spark, sample_dir))
    )
