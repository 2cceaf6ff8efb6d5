"""Query tests on small synthetic datasets with hand-computed results. One step north is 11.12 metres."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.support.comparing import to_sorted_rows
from tests.support.tables import write_data_dir
from waystone.contributors import queries as contributors
from waystone.imports import queries as imports
from waystone.people import queries as people
from waystone.quality import queries as quality
from waystone.sites import queries as sites

BOX = {
    "voivodeship": "box",
    "south": 49,
    "west": 19,
    "north": 51,
    "east": 21,
    "priority": 1,
    "active": True,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, objects=(), changes=(), census=(), **extra_tables):
        changes = [
            {"change_id": n, "run_date": date(2025, 7, 9), **row}
            for n, row in enumerate(changes)
        ]
        tables = {
            "registry_objects": objects,
            "registry_object_changes": changes,
            "registry_census": census,
        }
        return to_sorted_rows(
            query(
                spark,
                write_data_dir(
                    tmp_path, {**tables, "region_boxes": [BOX], **extra_tables}
                ),
            )
        )

    return run_query


def july_datetime(day):
    return datetime(2025, 7, day)


def make_shrine(uid, steps_north, **fields):
    point = {"GeoLat": f"{50 + steps_north / 10_000:.4f}", "GeoLon": "20"}
    return {
        "_uid": uid,
        "CustomDocumentTypeID": "1",
        "_updatedAt": july_datetime(1),
        **point,
        **fields,
    }


def make_change(record, day):
    return {**record, "_updatedAt": day and str(july_datetime(day))}


def grave(uid, *lifespans, **fields):
    persons = [
        {
            "FirstName": "Jan",
            "LastName": "Kot",
            "BirthYear": birth_year,
            "DeathYear": death_year,
        }
        for birth_year, death_year in lifespans
    ]
    return {"_uid": uid, "Persons": json.dumps(persons), **fields}


def test_missed_changes(run):
    existing_rows = [
        {"_uid": "a", "_updatedAt": july_datetime(2)},
        {"_uid": "b", "_updatedAt": july_datetime(4)},
    ]
    versions = [("a", 1), ("a", 2), ("a", 3), ("b", None), ("c", 4), ("b", 5)]
    assert run(
        imports.missed_changes,
        existing_rows,
        [make_change({"_uid": uid}, day) for uid, day in versions],
    ) == [
        (0, "a", july_datetime(1), july_datetime(2), "older", False),
        (1, "a", july_datetime(2), july_datetime(2), "same", False),
        (2, "a", july_datetime(3), july_datetime(2), "newer", False),
        (3, "b", None, july_datetime(4), "unstamped", True),
        (4, "c", july_datetime(4), None, "unknown_record", False),
    ]


def test_object_field_changes(run):
    changes = [
        make_change(make_shrine("a", 0, Place="wola", Year=""), 3),
        make_change(make_shrine("a", 0, Place="wola", Address="1"), 2),
    ]
    assert run(
        imports.object_field_changes,
        [make_shrine("a", 0, Place="Wola", Address="1")],
        changes,
    ) == [
        ("a", 2, "Place", july_datetime(2), "Wola", "wola", "edited"),
        ("a", 3, "Address", july_datetime(3), "1", None, "cleared"),
        ("a", 3, "Year", july_datetime(3), None, "", "set"),
    ]


def test_osm_drift(run):
    node = {
        "osm_type": "node",
        "historic_type": "wayside_cross",
        "lat": 50,
        "lon": 20,
        "voivodeship": "box",
    }

    def make_element(osm_id, lat=50, historic="wayside_cross", **tags):
        tag_entries = [
            {"key": key, "value": value}
            for key, value in {"historic": historic, **tags}.items()
        ]
        edited_at = datetime(2025, 1, 1, tzinfo=UTC)
        return {
            "id": osm_id,
            "type": "node",
            "lat": lat,
            "lon": 20,
            "tags": tag_entries,
            "edited_at": edited_at,
        }

    elements = [
        make_element(1),
        make_element(2, 50.0001, name="New"),
        make_element(3, historic="ruins"),
        make_element(5),
    ]
    existing_rows = [{"osm_id": osm_id, **node} for osm_id in (1, 2, 3, 4)]
    assert run(imports.osm_drift, osm_objects=existing_rows, osm_elements=elements) == [
        (2, "changed", "lat,name", 11.12),
        (3, "deselected", None, None),
        (4, "removed", None, None),
        (5, "missing", None, None),
    ]


def test_coordinate_repairs(run):
    cases = [
        (" ", "20", "missing", None, None),
        ("50°", "20", "unreadable", None, None),
        ("50,5", "20", "decimal_comma", 50.5, 20),
        ("20", "50", "swapped", 50, 20),
        ("0", "0", "zero", None, None),
        ("95", "20", "out_of_range", None, None),
        ("10", "10", "outside_boxes", None, None),
    ]
    records = [
        make_shrine(str(n), 0, GeoLat=case[0], GeoLon=case[1])
        for n, case in enumerate(cases)
    ]
    expected = [(str(n), *case) for n, case in enumerate(cases)]
    assert (
        run(quality.coordinate_repairs, [*records, make_shrine("sound", 0)]) == expected
    )


def test_shrine_ensembles(run):
    records = [
        make_shrine(uid, steps)
        for uid, steps in zip("abcdefg", (12, 0, 1, 2, 3, 4, 20))
    ]
    core_points = [(uid, "core", 6 if uid == "f" else 5, "b") for uid in "bcdef"]
    assert run(sites.shrine_ensembles, records) == [
        ("a", "border", 3, "b"),
        *core_points,
        ("g", "alone", 2, None),
    ]


def test_duplicate_merged_records(run):
    records = [
        make_shrine("a", 8, Place="undated", Year="1900"),
        make_shrine("b", 4, _createdAt=july_datetime(2), Place="younger", Address="2"),
        make_shrine("c", 0, _createdAt=july_datetime(1), Place=" ", Address="1"),
        make_shrine("d", 0, CustomDocumentTypeID="2"),
    ]
    assert run(sites.duplicate_merged_records, records) == [
        ("c", 1, "younger", "1", None, "1900", 50, 20, 3),
        ("d", 2, None, None, None, None, 50, 20, 1),
    ]


def test_duplicate_candidates_delta(run):
    existing_rows = [
        make_shrine(uid, steps)
        for uid, steps in zip("abcdef", (0, 1, 100, 101, 200, 201))
    ]
    changed_rows = [
        make_shrine("b", 2),
        make_shrine("d", 101, CustomDocumentTypeID="7"),
        make_shrine("f", 201, Place="x"),
        make_shrine("g", 205),
    ]
    assert run(
        sites.duplicate_candidates_delta,
        existing_rows,
        [make_change(record, 2) for record in changed_rows],
    ) == [
        ("a", "b", "moved", 11.12, 22.24),
        ("c", "d", "resolved", 11.12, None),
        ("f", "g", "new", None, 44.48),
    ]


def test_place_gazetteer(run):
    objects = [
        {"_uid": "a", "Place": "Wola ", "GeoLat": "50", "GeoLon": "21"},
        {"_uid": "b", "Place": "WOLA", "GeoLat": "0", "GeoLon": "0"},
        {"_uid": "c", "Place": " "},
    ]
    census = [
        {"_uid": "a", "Place": "Wola", "GeoLat": "51", "GeoLon": "20"},
        {"_uid": "b", "Place": "Wóla"},
    ]
    assert run(sites.place_gazetteer, objects, census=census) == [
        ("wola", "Wola", 2, 1, 2, 50.5, 20.5),
        ("wóla", "Wóla", 0, 1, 0, None, None),
    ]


def test_census_person_links(run):
    family_info = json.dumps([{"FirstName": "JAN", "LastName": "kot", "Age": 30}])
    graves = [
        grave("two years off", (1852, None), (1848, 1880), Place="Wola"),
        grave("one year off", (1851, 1900), Place=" wola"),
        grave("three years off", (1853, 1900), Place="Wola"),
        grave("dead by then", (1850, 1879), Place="Wola"),
        grave("elsewhere", (1850, 1900), Place="Górki"),
    ]
    census_page = {
        "_uid": "p",
        "Place": "Wola",
        "Year": "1880",
        "FamilyInfo": family_info,
    }
    assert run(people.census_person_links, graves, census=[census_page]) == [
        ("p", 0, "one year off", 1, 2, True),
        ("p", 0, "two years off", 2, 2, False),
    ]


def test_cohort_life_table(run):
    lifespans = [(1850, 1850), (1855, 1855), (1851, 1853), (1859, 1861)]
    assert run(people.cohort_life_table, [grave("a", *lifespans)]) == [
        (1850, 0, 4, 2, 0.5, 1, 1),
        (1850, 1, 2, 0, 0, 0.5, 1),
        (1850, 2, 2, 2, 1, 0.5, 0),
    ]


def test_excess_death_years(run):
    death_years = [
        *range(1913, 1918),
        *[1918] * 12,
        *range(1919, 1924),
        *range(1919, 1924),
    ]
    stats_by_year = {
        row[0]: row[1:]
        for row in run(
            people.excess_death_years, [grave("a", *((None, y) for y in death_years))]
        )
    }
    assert (len(stats_by_year), stats_by_year[1918], stats_by_year[1600]) == (
        431,
        (12, 1.5, 8, True),
        (0, 0, None, False),
    )


def test_contributor_leaderboard(run):
    objects = [
        make_shrine(str(n), 0, CreateUserID=user) for n, user in enumerate("aaabbbcc")
    ]
    assert run(
        contributors.contributor_leaderboard,
        objects,
        census=[{"_uid": "p", "CreateUserID": "a"}],
    ) == [
        ("spisy_rewizyjne", "a", 1, 1, 1, 1 / 4),
        ("typ_1", "a", 3, 1, 3 / 8, 3 / 4),
        ("typ_1", "b", 3, 1, 3 / 8, 1),
        ("typ_1", "c", 2, 3, 2 / 8, 1),
    ]


def test_contributor_monthly_activity(run):
    timestamps = [datetime(2024, 12, 31), july_datetime(1), july_datetime(31), None]
    records = [
        {"_uid": str(n), "CreateUserID": "a", "_createdAt": created_at}
        for n, created_at in enumerate(timestamps)
    ]
    assert run(
        contributors.contributor_monthly_activity, records, census=records[1:2]
    ) == [
        ("a", date(2024, 12, 1), 1, 0, 1, None),
        ("a", date(2025, 7, 1), 2, 1, 4, 7),
    ]


def test_contributor_duplicate_rates(run):
    submissions = [("a", 0), ("a", 1), ("b", 2), ("b", 100)]
    records = [
        make_shrine(str(n), steps, CreateUserID=user, _createdAt=july_datetime(n + 1))
        for n, (user, steps) in enumerate(submissions)
    ]
    missing_lat_record = make_shrine("x", 0, CreateUserID="c", GeoLat=None)
    assert run(
        contributors.contributor_duplicate_rates, [*records, missing_lat_record]
    ) == [
        ("a", 2, 2, 1, 1, 0.5),
        ("b", 2, 2, 1, 0, 0.5),
        ("c", 1, 0, 0, 0, None),
    ]
