"""Test geocoding of records from free-text place and address fields. The villages in the test data are synthetic."""

from datetime import datetime

import pytest

from tests.support.plans import measure_shuffle_bytes
from tests.support.tables import create_table_df
from waystone.learning import queries
from waystone.learning.geocoding import geocode_records
from waystone.sources.published import VersionedTable


def make_record(
    uid, place, address=None, point=(None, None), year=2024, contributor=None
):
    location_fields = {
        "Place": place,
        "Address": address,
        "GeoLat": point[0],
        "GeoLon": point[1],
    }
    return {
        "_uid": uid,
        "_createdAt": datetime(year, 1, 1),
        "CreateUserID": contributor,
        **location_fields,
    }


def test_geocoding_is_robust_to_outliers_and_does_not_leak_test_labels(spark, tmp_path):
    documents = [
        *(
            make_record(f"north {n}", "Łąkowa", "ul. Polna 1", ("53", "20"))
            for n in range(4)
        ),
        *(
            make_record(f"south {n}", "Łąkowa", "ul. Górska 2", ("49.5", "20"))
            for n in range(3)
        ),
        make_record("swapped", "Łąkowa", None, ("20", "53")),
        make_record("misspelt", " LAKOWWA", "UL. GÓRSKA 9 &amp;", ("10", "10"), 2025),
        make_record("from the census", None, "Wola 12", ("0", "0"), contributor="u"),
        make_record("same sitting", " ", contributor="u"),
        make_record("unheard of", "Nigdzie", None, ("11", "11"), 2025),
    ]
    pages = create_table_df(
        spark,
        "registry_census",
        [make_record("page", "Wola", point=("51", "-179.9"), year=2025)],
    )
    geocoded = geocode_records(
        create_table_df(spark, "registry_objects", documents), pages, str(tmp_path)
    )
    actual = {
        row.record_uid: (row.data_split, row.estimated_lat, row.estimated_lon)
        for row in geocoded.collect()
    }
    assert len(actual) == len(documents)
    assert actual["swapped"] == ("train", 53, 20)
    assert actual["misspelt"] == ("test", 49.5, 20)
    assert (
        actual["from the census"]
        == actual["same sitting"]
        == ("unlabelled", 51, pytest.approx(-179.9))
    )
    assert actual["unheard of"] == ("test", None, None)


def test_many_votes_per_record_stay_within_shuffle_budget(measured_spark, tmp_path):
    points = [(str(49 + n % 23 / 7), str(19 + n % 17 / 7)) for n in range(3000)]
    villages = [f"Wola {letter * 3}" for letter in "abcdefghijklmnopqrst"] * 150
    documents = [
        make_record(
            f"{n**5:x}", villages[n], "ul. Polna 1", points[n], 2024, f"u{n % 99}"
        )
        for n in range(3000)
    ]
    tables = create_table_df(
        measured_spark, "registry_objects", documents
    ), create_table_df(measured_spark, "registry_census", [])
    assert measure_shuffle_bytes(
        measured_spark, lambda: geocode_records(*tables, str(tmp_path))
    ) < 1200 * len(documents)


def test_geocodes_90_percent_of_held_out_records_within_10_km(
    spark, sample_dir, tmp_path
):
    queries.record_geocoding(spark, sample_dir, str(tmp_path))
    score_card = VersionedTable(spark, f"{tmp_path}/score").read().first()
    assert score_card.test_rows >= 400 and score_card.score >= 0.9
