"""Tests for quarantining rows that fail data quality checks. The invalid values are synthetic."""

from datetime import datetime

from tests.support.comparing import to_sorted_rows
from tests.support.tables import write_data_dir
from waystone.quality.queries import source_quality_checks
from waystone.sources.published import VersionedTable


def test_quarantines_invalid_rows_with_their_failed_checks(spark, tmp_path):
    valid_fields = {
        "CreateUserID": "u",
        "_updatedAt": datetime(2025, 1, 1),
        "GeoLat": "50",
        "GeoLon": "20",
    }
    documents = [
        {**valid_fields, "_uid": "sound", "CustomDocumentTypeID": "03"},
        {
            **valid_fields,
            "_uid": "cut off",
            "CustomDocumentTypeID": "3.0",
            "Persons": "[{",
        },
    ]
    nodes = [
        {"osm_id": osm_id, "lat": 50.0, "lon": 20.0} for osm_id in (1, 2, 2, None)
    ] + [{"osm_id": 3}]
    data_dir = write_data_dir(
        tmp_path / "data", {"registry_objects": documents, "osm_objects": nodes}
    )
    assert source_quality_checks(spark, data_dir, str(tmp_path)).count() == 12

    def read_quarantined_rows(table_name, key_column):
        return to_sorted_rows(
            VersionedTable(spark, f"{tmp_path}/{table_name}").read(),
            key_column,
            "failed_checks",
        )

    assert read_quarantined_rows("registry_objects", "_uid") == [
        ("cut off", ["bad_list", "bad_type"])
    ]
    assert read_quarantined_rows("registry_census", "_uid") == []
    assert read_quarantined_rows("osm_objects", "osm_id") == [
        (2, ["repeated_id"]),
        (2, ["repeated_id"]),
        (3, ["bad_point"]),
        (None, ["no_id"]),
    ]
