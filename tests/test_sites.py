"""Tests for duplicate detection, map pins, duplicate report output and review sampling."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support.comparing import to_sorted_rows, run_sql
from tests.support.tables import create_table_df, create_df
from waystone.sites import queries, sql
from waystone.sites.clusters import find_duplicate_clusters
from waystone.sites.duplicates import duplicate_candidates, sample_duplicates_for_review
from waystone.sites.pins import build_registry_pins
from waystone.sites.report import publish_duplicate_report
from waystone.sites.shrines import shrine_records
from waystone.sources.published import VersionedTable


def create_shrines_df(spark, *records):
    defaults = {"CustomDocumentTypeID": "1", "GeoLat": "50", "GeoLon": "20"}
    rows = (
        {"_uid": f"{i:02d}", **defaults, **record} for i, record in enumerate(records)
    )
    return shrine_records(create_table_df(spark, "registry_objects", rows))


def test_radius_uses_exact_distance_and_buckets_use_rounded_distance(spark):
    # The last neighbour is 50.002 m away, just outside the radius.
    neighbour_lats = [
        "50",
        "50.000045",
        "50.00008",
        "50.0002",
        "50.0004",
        "50.00044968",
    ]
    records = [
        {"GeoLat": lat, "GeoLon": str(lon)}
        for lon, neighbour_lat in enumerate(neighbour_lats)
        for lat in ("50", neighbour_lat)
    ]
    assert to_sorted_rows(
        duplicate_candidates(create_shrines_df(spark, *records)),
        "distance_m",
        "distance_bucket",
    ) == [
        (0.0, "0-5m"),
        (5.0, "0-5m"),
        (8.9, "5-10m"),
        (22.24, "10-25m"),
        (44.48, "25-50m"),
    ]


def test_candidates_exclude_other_types_and_invalid_coordinates(spark):
    excluded_records = [
        {"CustomDocumentTypeID": "6"},
        {"GeoLat": "95"},
        {"GeoLat": None},
        {"GeoLat": "50,1"},
    ] * 2
    assert duplicate_candidates(
        create_shrines_df(spark, {}, {"CustomDocumentTypeID": "2"}, *excluded_records)
    ).isEmpty()


def test_transitively_linked_pairs_form_one_cluster(spark):
    shrines_df = create_shrines_df(
        spark, *({"GeoLat": lat} for lat in ("50", "50.00036", "50.00072"))
    )
    assert to_sorted_rows(find_duplicate_clusters(shrines_df)) == [
        (uid, "00", 3, 2, 1) for uid in ("00", "01", "02")
    ]


def test_extracts_shrines_from_numeric_source_columns(spark):
    ddl = (
        "_uid string, CustomDocumentTypeID int, Year int, GeoLat double, GeoLon double"
    )
    text_columns = dict.fromkeys(("Place", "Address", "AdditionalInfo"), lit("x"))
    shrines_df = shrine_records(
        create_df(spark, ddl, [("a", 2, 1905, 0.0001, 20.5)]).withColumns(text_columns)
    )
    assert to_sorted_rows(shrines_df) == [("a", 2, "x", "x", "x", "1905", 0.0001, 20.5)]


def test_formats_registry_pin_tooltips(spark):
    record = {
        "Place": " Tarnów ",
        "Address": " ",
        "AdditionalInfo": "stone",
        "Year": "1905",
    }
    assert to_sorted_rows(
        build_registry_pins(create_shrines_df(spark, record, {"GeoLat": "95"})),
        "lat_lon",
        "tooltip_text",
    ) == [
        ("50, 20", "typ_1 | Tarnów | stone | 1905"),
        ("95, 20", "typ_1 | brak opisu | "),
    ]


def test_candidates_are_sorted_by_distance(strained_spark, awkward_dir):
    pairs = queries.duplicate_candidates(strained_spark, awkward_dir).collect()
    assert pairs == sorted(
        pairs, key=lambda pair: (pair.distance_m, pair.record_uid_a, pair.record_uid_b)
    )


@pytest.mark.parametrize("records", [1, 9])
def test_report_has_sorted_rows_and_header_with_date_and_count(
    strained_spark, tmp_path, records
):
    pair_count = records * (records - 1) // 2
    candidates_df = duplicate_candidates(
        create_shrines_df(
            strained_spark, *({"GeoLat": f"50.0000{i}"} for i in range(records))
        )
    )
    publish_duplicate_report(candidates_df, str(tmp_path), date(2025, 7, 7))
    assert to_sorted_rows(
        VersionedTable(strained_spark, f"{tmp_path}/header").read()
    ) == [(date(2025, 7, 7), pair_count)]
    files = sorted(tmp_path.glob("rows/*2025-07-07/*.parquet"))
    assert [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, pair_count + 1))


def test_review_sample_is_stratified_weighted_and_deterministic(
    spark, strained_spark, sample_dir
):
    columns = [
        "record_uid_a",
        "record_uid_b",
        "custom_document_type_id_a",
        "distance_bucket",
        "distance_m",
    ]
    pairs = {
        tuple(row.values())
        for row in run_sql(sql.DUPLICATE_CANDIDATES, sample_dir)
        .select(columns)
        .to_pylist()
    }
    stratum_sizes = Counter(pair[2:4] for pair in pairs)
    sample = to_sorted_rows(queries.duplicate_review_sample(spark, sample_dir))
    assert len({row[:5] for row in sample} & pairs) == len(sample) < len(pairs)
    assert Counter(row[2:4] for row in sample) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert all(row[5] == stratum_sizes[row[2:4]] for row in sample)
    assert sum(row[6] for row in sample) == pytest.approx(len(pairs))
    assert (
        to_sorted_rows(queries.duplicate_review_sample(strained_spark, sample_dir))
        == sample
    )


def test_review_sample_is_uniform_across_keys(spark):
    sample = sample_duplicates_for_review(
        create_shrines_df(spark, *[{}] * 100), per_stratum=1000
    ).collect()
    quartile_counts = Counter(int(uid) // 25 for pair in sample for uid in pair[:2])
    assert all(430 < quartile_counts[quartile] < 570 for quartile in range(4))
