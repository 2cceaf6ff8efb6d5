"""Test model performance on held-out data and the compactness of survey zone clusters."""

import json
import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean

import pytest
from pyspark.sql.functions import expr

from tests.support.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.support.tables import create_table_df, create_df
from waystone.learning import queries
from waystone.learning.ages import predict_ages_at_death
from waystone.learning.document_types import predict_document_types
from waystone.learning.duplicate_pairs import get_latest_verdicts
from waystone.learning.zones import LON_SCALE, survey_zones
from waystone.people.sql import DEATH_PERIODS
from waystone.sites.sql import COVERAGE_GAPS, DUPLICATE_CANDIDATES
from waystone.sources.published import VersionedTable
from waystone.sources.tables import read_table


def split(rows, split_name):
    return [row for row in rows if row.data_split == split_name]


def read_score_card(spark, output_dir):
    score_card = VersionedTable(spark, f"{output_dir}/score").read().first()
    assert os.path.isdir(score_card.model_path)
    return score_card


def test_document_type_model_beats_majority_baseline_and_ignores_test_labels(
    spark, sample_dir, tmp_path
):
    predictions = queries.document_type_model(spark, sample_dir, str(tmp_path))
    rows = predictions.collect()
    [(majority_class, _)] = Counter(
        row.known_type for row in split(rows, "train")
    ).most_common(1)
    accuracy = fmean(
        row.predicted_type == row.known_type for row in split(rows, "test")
    )
    baseline = fmean(row.known_type == majority_class for row in split(rows, "test"))
    assert accuracy >= baseline + 0.2
    assert all(
        1 <= row.predicted_type <= 9 and 0 <= row.confidence <= 1 for row in rows
    )
    assert read_score_card(spark, tmp_path)[-2:] == pytest.approx((accuracy, baseline))

    relabelled = expr("IF(year(_createdAt) >= 2025, '7', CustomDocumentTypeID)")
    objects = read_table(spark, sample_dir, "registry_objects").withColumn(
        "CustomDocumentTypeID", relabelled
    )
    output_columns = ["record_uid", "predicted_type", "confidence"]
    assert_same_rows(
        predict_document_types(objects, str(tmp_path)).select(output_columns),
        predictions.select(output_columns),
    )


def test_age_model_beats_mean_baseline(spark, sample_dir, tmp_path):
    rows = queries.age_at_death_model(spark, sample_dir, str(tmp_path)).collect()
    mean_age = fmean(row.known_age for row in split(rows, "train"))
    rmse = math.sqrt(
        fmean((row.known_age - row.predicted_age) ** 2 for row in split(rows, "test"))
    )
    baseline = math.sqrt(
        fmean((row.known_age - mean_age) ** 2 for row in split(rows, "test"))
    )
    assert rmse <= 0.95 * baseline
    assert len(rows) == run_sql(DEATH_PERIODS, sample_dir).num_rows
    assert all(0 <= row.predicted_age <= 130 for row in rows)
    assert read_score_card(spark, tmp_path)[-2:] == pytest.approx((rmse, baseline))


def test_own_birth_year_and_age_do_not_leak_into_prediction(spark, tmp_path):
    entries = [{"BirthYear": "1890"}, {"BirthYear": "1945"}, {"Age": "80"}, {}]
    persons = json.dumps(
        [{"LastName": "Nowak", "DeathYear": "1950", **entry} for entry in entries]
    )
    predictions = predict_ages_at_death(
        create_table_df(spark, "registry_objects", [{"Persons": persons}]),
        str(tmp_path),
    )
    assert predictions.select("predicted_age").distinct().count() == 1


def test_duplicate_pair_model_meets_auc_threshold(spark, sample_dir, tmp_path):
    rows = queries.duplicate_pair_model(spark, sample_dir, str(tmp_path)).collect()
    test_rows = split(rows, "test")
    scores = {
        label: [row.duplicate_score for row in test_rows if row.verdict is label]
        for label in (True, False)
    }
    auc = fmean(
        (positive > negative) + (positive == negative) / 2
        for positive in scores[True]
        for negative in scores[False]
    )
    assert auc >= 0.7
    assert len(rows) == run_sql(DUPLICATE_CANDIDATES, sample_dir).num_rows
    assert all(0 <= row.duplicate_score <= 1 for row in rows)
    assert read_score_card(spark, tmp_path).score == pytest.approx(auc, abs=0.005)


def test_uses_latest_non_null_verdict_per_pair(spark):
    earlier = datetime(2025, 1, 1)
    later = datetime(2026, 1, 1)
    reviews = [
        ("a", "b", earlier, False),
        ("b", "a", earlier, True),
        ("a", "b", later, None),
        ("a", "b", None, False),
    ]
    columns = (
        "review_id",
        "record_uid_a",
        "record_uid_b",
        "reviewed_at",
        "is_duplicate",
    )
    reviews_df = create_table_df(
        spark,
        "duplicate_reviews",
        (dict(zip(columns, (n, *review))) for n, review in enumerate(reviews)),
    )
    assert to_sorted_rows(get_latest_verdicts(reviews_df)) == [
        ("a", "b", True, earlier, 1)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.document_type_model,
        queries.age_at_death_model,
        queries.duplicate_pair_model,
        queries.survey_zones,
    ],
    ids=lambda query: query.__name__,
)
def test_models_handle_edge_case_and_empty_tables(
    strained_spark, awkward_dir, empty_dir, query
):
    edge_case_result = query(strained_spark, awkward_dir)
    empty_result = query(strained_spark, empty_dir)
    assert all(math.isfinite(row[-1]) for row in edge_case_result.collect())
    assert empty_result.isEmpty() and empty_result.dtypes == edge_case_result.dtypes


def squared_distance(a, b):
    return (a[0] - b[0]) ** 2 + (LON_SCALE * (a[1] - b[1])) ** 2


def mean_point(rows):
    return fmean(row[0] for row in rows), fmean(row[1] for row in rows)


def assert_valid_zones(rows):
    zones = defaultdict(list)
    for row in rows:
        zones[row[2]].append(row)
    assert sorted(zones) == list(range(min(12, len(rows))))
    centroids = {zone: mean_point(members) for zone, members in zones.items()}
    assert all(row[3:] == pytest.approx(centroids[row[2]]) for row in rows)
    assert (
        fmean(
            min(centroids, key=lambda zone: squared_distance(row, centroids[zone]))
            == row[2]
            for row in rows
        )
        >= 0.98
    )
    global_centroid = mean_point(rows)
    assert sum(squared_distance(row, row[3:]) for row in rows) <= 0.15 * sum(
        squared_distance(row, global_centroid) for row in rows
    )


def test_zones_are_compact_and_deterministic(spark, strained_spark, sample_dir):
    rows = to_sorted_rows(queries.survey_zones(spark, sample_dir))
    assert_valid_zones(rows)
    gaps = run_sql(COVERAGE_GAPS, sample_dir).to_pylist()
    assert [row[:2] for row in rows] == sorted(
        {(gap["lat"], gap["lon"]) for gap in gaps if gap["pin_source"] == "osm"}
    )
    rerun_result = queries.survey_zones(strained_spark, sample_dir)
    assert to_sorted_rows(rerun_result, "lat", "lon", "zone_id") == [
        row[:3] for row in rows
    ]


@pytest.mark.parametrize("size", [1, 12, 14])
def test_small_input_with_outlier_produces_no_empty_zones(spark, size):
    rng = random.Random(size)
    dense_cluster = [
        (50 + rng.random() / 1e4, 20 + rng.random() / 1e4) for _ in range(size - 1)
    ]
    points = [(-80.0, 170.0), *dense_cluster]
    gaps = create_df(
        spark,
        "lat double, lon double, pin_source string",
        [(*point, "osm") for point in points * 2],
    )
    assert_valid_zones(to_sorted_rows(survey_zones(gaps)))
