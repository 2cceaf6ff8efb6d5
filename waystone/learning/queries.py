"""Entry points that fit each model on the tables in a data directory. Models are saved to scratch space by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waystone.learning import zones
from waystone.learning.ages import predict_ages_at_death
from waystone.learning.document_types import predict_document_types
from waystone.learning.duplicate_pairs import score_duplicate_pairs
from waystone.learning.geocoding import geocode_records
from waystone.sites.queries import coverage_gaps
from waystone.sites.shrines import shrine_records
from waystone.sources.scratch import new_scratch_path
from waystone.sources.tables import read_table


def document_type_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict a type for every document, training on those whose type is known."""
    objects = read_table(spark, data_dir, "registry_objects", spread=True)
    return predict_document_types(
        objects, location or new_scratch_path(spark, "document_type_model")
    )


def age_at_death_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict the age at death for every mention, training on those whose age is known."""
    objects = read_table(spark, data_dir, "registry_objects", spread=True)
    return predict_ages_at_death(
        objects, location or new_scratch_path(spark, "age_at_death_model")
    )


def duplicate_pair_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Score every candidate duplicate pair, training on the moderators' verdicts."""
    shrines = shrine_records(
        read_table(spark, data_dir, "registry_objects"), "CreateUserID"
    )
    reviews = read_table(spark, data_dir, "duplicate_reviews")
    return score_duplicate_pairs(
        shrines, reviews, location or new_scratch_path(spark, "duplicate_pair_model")
    )


def record_geocoding(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Geocode every document, training on the places and addresses of records with known coordinates."""
    objects, census = (
        read_table(spark, data_dir, name)
        for name in ("registry_objects", "registry_census")
    )
    return geocode_records(
        objects, census, location or new_scratch_path(spark, "record_geocoding")
    )


def survey_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the shrines missing from the registry into twelve zones, each assignable to one volunteer."""
    return zones.survey_zones(coverage_gaps(spark, data_dir))
