"""Contributor queries that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waystone.contributors import statistics
from waystone.sites.shrines import shrine_records
from waystone.sources.published import publish_table
from waystone.sources.tables import read_table


def _read_collections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "registry_objects"), read_table(
        spark, data_dir, "registry_census"
    )


def _compute_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.user_stats_long(*_read_collections(spark, data_dir))


def user_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per contributor and type."""
    return statistics.user_type_counts(read_table(spark, data_dir, "registry_objects"))


def user_census_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count census pages per contributor."""
    return statistics.user_census_counts(read_table(spark, data_dir, "registry_census"))


def user_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish record counts per contributor and type, including census pages."""
    return publish_table(_compute_user_stats(spark, data_dir), "user_stats_long")


def user_stats_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot record counts to one row per contributor and one column per type."""
    return statistics.user_stats_wide(_compute_user_stats(spark, data_dir))


def contributor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contributors for each record type, including ties."""
    return statistics.contributor_leaderboard(_compute_user_stats(spark, data_dir))


def contributor_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new records per contributor and month."""
    return statistics.contributor_monthly_activity(*_read_collections(spark, data_dir))


def contributor_duplicate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coordinate coverage and the duplicate rate of each contributor's shrine records."""
    objects = read_table(spark, data_dir, "registry_objects")
    return statistics.contributor_duplicate_rates(
        shrine_records(objects, "CreateUserID", "_createdAt")
    )
