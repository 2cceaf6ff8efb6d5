"""Query entry points for person data. Each query reads its input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waystone.concurrency import run_concurrently
from waystone.imports.registry import get_effective_changes
from waystone.people import (
    accuracy,
    demography,
    families,
    linking,
    mentions,
    resolution,
    surnames,
    timeline,
)
from waystone.sources.published import VersionedTable, publish_table, publish_view
from waystone.sources.scratch import new_scratch_path, staged
from waystone.sources.tables import read_table


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_objects", spread=True)


def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_census", spread=True)


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return mentions.persons_table(_objects(spark, data_dir))


def _deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.death_periods(_persons(spark, data_dir))


def person_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw entries of every parseable person list, for tracing a mention to its source."""
    return mentions.persons_unnest(_objects(spark, data_dir)).drop("readable")


def persons_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every person mention with its years and ages."""
    return publish_table(_persons(spark, data_dir), "persons_table")


def persons_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mentions, then incrementally apply the pending document changes."""
    table = VersionedTable(spark, new_scratch_path(spark, "persons_table"))
    existing_objects = read_table(spark, data_dir, "registry_objects")
    changes = read_table(spark, data_dir, "registry_object_changes")
    initial_persons, changed_objects = run_concurrently(
        spark,
        lambda: table.replace(_persons(spark, data_dir)),
        lambda: staged(
            get_effective_changes(existing_objects, changes, mentions.SOURCE_COLUMNS)
        ),
    )
    return table.replace(mentions.refreshed_persons(initial_persons, changed_objects))


def census_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per census household member."""
    return mentions.census_members(_census(spark, data_dir))


def death_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of the mentions with the decade and century of death."""
    return publish_view(_deaths(spark, data_dir), "death_periods")


def banded_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentions included in the death timeline, each with its age group."""
    return timeline.with_band_names(timeline.age_buckets(_deaths(spark, data_dir)))


def death_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the count of deaths by decade and age group."""
    counts = timeline.death_timeline(_deaths(spark, data_dir))
    return timeline.timeline_ordered(publish_table(counts, "death_timeline"))


def death_timeline_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled death timeline for charting."""
    counts = timeline.death_timeline(_deaths(spark, data_dir))
    return timeline.death_timeline_dense(counts, timeline.calendar_years(spark))


def timeline_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each document's listed persons are included in or excluded from the timeline."""
    return timeline.timeline_exclusions(_objects(spark, data_dir))


def deaths_by_region_century(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deaths, age at death and child mortality by region and century."""
    return demography.deaths_by_region_century(
        _deaths(spark, data_dir), read_table(spark, data_dir, "region_boxes")
    )


def excess_death_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years with excess mortality relative to the surrounding years."""
    return demography.excess_death_years(_deaths(spark, data_dir))


def living_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded population in each calendar year."""
    return demography.living_by_year(_persons(spark, data_dir))


def cohort_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a life table for each birth decade."""
    return demography.cohort_life_table(_deaths(spark, data_dir))


def age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of age at death for each decade."""
    return demography.age_quantiles(_deaths(spark, data_dir))


def distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct people and surnames among the deaths in each period."""
    return demography.distinct_by_period(_deaths(spark, data_dir))


def top_surnames_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent surnames for each place."""
    return surnames.top_surnames_by_place(_objects(spark, data_dir))


def surname_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surnames from the same place that differ by a single letter."""
    return surnames.surname_variants(_objects(spark, data_dir))


def frequent_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent surnames across documents and censuses."""
    return surnames.frequent_surnames(
        _persons(spark, data_dir), census_members(spark, data_dir)
    )


def distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mentions into an index of distinct people."""
    return linking.distinct_persons(_persons(spark, data_dir))


def family_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by extended family."""
    return linking.family_record_groups(_persons(spark, data_dir))


def similar_person_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate documents by the similarity of their person lists."""
    return linking.similar_person_lists(_persons(spark, data_dir))


def census_person_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each census member to the documents that mention them."""
    return linking.census_person_links(
        _objects(spark, data_dir), census_members(spark, data_dir)
    )


def person_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mention to a person, tolerating typos, missing diacritics, married names and imprecise years."""
    return resolution.person_resolution(
        _objects(spark, data_dir), _census(spark, data_dir)
    )


def family_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each person's likely parents, children and spouses, along with their tree and generation."""
    return families.family_trees(
        resolution.resolved_mentions(
            _objects(spark, data_dir), _census(spark, data_dir)
        )
    )


def genealogy_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of person resolution and family trees against moderator reviews."""
    resolved_df = staged(
        resolution.resolved_mentions(
            _objects(spark, data_dir), _census(spark, data_dir)
        )
    )
    reviews = (
        read_table(spark, data_dir, name)
        for name in ("person_reviews", "kinship_reviews")
    )
    return accuracy.genealogy_accuracy(
        resolved_df, families.family_trees(resolved_df), *reviews
    )
