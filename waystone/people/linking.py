"""Link documents and census pages by exact name matches on the people they mention."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lower, min_by, struct

from waystone.functions.text import folded
from waystone.operators.columns import computed_once, alias_expressions
from waystone.operators.components import connected_components
from waystone.operators.similarity import similar_set_pairs
from waystone.operators.skew import block_join, with_group_totals
from waystone.people.mentions import persons_table
from waystone.sources.scratch import staged

# Composite key that identifies a person in the index.
PERSON_KEY = ["first_key", "last_key", "birth_year", "death_year"]


def with_name_keys(mentions: DataFrame) -> DataFrame:
    """Add the lowercased names as `first_key` and `last_key`, dropping mentions that lack either name."""
    with_keys = computed_once(
        mentions, first_key=lower("first_name"), last_key=lower("last_name")
    )
    return with_keys.filter("first_key != '' AND last_key != ''")


def _identifiable_mentions(persons: DataFrame) -> DataFrame:
    return with_name_keys(
        persons.filter("birth_year IS NOT NULL AND death_year IS NOT NULL")
    )


def distinct_persons(persons: DataFrame) -> DataFrame:
    """Return one row per person with a complete `PERSON_KEY`, including their most frequent maiden name."""
    # Count each mention twice, by record and by maiden name, so that a single scan of the documents
    # yields both the distinct count and the mode without collecting a list per person.
    mention_counts = (
        _identifiable_mentions(persons)
        .selectExpr(
            *PERSON_KEY,
            "stack(2, record_uid, NULL, NULL, nullif(lower(maiden_name), '')) AS (record_uid, maiden_key)",
        )
        .filter("record_uid IS NOT NULL OR maiden_key IS NOT NULL")
        .groupBy(*PERSON_KEY, "record_uid", "maiden_key")
        .count()
    )
    return mention_counts.groupBy(*PERSON_KEY).agg(
        *alias_expressions(
            maiden_key="min_by(maiden_key, struct(-count, maiden_key)) FILTER (WHERE maiden_key IS NOT NULL)",
            mentions="sum(count) FILTER (WHERE record_uid IS NOT NULL)",
            records="count(record_uid)",
            first_record_uid="min(record_uid)",
        )
    )


def family_record_groups(persons: DataFrame) -> DataFrame:
    """Group documents into connected components based on the persons they share.

    Each document is linked only to the first document of each person it mentions. This gives the same
    components as linking all pairs, but needs only one edge per mention, even for frequently mentioned persons.
    """
    mentions = (
        _identifiable_mentions(persons).select("record_uid", *PERSON_KEY).distinct()
    )
    edges = staged(
        with_group_totals(mentions, PERSON_KEY, first_uid=F.min("record_uid"))
        .groupBy("record_uid", "first_uid")
        .count()
    )
    components = connected_components(
        edges.filter("record_uid != first_uid").select("record_uid", "first_uid")
    )
    # Each person is counted only in their first document, so these counts sum to the distinct person count.
    records = edges.groupBy("record_uid").agg(
        *alias_expressions(new_persons="sum(IF(record_uid = first_uid, count, 0))")
    )
    with_components = records.join(
        components.toDF("record_uid", "component"), "record_uid", "left"
    )
    return with_group_totals(
        with_components.withColumn("component", coalesce("component", "record_uid")),
        ["component"],
        group_uid=F.min("record_uid"),
        group_records=count("record_uid"),
        group_persons=F.sum("new_persons"),
    ).select("record_uid", "group_uid", "group_records", "group_persons")


def similar_person_lists(
    persons: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find document pairs whose person sets have at least two members and a similarity of `threshold` or more."""
    memberships = with_name_keys(persons.filter("death_year IS NOT NULL")).selectExpr(
        "record_uid AS key",
        "to_json(array(first_key, last_key, CAST(death_year AS STRING))) AS member",
    )
    pairs = similar_set_pairs(memberships.distinct(), threshold, min_size=2)
    return pairs.toDF("record_uid_a", "record_uid_b", "shared_persons", "similarity")


def census_person_links(
    objects: DataFrame, members: DataFrame, max_birth_gap: int = 2
) -> DataFrame:
    """Link census members to the documents that mention the same person at the same place.

    Birth years may differ by up to `max_birth_gap`, and the person must not have died before the census.
    `is_best` flags each member's link with the smallest gap, breaking ties by the lowest `record_uid`.
    """
    join_keys = ["first_key", "last_key", "place_key", "birth_year"]
    persons = persons_table(objects, place_key=folded("Place")).filter(
        "birth_year IS NOT NULL AND place_key != ''"
    )
    # Years have four digits, so 9999 is a safe sentinel for an unknown death year in any census.
    document_mentions = staged(
        with_name_keys(persons)
        .groupBy(*join_keys, "record_uid")
        .agg(*alias_expressions(alive_until="max(coalesce(death_year, 9999))"))
    )
    # Explode the allowed birth years to use the year as a join key, which avoids pairing everyone who shares a name.
    exploded_members = with_name_keys(
        members.filter("birth_year IS NOT NULL AND place IS NOT NULL")
    ).selectExpr(
        *(
            "census_uid",
            "position",
            "census_year",
            "first_key",
            "last_key",
            "lower(place) AS place_key",
        ),
        "birth_year AS member_birth_year",
        f"explode(sequence(birth_year - {max_birth_gap}, birth_year + {max_birth_gap})) AS birth_year",
    )
    # Spark estimates the size of the exploded members from their source pages, so without the merge hint
    # it could broadcast far too much data.
    links = (
        block_join(document_mentions, exploded_members.hint("merge"), join_keys)
        .filter("alive_until >= census_year")
        .groupBy("census_uid", "position", "record_uid")
        .agg(*alias_expressions(birth_gap="min(abs(birth_year - member_birth_year))"))
    )
    ranked_links = with_group_totals(
        links,
        ["census_uid", "position"],
        candidates=count("record_uid"),
        best_uid=min_by("record_uid", struct("birth_gap", "record_uid")),
    )
    return ranked_links.selectExpr(
        *links.columns, "candidates", "record_uid = best_uid AS is_best"
    )
