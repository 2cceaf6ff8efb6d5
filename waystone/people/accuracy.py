"""Evaluate person resolution and family trees against moderator reviews of list entry pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, explode, expr

from waystone.operators.columns import alias_expressions, add_column_suffix
from waystone.operators.sieve import BloomFilter
from waystone.operators.skew import salted_join
from waystone.sources.scratch import staged

_ENTRY_KEY = ("source", "record_uid", "position")


def genealogy_accuracy(
    resolved_mentions: DataFrame,
    trees: DataFrame,
    person_reviews: DataFrame,
    kinship_reviews: DataFrame,
) -> DataFrame:
    """Compute precision and recall per reviewed `link` type: 'same_person', 'parent', 'child' or 'spouse'.

    `reviews` counts the reviews applicable to the link type. `found`, `mistaken` and `missed` count true positives,
    false positives and false negatives. `precision` and `recall` are null when their denominator is zero.
    The metrics cover only the pairs that moderators chose to review, which are mostly borderline cases.

    Reviews are deduplicated. Those that are undecided or reference an entry missing from `resolved_mentions`
    are excluded.
    """
    identity_labels = person_reviews.filter("is_same_person IS NOT NULL").distinct()
    kinship_labels = kinship_reviews.filter("relation IS NOT NULL").distinct()
    pair_columns = [f"{column}_{side}" for side in "ab" for column in _ENTRY_KEY]
    reviews = identity_labels.selectExpr(
        *pair_columns,
        "array('same_person') AS links",
        "IF(is_same_person, 'same_person', 'none') AS verdict",
    ).union(
        kinship_labels.selectExpr(
            *pair_columns, "array('parent', 'child', 'spouse')", "relation"
        )
    )

    source_expr = "IF(source = 'document', 'objects', source)"
    entries = resolved_mentions.selectExpr(
        source_expr, "source_uid", "bigint(position)", "person_id"
    ).toDF(*_ENTRY_KEY, "person")
    reviews = staged(
        reviews.withColumns(
            {name: col(name).cast("bigint") for name in ("position_a", "position_b")}
        )
    )
    for side in ("_a", "_b"):
        entry_keys = [column + side for column in _ENTRY_KEY]
        candidate_entries = add_column_suffix(entries, side).filter(
            BloomFilter(reviews.select(*entry_keys)).admits(*entry_keys)
        )
        reviews = staged(
            salted_join(reviews, candidate_entries, entry_keys).drop(*entry_keys)
        )
    person_keys = ["person_a", "person_b"]
    is_identity = array_contains("links", "same_person")
    kinship_pairs = reviews.filter(~is_identity)
    candidate_edges = trees.filter(
        BloomFilter(kinship_pairs.select(*person_keys)).admits(
            "person_id", "relative_id"
        )
    )
    relations = (
        candidate_edges.groupBy("person_id", "relative_id")
        .agg(collect_set("relation"))
        .toDF(*person_keys, "relations")
    )
    is_predicted = "IF(link = 'same_person', person_a = person_b, array_contains(relations, link) IS TRUE)"
    outcome_counts = alias_expressions(
        reviews="count(*)",
        found=f"count_if({is_predicted} AND verdict = link)",
        mistaken=f"count_if({is_predicted} AND verdict != link)",
        missed=f"count_if(NOT {is_predicted} AND verdict = link)",
    )
    return (
        salted_join(kinship_pairs, relations, person_keys, "left")
        .unionByName(reviews.filter(is_identity), allowMissingColumns=True)
        .withColumn("link", explode("links"))
        .groupBy("link")
        .agg(*outcome_counts)
        .withColumn("precision", expr("try_divide(found, found + mistaken)"))
        .withColumn("recall", expr("try_divide(found, found + missed)"))
    )
