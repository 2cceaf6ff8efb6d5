"""Surname frequencies by place, and detection of likely spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lower, row_number, when

from waystone.functions.text import folded
from waystone.operators.columns import computed_once, alias_expressions, alias_columns
from waystone.operators.similarity import one_edit_pairs
from waystone.people.mentions import persons_table
from waystone.people.timeline import is_plausible_year
from waystone.sources.scratch import staged, stage_with_metrics


def surnames_by_place(objects: DataFrame) -> DataFrame:
    """Return the mention count and plausible death year range per normalized place and surname, both non-empty."""
    persons = computed_once(
        persons_table(objects, place_key=folded("Place")), last_key=lower("last_name")
    )
    death_year = when(is_plausible_year("death_year"), col("death_year"))
    return (
        persons.filter("place_key != '' AND last_key != ''")
        .groupBy("place_key", "last_key")
        .agg(
            *alias_columns(
                mentions=count("*"),
                first_death_year=F.min(death_year),
                last_death_year=F.max(death_year),
            )
        )
    )


def top_surnames_by_place(objects: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent surnames of each place, with their share of its mentions.

    Spark also applies the rank limit before the shuffle, so no single task has to rank all of a large town's surnames.
    """
    surnames = staged(surnames_by_place(objects))
    rank_window = Window.partitionBy("place_key").orderBy(desc("mentions"), "last_key")
    top_surnames = surnames.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {top_n}"
    )
    place_totals = surnames.groupBy("place_key").agg(
        *alias_expressions(place_mentions="sum(mentions)")
    )
    return top_surnames.join(place_totals, "place_key").selectExpr(
        "place_key",
        "CAST(rank AS BIGINT) AS surname_rank",
        "last_key",
        "mentions",
        "mentions / place_mentions AS place_share",
        "first_death_year",
        "last_death_year",
    )


def surname_variants(objects: DataFrame, min_length: int = 4) -> DataFrame:
    """Return pairs of surnames from the same place with an edit distance of 1."""
    surnames = surnames_by_place(objects).selectExpr(
        "place_key", "last_key AS surname", "mentions"
    )
    return one_edit_pairs(
        staged(surnames.filter(f"length(surname) >= {min_length}")),
        "surname",
        ["place_key"],
    )


def frequent_surnames(
    persons: DataFrame, members: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the surnames with at least `min_share` of all mentions in documents and censuses.

    Despite its name, `approx_mentions` is exact. Partial aggregation reduces the data as much as a sketch would,
    and unlike sketches, the counts are not merged in a single task.
    """
    mentions = persons.select("last_name").unionByName(members.select("last_name"))
    counts = (
        computed_once(mentions, last_key=lower("last_name"))
        .filter("last_key != ''")
        .groupBy("last_key")
        .count()
    )
    counts, totals = stage_with_metrics(
        counts, mentions=expr("coalesce(sum(count), 0)")
    )
    return counts.selectExpr(
        "last_key",
        "count AS approx_mentions",
        f"{totals['mentions']}L AS total_mentions",
    ).filter(f"approx_mentions >= {min_share} * total_mentions")
