"""Logistic regression model that scores candidate duplicate pairs, trained on moderator verdicts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waystone.functions.text import unaccented
from waystone.learning.training import TrainingRun, data_split
from waystone.operators.columns import alias_expressions, alias_columns
from waystone.operators.merge import deduplicate_by_key
from waystone.sites.duplicates import (
    PAIR_KEY,
    find_nearby_record_pairs,
    text_similarity_columns,
)
from waystone.sites.shrines import SAME_SITE_RADIUS_M
from waystone.sources.scratch import staged


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the `verdict` of each pair's latest decided review, with the keys ordered as in the candidate pairs."""
    decided_reviews = reviews.filter("is_duplicate IS NOT NULL").selectExpr(
        "least(record_uid_a, record_uid_b) AS record_uid_a",
        "greatest(record_uid_a, record_uid_b) AS record_uid_b",
        "is_duplicate AS verdict",
        "reviewed_at",
        "review_id",
    )
    return deduplicate_by_key(decided_reviews, PAIR_KEY, ["reviewed_at", "review_id"])


def _build_features() -> Column:
    """Build the feature array. Each feature is in [0, 1] and then centred, so imputing 0 for a null is neutral."""
    feature_exprs = (
        f"distance_m / {SAME_SITE_RADIUS_M}",
        "address_edits / greatest(length(address_a), length(address_b))",
        *("info_similarity", "same_creator", "same_year", "same_place"),
    )
    centred_sql = ", ".join(
        f"coalesce(CAST({expr} AS DOUBLE) - 0.5D, 0D)" for expr in feature_exprs
    )
    return F.expr(f"array({centred_sql})")


def score_duplicate_pairs(
    shrines: DataFrame, reviews: DataFrame, location: str
) -> DataFrame:
    """Return every candidate pair with its `verdict`, if any, and a `duplicate_score` from 0 to 1.

    The shrine records must include `CreateUserID`. The published score compares the test ROC AUC with
    a random baseline of 0.5. If there are no training pairs, pairs are scored by proximity alone.
    """
    passthrough_columns = [*PAIR_KEY, "data_split", "verdict"]
    pairs = (
        find_nearby_record_pairs(shrines)
        .withColumns(
            {
                **text_similarity_columns(),
                "same_place": unaccented("place_a") == unaccented("place_b"),
            }
        )
        .select(*PAIR_KEY, "distance_m", _build_features().alias("measures"))
    )
    labelled = pairs.join(get_latest_verdicts(reviews), PAIR_KEY, "left")
    examples = staged(
        labelled.withColumn("data_split", data_split("verdict", "reviewed_at"))
    )
    examples = examples.withColumn("features", array_to_vector(col("measures")))
    run = TrainingRun(location)
    classifier = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    model = run.fit(examples, col("verdict").cast("double"), [classifier])
    if model is None:
        return examples.selectExpr(
            *passthrough_columns,
            f"1 - distance_m / {SAME_SITE_RADIUS_M} AS duplicate_score",
        )

    score = vector_to_array(col("probability"))[1]
    scored = model.transform(examples).select(
        *passthrough_columns, *alias_columns(duplicate_score=score)
    )
    mann_whitney_u = "sum(true_pairs * (false_pairs_so_far - false_pairs / 2))"
    run.publish_score(
        _score_histogram(scored.filter("data_split = 'test'")),
        "area_under_roc",
        score=f"try_divide(try_divide({mann_whitney_u}, sum(true_pairs)), sum(false_pairs))",
        baseline="0.5D",
        test_rows="coalesce(sum(true_pairs + false_pairs), 0)",
    )
    return scored


def _score_histogram(scored: DataFrame) -> DataFrame:
    """Count verdicts by score, rounded to four decimal places so that ranking avoids sorting all the pairs."""
    return (
        scored.groupBy("data_split", F.round("duplicate_score", 4).alias("level"))
        .agg(
            *alias_expressions(
                true_pairs="count_if(verdict)", false_pairs="count_if(NOT verdict)"
            )
        )
        .withColumn(
            "false_pairs_so_far",
            F.sum("false_pairs").over(
                Window.partitionBy("data_split").orderBy("level")
            ),
        )
    )
