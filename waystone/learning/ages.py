"""Ridge regression model that estimates the age at death for mentions without a usable one."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_union, coalesce, col, expr, lit, when

from waystone.functions.text import words
from waystone.learning.training import TrainingRun, data_split
from waystone.people.mentions import MAX_AGE, persons_table
from waystone.people.timeline import death_periods, has_usable_age
from waystone.sources.scratch import stage_with_metrics

# A term needs about this many occurrences to outweigh the regularization.
RIDGE_PRIOR_ROWS = 5


def _extract_terms() -> Column:
    """Extract remark tokens ("widow", "infant"), the era, and sex and marriage proxies. Excludes age and birth year."""
    categorical_terms = expr("""array(format_string('decade %d', death_year DIV 10),
                 format_string('half century %d', death_year DIV 50),
                 format_string('married %s', coalesce(maiden_name, '') != ''),
                 format_string('ending %s', lower(right(first_name, 1))))""")
    return array_union(words(coalesce("add_info", lit(""))), categorical_terms)


def predict_ages_at_death(objects: DataFrame, location: str) -> DataFrame:
    """Return every mention with a plausible death year, with its `known_age` if usable and a `predicted_age`.

    The published score compares the test RMSE with a baseline that always predicts the mean training
    age. If there are no training rows, the prediction is the midpoint of the valid age range.
    """
    passthrough_columns = [
        "record_uid",
        "first_name",
        "last_name",
        "death_year",
        "data_split",
        "known_age",
    ]
    examples, train_stats = stage_with_metrics(
        death_periods(persons_table(objects, created_at=col("_createdAt")))
        .withColumn("known_age", when(has_usable_age(), col("age_effective")))
        .withColumn("data_split", data_split("known_age", "created_at"))
        .select(*passthrough_columns, _extract_terms().alias("terms")),
        size=expr("count_if(data_split = 'train')"),
        mean_age=expr("avg(IF(data_split = 'train', known_age, NULL))"),
    )
    # There are few enough features for the normal equation solver, which needs a single pass over the data.
    reg_param = RIDGE_PRIOR_ROWS / max(train_stats["size"], 1)
    ridge = LinearRegression(solver="normal", standardization=False, regParam=reg_param)
    run = TrainingRun(location)
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=1024)
    model = run.fit(examples, col("known_age").cast("double"), [hashing_tf, ridge])
    if model is None:
        return examples.selectExpr(
            *passthrough_columns, f"{MAX_AGE} / 2 AS predicted_age"
        )

    clamped_age = expr(f"greatest(least(prediction, {MAX_AGE}), 0)")
    predictions = model.transform(examples).select(
        *passthrough_columns, clamped_age.alias("predicted_age")
    )
    run.publish_score(
        predictions.filter("data_split = 'test'"),
        "root_mean_squared_error",
        score="sqrt(avg(pow(known_age - predicted_age, 2)))",
        baseline=f"sqrt(avg(pow(known_age - {train_stats['mean_age']}D, 2)))",
    )
    return predictions
