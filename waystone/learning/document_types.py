"""Naive Bayes classifier that predicts a document's type from its text and a few categorical features."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    expr,
    floor,
    format_string,
    get,
    lit,
)

from waystone.functions.parsing import first_year, integer
from waystone.functions.text import is_blank, words
from waystone.learning.training import TrainingRun, data_split
from waystone.operators.columns import alias_columns
from waystone.sources.scratch import staged

FIRST_TYPE, LAST_TYPE = 1, 9


def _extract_terms() -> Column:
    """Extract tokens from the notes, plus categorical terms that contain a space to avoid colliding with tokens."""
    categorical_features = {
        "decade": floor(first_year("Year") / 10),
        "persons": expr("ceil(log2(json_array_length(Persons) + 1))"),
        "unsigned": is_blank("Signature"),
    }
    return array_union(
        words(coalesce("AdditionalInfo", lit(""))),
        array(
            *(
                format_string(f"{name} %s", value)
                for name, value in categorical_features.items()
            )
        ),
    )


def predict_document_types(objects: DataFrame, location: str) -> DataFrame:
    """Return every document with its `known_type`, if usable, and a `predicted_type` with the model's `confidence`.

    The published score compares test accuracy with a baseline that always predicts the majority training
    class. If there are no training rows, the prediction is null.
    """
    examples = staged(
        objects.withColumn("type_id", integer("CustomDocumentTypeID"))
        .withColumn(
            "known_type",
            expr(f"IF(type_id BETWEEN {FIRST_TYPE} AND {LAST_TYPE}, type_id, NULL)"),
        )
        .withColumn("data_split", data_split("known_type", "_createdAt"))
        .select(
            expr("_uid AS record_uid"),
            "data_split",
            "known_type",
            *alias_columns(terms=_extract_terms()),
        )
    )
    passthrough_columns = ["record_uid", "data_split", "known_type"]
    run = TrainingRun(location)
    model = run.fit(
        examples,
        col("known_type").cast("string"),
        [
            StringIndexer(inputCol="label", outputCol="type_index"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=2**15),
            NaiveBayes(labelCol="type_index", smoothing=0.05),
        ],
    )
    if model is None:
        return examples.selectExpr(
            *passthrough_columns,
            "CAST(NULL AS BIGINT) AS predicted_type",
            "0D AS confidence",
        )

    labels_by_frequency = [int(label) for label in model.stages[0].labelsArray[0]]
    predictions = model.transform(examples).select(
        *passthrough_columns,
        get(lit(labels_by_frequency), col("prediction").cast("int"))
        .cast("bigint")
        .alias("predicted_type"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
    run.publish_score(
        predictions.filter("data_split = 'test'"),
        "accuracy",
        score="avg(CAST(known_type = predicted_type AS INT))",
        baseline=f"avg(CAST(known_type = {labels_by_frequency[0]} AS INT))",
    )
    return predictions
