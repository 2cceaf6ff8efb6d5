"""Shared utilities for supervised models: time-based splitting, training, persistence and evaluation.

Rows from `FIRST_TEST_YEAR` onward are held out, so metrics reflect performance on newer records.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from waystone.operators.columns import alias_expressions
from waystone.sources.published import publish_table

FIRST_TEST_YEAR = 2025


def data_split(label: str, time_col: str) -> Column:
    """Assign rows to 'train' or 'test' by time, or 'unlabelled' if the label is null. Null times go to 'train'."""
    return expr(
        f"CASE WHEN {label} IS NULL THEN 'unlabelled'"
        f" WHEN year({time_col}) >= {FIRST_TEST_YEAR} THEN 'test' ELSE 'train' END"
    )


class TrainingRun:
    """A training run that saves its model in a new directory under `location` and metrics in `<location>/score`."""

    def __init__(self, location: str) -> None:
        self.location = location
        self.model_path: str | None = None

    def fit(
        self,
        examples: DataFrame,
        label: Column,
        stages: Sequence[Estimator | Transformer],
    ) -> PipelineModel | None:
        """Fit on the 'train' split, then save and reload the model. Return None if the split is empty.

        The `label` column is added only for fitting, which prevents label leakage at prediction time.
        """
        train_df = examples.filter("data_split = 'train'").withColumn("label", label)
        if train_df.isEmpty():
            return None
        self.model_path = f"{self.location}/model-{uuid.uuid4().hex}"
        Pipeline(stages=list(stages)).fit(train_df).save(self.model_path)
        return PipelineModel.load(self.model_path)

    def publish_score(
        self,
        test_df: DataFrame,
        metric: str,
        score: str,
        baseline: str,
        test_rows: str = "count(*)",
    ) -> None:
        """Publish evaluation metrics. `score`, `baseline` and `test_rows` are SQL aggregates over `test_df`."""
        metrics_df = test_df.agg(
            lit(self.model_path).cast("string").alias("model_path"),
            lit(metric).alias("metric"),
            *alias_expressions(test_rows=test_rows, score=score, baseline=baseline),
        )
        publish_table(metrics_df, "score", self.location)
