"""Text toxicity scoring with gradient-boosted trees and isotonic calibration.

The labelled sample is split into folds. Each example's features use an out-of-fold lexicon, so training reflects
how the lexicon performs on unseen text. The trees are fitted on all folds but one, and the held-out fold is used
to calibrate their output to a probability (Zadrozny and Elkan, 2002). Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from waystone.llm.tables import unwrap_rows, wrap_rows
from waystone.llm.toxic_features import FEATURES, text_features
from waystone.llm.toxic_lexicon import Lexicon, learn_lexicons
from waystone.sources.scratch import staged, stage_with_metrics

FOLDS = 5
CALIBRATION_FOLD = 0
# Number of evenly spaced, perfectly calibrated synthetic points added to the calibration fold. They keep the
# curve defined and close to the identity when the fold is small, and have little effect when it is large.
CALIBRATION_ANCHORS = 51
THRESHOLD = 0.5
EXAMPLES_PER_TASK = 5000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Scores every text as `toxic_share` if there were too few labels to train trees."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later jobs can score without labels.

        The lexicon is written last, so a partially written model cannot be loaded.
        """
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        lexicon = pa.array([self.lexicon], pa.map_(pa.string(), pa.float64()))
        summary = pa.table(
            {"toxic_share": [float(self.toxic_share)], "lexicon": lexicon}
        )
        spark.createDataFrame(summary).write.parquet(f"{path}/lexicon")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        toxic_share, lexicon = spark.read.parquet(f"{path}/lexicon").first()
        if lexicon is None:
            return cls(toxic_share)
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            toxic_share,
            lexicon,
            trees,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` (the probability of a toxic label) and `predicted` (1 if `score` >= `threshold`, else 0).

        Scoring uses only `text`, without truncation, and treats null text as empty. All rows and columns are
        preserved, including duplicates, except that existing `score` and `predicted` columns are overwritten.
        """
        score = col("score")
        return unwrap_rows(
            self._scored(documents),
            score=score,
            predicted=(score >= threshold).cast("int"),
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return unwrap_rows(self._scored(documents).filter(col("score") < threshold))

    def _scored(self, documents: DataFrame) -> DataFrame:
        if self.trees is None:
            return wrap_rows(documents, score=lit(self.toxic_share))
        features_df = wrap_rows(
            documents, features=_feature_vector(col("text"), [self.lexicon], lit(0))
        )
        return self.calibration.transform(_with_raw_scores(self.trees, features_df))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 16,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_examples` labelled ids are sampled by hash. Null ids and labels are ignored.
    Examples are deduplicated by id and by text, and an example is toxic if any of its labels is 1.
    """
    is_train = col("fold") != CALIBRATION_FOLD
    examples, metrics = stage_with_metrics(
        _sample_training_examples(documents, labels, max_examples),
        count=count("toxic"),
        share=coalesce(avg(col("toxic").cast("double")), lit(0.0)),
        rarer_class=least(
            count_if(is_train & col("toxic")), count_if(is_train & ~col("toxic"))
        ),
    )
    if not metrics["rarer_class"]:
        return ToxicityModel(metrics["share"])

    *fold_lexicons, lexicon = learn_lexicons(examples, FOLDS)
    features = _feature_vector(col("text"), fold_lexicons, col("fold")).alias(
        "features"
    )
    df = examples.select(
        "example", "fold", col("toxic").cast("double").alias("label"), features
    )
    # Repartition and sort deterministically so that the trees do not depend on the input partitioning.
    df = (
        df.repartition(metrics["count"] // EXAMPLES_PER_TASK + 1, "example")
        .sortWithinPartitions("example")
        .cache()
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.2,
        minInstancesPerNode=8,
        maxBins=128,
        seed=0,
    )
    try:
        gbt_model = classifier.fit(df.filter(is_train))
        scores = staged(
            _with_raw_scores(gbt_model, df.filter(~is_train)).select("vote", "label")
        )
    finally:
        df.unpersist()
    anchor_ids = documents.sparkSession.range(CALIBRATION_ANCHORS, numPartitions=1)
    anchors = anchor_ids.selectExpr(
        *(f"id / {CALIBRATION_ANCHORS - 1} AS {name}" for name in scores.columns)
    )
    # Pre-aggregate to avoid skew: most texts share a few raw scores, and the regression sends each score to one task.
    stats = (
        scores.unionByName(anchors)
        .groupBy("vote")
        .agg(avg("label").alias("label"), count("*").alias("cases"))
    )
    calibration = IsotonicRegression(
        featuresCol="vote", weightCol="cases", predictionCol="score"
    ).fit(stats)
    return ToxicityModel(metrics["share"], lexicon, gbt_model, calibration)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_id = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled = (
        labels_by_id.agg(expr("max(toxic) = 1 AS toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        broadcast(sampled), "doc_id"
    )
    per_id = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    per_text = per_id.groupBy("text").agg(
        F.min("doc_id").alias("example"), F.max("toxic").alias("toxic")
    )
    return per_text.withColumn("fold", pmod(xxhash64("text"), FOLDS))


def _feature_vector(
    text: Column, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> Column:
    """Compute each text's feature vector using the lexicon at `lexicon_index`."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        values = np.empty((len(texts), len(FEATURES)))
        for index, lexicon in enumerate(lexicons):
            mask = lexicon_indices.to_numpy() == index
            values[mask] = text_features(
                texts if mask.all() else texts.filter(mask), lexicon
            )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), values.ravel()
        )

    return array_to_vector(extract_features(text, lexicon_index))


def _with_raw_scores(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Add `vote`, the model's uncalibrated score between 0 and 1."""
    return trees.transform(df).withColumn(
        "vote", vector_to_array(col("probability"))[1]
    )
