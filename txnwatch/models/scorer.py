"""Fraud scoring by logistic regression, with one weight per feature value in the training data.

Training uses no random sampling, so it does not depend on how the data is partitioned.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import named_struct, sum_or_zero
from txnwatch.functions.money import ratio
from txnwatch.operators.relational import constant_rows
from txnwatch.runtime.files import SharedPath
from txnwatch.runtime.workspace import materialize

# L2 regularisation relative to the summed loss, so its effect shrinks as the training set grows.
_L2_PENALTY = 3.0

# Training should converge well before this limit. Reaching it emits a warning.
_MAX_ITERATIONS = 10_000

# More decimal places would only expose floating-point noise from the summation order across tasks.
_SCORE_PLACES = 6


@dataclass(frozen=True)
class Scorer:
    """A fitted fraud scoring model."""

    model: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> Scorer:
        """Train on rows with `traits` (features) and `verdict` (label) columns.

        Duplicate examples are collapsed into one weighted row, so each iteration reads only
        distinct rows. One featureless pseudo-example per class smooths the base rate, so training
        succeeds even when the data is small, single-class or empty.
        """
        no_features = F.array().cast("array<string>")
        prior = [
            named_struct(traits=no_features, verdict=label) for label in (False, True)
        ]
        weighted_df = materialize(
            train_df.select("traits", "verdict")
            .union(constant_rows(train_df.sparkSession, prior))
            .groupBy("traits", F.col("verdict").cast("double").alias("label"))
            .count()
        )
        example_count = weighted_df.agg(F.sum("count")).first()[0]
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_L2_PENALTY / example_count,
            standardization=False,
            tol=1e-4,
            maxIter=_MAX_ITERATIONS,
        )
        tokens = weighted_df.select(F.explode("traits")).distinct().collect()
        vocabulary = sorted(token for (token,) in tokens if token) or [""]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "traits", "features"
        )
        lr_model = estimator.fit(vectorizer.transform(weighted_df))
        if lr_model.summary.totalIterations >= _MAX_ITERATIONS:
            warnings.warn("the fit did not converge", RuntimeWarning, stacklevel=2)
        return cls(PipelineModel([vectorizer, lr_model]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a model written by `save`."""
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, published only once the write completes."""
        target_path = SharedPath(spark, path)
        staging_path = target_path.parent.new_child("pending-model")
        self.model.write().session(spark).save(str(staging_path))
        staging_path.publish_as(target_path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` between 0 and 1 to a batch or streaming DataFrame with `traits`."""
        predictions = self.model.transform(df)
        score = F.round(vector_to_array("probability")[1], _SCORE_PLACES)
        return predictions.select(*df.columns, score.alias("score"))


def evaluate_ranking(labelled_df: DataFrame) -> DataFrame:
    """Compute class counts and ROC AUC from the `score` and `verdict` columns.

    AUC is the probability that a fraudulent payment scores higher than a cleared one, with ties
    counting as half. Scores are rounded to bound the number of rows being ranked.
    """
    buckets = labelled_df.groupBy(F.round("score", _SCORE_PLACES).alias("band")).agg(
        F.count_if("verdict").alias("frauds"),
        F.count_if(~F.col("verdict")).alias("cleared"),
    )
    negatives_below = (
        F.sum("cleared").over(Window.orderBy("band")) - F.col("cleared") / 2
    )
    positives = sum_or_zero("frauds")
    negatives = sum_or_zero("cleared")
    return buckets.withColumn("wins", F.col("frauds") * negatives_below).agg(
        positives.alias("fraud_count"),
        negatives.alias("cleared_count"),
        ratio(F.sum("wins"), positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )
