"""Jobs that train fraud models on reviewed transactions.

To avoid data leakage, each job trains only on data available before a cutoff and scores later
transactions, so its evaluation metrics reflect how it would have performed in production.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.times import time_literal
from txnwatch.models.scorer import Scorer, evaluate_ranking
from txnwatch.models.traits import (
    alert_features,
    history_features,
    payment_features,
    with_features,
)
from txnwatch.operators.backtest import latest_verdicts
from txnwatch.operators.joins import flagged_transactions
from txnwatch.operators.velocity import with_velocity
from txnwatch.runtime.session import run_concurrently
from txnwatch.runtime.workspace import materialize, write_and_read
from txnwatch.sources.exports import export_json
from txnwatch.sources.tables import TableSource


def classify_transactions(
    tables: TableSource, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Score every transaction at or after `cutoff` using payment and user history features.

    Writes `model`, `scores` and `quality.json` to a new directory, and returns the scores.
    """
    df = _with_known_labels(with_velocity(tables.ledger), tables.reviews, cutoff)
    features_df = with_features(df, payment_features() | history_features())
    return _train_and_score(
        features_df, ["transaction_id", "user_id"], tables.reviews, output_dir
    )


def triage_alerts(tables: TableSource, cutoff: datetime, output_dir: str) -> DataFrame:
    """Score flagged transactions at or after `cutoff` to prioritise likely fraud for review.

    Writes `model`, `scores` (the review queue) and `quality.json`, and returns the scores.
    """
    flagged_df = flagged_transactions(with_velocity(tables.ledger), tables.alerts)
    df = _with_known_labels(flagged_df, tables.reviews, cutoff)
    features_df = with_features(
        df, payment_features() | history_features() | alert_features()
    )
    return _train_and_score(
        features_df, ["transaction_id", "alert_count"], tables.reviews, output_dir
    )


def fit_payment_scorer(tables: TableSource, cutoff: datetime) -> Scorer:
    """Fit a model on `payment_features` only, for stateless scoring of streaming messages."""
    df = _with_known_labels(tables.ledger, tables.reviews, cutoff)
    train_df = with_features(df.filter(~F.col("is_later")), payment_features())
    return Scorer.fit(train_df)


def _with_known_labels(
    df: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return rows at or after `cutoff` (`is_later`), plus earlier rows labelled before it."""
    labels = latest_verdicts(
        reviews.filter(F.col("reviewed_at") < time_literal(cutoff))
    )
    return (
        df.join(labels, "transaction_id", "left")
        .withColumn("is_later", F.col("event_time") >= time_literal(cutoff))
        .filter(F.col("is_later") | F.isnotnull("verdict"))
    )


def _train_and_score(
    features_df: DataFrame,
    output_cols: Sequence[str],
    reviews: DataFrame,
    output_dir: str,
) -> DataFrame:
    spark = features_df.sparkSession
    df = materialize(features_df.select(*output_cols, "traits", "verdict", "is_later"))
    scorer = Scorer.fit(df.filter(~F.col("is_later")))

    def score_holdout() -> DataFrame:
        holdout_df = scorer.score(df.filter("is_later"))
        scores = write_and_read(
            holdout_df.select(*output_cols, "score"), f"{output_dir}/scores"
        )
        labelled_df = scores.join(latest_verdicts(reviews), "transaction_id")
        export_json(evaluate_ranking(labelled_df), f"{output_dir}/quality.json")
        return scores

    return run_concurrently(
        spark, score_holdout, lambda: scorer.save(spark, f"{output_dir}/model")
    )[0]
