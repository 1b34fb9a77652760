"""Queries that fit a model and apply it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnwatch.functions.times import DAY
from txnwatch.models import anomaly, forecast, fraud, segments
from txnwatch.plans.sandbox import Sandbox
from txnwatch.runtime.workspace import materialize
from txnwatch.sources.exports import export_csv
from txnwatch.sources.tables import TableFolder
from txnwatch.streaming import scoring

# Models are trained on data available before this timestamp.
DEFAULT_TRAINING_CUTOFF = datetime(2024, 3, 11)


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Train a classifier on transactions reviewed before `cutoff` and score all later transactions."""
    sandbox = Sandbox(spark, data_dir)
    return fraud.classify_transactions(
        sandbox.given, cutoff, sandbox.path("classifier")
    )


def alert_triage_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Train a model to identify false positive alerts and score later flagged transactions."""
    sandbox = Sandbox(spark, data_dir)
    return fraud.triage_alerts(sandbox.given, cutoff, sandbox.path("triage"))


def model_scoring_stream(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Fit and save a model on reviewed history, then score the message stream with it."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    fraud.fit_payment_scorer(sandbox.given, cutoff).save(spark, sandbox.path("model"))
    scoring.score_messages(
        sandbox.given.message_stream(),
        sandbox.store,
        sandbox.backlog,
        sandbox.path("model"),
    )
    return sandbox.store.read(scoring.SCORES)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behaviour segments, export a summary CSV and return the users."""
    sandbox = Sandbox(spark, data_dir)
    features = materialize(
        segments.build_user_features(sandbox.given.ledger, sandbox.given.alerts)
    )
    segmented = segments.with_segments(features)
    export_csv(segments.describe_segments(segmented), sandbox.path("segments.csv"))
    return segmented.select(
        "user_id", *segments.SEGMENT_FEATURES, "flagged_count", "segment"
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Forecast one week of hourly transaction counts from the three weeks before `cutoff`."""
    return forecast.hourly_forecast(
        TableFolder(spark, data_dir).ledger, cutoff, history=21 * DAY
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its user, and list the reasons."""
    return anomaly.anomaly_scores(TableFolder(spark, data_dir).ledger)
