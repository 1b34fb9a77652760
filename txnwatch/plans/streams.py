"""Queries that run a streaming job over the input tables and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators.alert_quality import (
    ALERT_DEDUP_KEY,
    with_evidence,
    with_window_start,
)
from txnwatch.plans.sandbox import Sandbox
from txnwatch.schemas import ALERTS, LEDGER, REVIEWS
from txnwatch.sources.store import Store
from txnwatch.streaming import behaviour, detector, matching, monitors, verdicts
from txnwatch.streaming.replay import build_daily_replay
from txnwatch.streaming.runner import StreamRun, StopCondition


def detection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full detector on the message stream with an empty store and return its alerts."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    detector.run_detector(
        sandbox.given.message_stream(), sandbox.store, sandbox.backlog
    )
    return with_window_start(sandbox.store.alerts).select(*ALERT_DEDUP_KEY)


def ledger_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the messages into the ledger and return it with the inserted rows flagged."""
    sandbox = Sandbox(spark, data_dir)
    detector.ingest_ledger(
        sandbox.given.message_stream(), sandbox.store, sandbox.backlog
    )
    return sandbox.store.read_with_origin(LEDGER).drop("processing_time")


def incremental_insert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches into the populated ledger and alert tables; return the per-message write log."""
    sandbox = Sandbox(spark, data_dir)
    _replay_with_restart(sandbox, detector.ingest_with_log)
    return sandbox.store.read(detector.WRITE_LOG).drop(
        "topic_partition", "topic_offset"
    )


def high_value_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate high-value alerts and return them with the payment fields from their evidence."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    detector.alert_high_value(
        sandbox.given.message_stream(), sandbox.store, sandbox.backlog
    )
    return with_evidence(sandbox.store.alerts).select(
        "transaction_id",
        "user_id",
        "fraud_type",
        "event_time",
        "merchant_category",
        "amount",
        "location",
    )


def travel_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches with the production watermark delay and return the travel alerts."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    _replay_with_restart(sandbox, detector.alert_travel)
    return with_evidence(sandbox.store.alerts).select(
        "transaction_id",
        "user_id",
        "window_start",
        "window_end",
        F.size("locations").cast("bigint").alias("location_count"),
    )


def category_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the message stream by hour and category and return the final totals."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    monitors.monitor_categories(
        sandbox.given.message_stream(), sandbox.store, sandbox.backlog
    )
    return sandbox.store.read(monitors.HOURLY_TOTALS)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who send at least 0.2% of the messages, using a fixed-size heavy-hitters sketch."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    return monitors.monitor_heavy_users(sandbox.given.message_stream(), sandbox.backlog)


def location_jump_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that conflicted with the user's last known location on arrival."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    behaviour.alert_location_jumps(
        sandbox.given.message_stream(), sandbox.store, sandbox.backlog
    )
    return sandbox.store.read(behaviour.LOCATION_JUMPS)


def velocity_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which a user made five or more payments."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    behaviour.alert_bursts(
        sandbox.given.message_stream(), sandbox.store, sandbox.backlog
    )
    return sandbox.store.read(behaviour.BURSTS).drop("start_micros")


def user_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize payments by user, flagging sessions with multiple locations or a large payment."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    behaviour.track_sessions(
        sandbox.given.message_stream(), sandbox.store, sandbox.backlog
    )
    return sandbox.store.read(behaviour.SESSIONS).drop("start_micros")


def watchlist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review queue of new payments from users with a history of repeated fraud."""
    sandbox = Sandbox(spark, data_dir)
    behaviour.route_watched_payments(
        sandbox.given.message_stream(), sandbox.store, sandbox.backlog
    )
    return sandbox.store.read(behaviour.WATCH_QUEUE)


def alert_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the alert and transaction streams and return each alert's match result."""
    sandbox = Sandbox(spark, data_dir)
    alerts = sandbox.given.stream(ALERTS)
    transactions = sandbox.given.stream(LEDGER)
    matching.match_alerts(alerts, transactions, sandbox.store, sandbox.backlog)
    return sandbox.store.read(matching.MATCHED_ALERTS)


def continuous_validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transaction after 15 minutes without an alert and return the validated table."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    transactions = sandbox.given.stream(LEDGER)
    alerts = sandbox.given.stream(ALERTS)
    matching.validate_continuously(transactions, alerts, sandbox.store, sandbox.backlog)
    return sandbox.store.validated


def verdict_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the audit trail of manual review verdicts and return each one's validity period."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    verdicts.track_verdicts(
        sandbox.given.stream(REVIEWS), sandbox.store, sandbox.backlog
    )
    return verdicts.get_verdict_history(sandbox.store)


def _replay_with_restart(
    sandbox: Sandbox, job: Callable[[DataFrame, Store, StreamRun], object]
) -> None:
    """Replay messages in daily batches, restarting the job from its checkpoint halfway through."""
    messages, days = build_daily_replay(sandbox.given.messages, sandbox.path("replay"))
    mid = len(days) // 2
    for until, feed in (
        (StopCondition.CAUGHT_UP, days[:mid]),
        (StopCondition.END_OF_INPUT, days[mid:]),
    ):
        job(
            messages,
            sandbox.store,
            StreamRun(sandbox.path("checkpoint"), until, feed=feed),
        )
