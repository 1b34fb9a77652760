"""Batch queries that parse, screen and audit the message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.times import MINUTE
from txnwatch.jobs import messages as message_jobs
from txnwatch.operators import drift, messages, rules, topic_audit
from txnwatch.plans.sandbox import Sandbox
from txnwatch.runtime.workspace import materialize
from txnwatch.schemas import LEDGER, MESSAGES, QUARANTINE
from txnwatch.sources.tables import TableFolder
from txnwatch.sources.topics import MessageFolder
from txnwatch.streaming.runner import DEFAULT_WATERMARK_DELAY

_ALERT_COLUMNS = (
    "message_id",
    "fraud_type",
    "window_start",
    "transaction_id",
    "user_id",
)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into typed columns, with nulls for missing or malformed fields."""
    return messages.parse_messages(TableFolder(spark, data_dir).messages).select(
        "message_id",
        "transaction_id",
        "user_id",
        "timestamp_text",
        "event_time",
        "merchant_category",
        "wire_amount",
        "amount",
        "location",
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid and invalid messages to separate tables; return the rejects with their reasons."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    message_jobs.route_messages(sandbox.given.messages, sandbox.store)
    quarantine = sandbox.store.read(QUARANTINE)
    return quarantine.select("message_id", "received_at", "payload", "reject_reason")


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger to a topic, then read back and return the parsed messages."""
    sandbox = Sandbox(spark, data_dir)
    topic = MessageFolder(sandbox.path("topic"))
    message_jobs.publish_transactions(sandbox.given.read_spread(LEDGER), topic)
    return messages.parse_messages(topic.payloads(spark)).select(
        "transaction_id",
        "payload",
        "user_id",
        "timestamp_text",
        "merchant_category",
        F.col("wire_amount").alias("amount"),
        "location",
    )


def detect_fraud_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both fraud rules to the full archive and return each alert with its source message ID."""
    sandbox = Sandbox(spark, data_dir)
    alerts = message_jobs.screen_messages(
        sandbox.given.messages, sandbox.path("alerts")
    )
    return alerts.select(*_ALERT_COLUMNS)


def high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value alerts with evidence, using message arrival time as the detection time."""
    arrival_time = F.col("received_at")
    parsed = messages.parse_messages(
        TableFolder(spark, data_dir).messages, arrival_time
    )
    alerts = rules.HighValueRule().alerts(
        messages.filter_accepted(parsed), arrival_time
    )
    return alerts.select(*_ALERT_COLUMNS, "detection_time", "details").drop(
        "window_start"
    )


def travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel alerts with evidence, using window end plus watermark delay as detection time."""
    rule = rules.TravelRule()
    detection_time = F.col("window_start") + F.lit(
        rule.windows.size + DEFAULT_WATERMARK_DELAY
    )
    columns = ("message_id", "transaction_id", "user_id", "event_time", "location")
    alerts = rule.alerts(
        _load_valid_payments(spark, data_dir, *columns), detection_time
    )
    return alerts.select(*_ALERT_COLUMNS, "detection_time", "details")


def travel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return details of the sliding windows in which a user paid from multiple locations."""
    return _travel_windows(spark, data_dir, rules.SlidingWindows())


def travel_windows_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `travel_windows` with tumbling windows, so each message appears at most once."""
    return _travel_windows(
        spark, data_dir, rules.SlidingWindows(size=10 * MINUTE, slide=10 * MINUTE)
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message outcomes by date and partition: rejected, stored, resent or new."""
    tables = TableFolder(spark, data_dir)
    return topic_audit.ingest_audit(
        messages.parse_messages(tables.messages), tables.ledger
    )


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that reuse a transaction ID with different values, which the ledger silently drops."""
    columns = ("message_id", "transaction_id", *topic_audit.COMPARED_FIELDS)
    payments = _load_valid_payments(spark, data_dir, *columns)
    return topic_audit.resend_conflicts(payments, TableFolder(spark, data_dir).ledger)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranges of topic offsets that were never read."""
    return topic_audit.offset_gaps(TableFolder(spark, data_dir).read(MESSAGES))


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages that the travel rule could drop at each watermark delay."""
    return topic_audit.lateness_sweep(
        _load_valid_payments(spark, data_dir, "message_id", "event_time")
    )


def _travel_windows(
    spark: SparkSession, data_dir: str, windows: rules.SlidingWindows
) -> DataFrame:
    columns = ("received_at", "transaction_id", "user_id", "event_time", "location")
    return rules.travel_windows(
        _load_valid_payments(spark, data_dir, *columns), rules.TravelRule(windows)
    )


def _load_valid_payments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the valid payments so that repeated reads do not reparse the JSON."""
    payments = messages.valid_payments(TableFolder(spark, data_dir).messages)
    return materialize(payments.select(*columns))


def traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's new payments from the ledger across four features."""
    tables = TableFolder(spark, data_dir)
    return drift.traffic_drift(messages.valid_payments(tables.messages), tables.ledger)
