"""Investigation queries: alert evidence, travel, user profiles, fraud rings and detection gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators import (
    alert_quality,
    conflicts,
    oversight,
    rings,
    travel,
    users,
    velocity,
)
from txnwatch.schemas import ALERTS
from txnwatch.sources.tables import TableFolder


def alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit alerts against the ledger for orphans, user mismatches, unknown types and unmet rules."""
    tables = TableFolder(spark, data_dir)
    return alert_quality.audit_alerts(tables.alerts, tables.ledger)


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each alert's JSON evidence into typed columns."""
    alerts = TableFolder(spark, data_dir).read_spread(ALERTS)
    return alert_quality.with_evidence(alerts).select(
        "alert_id",
        "fraud_type",
        "amount",
        "location",
        "event_time",
        "window_start",
        "window_end",
        "locations",
    )


def travel_within_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the travel rule as an exact ten-minute range, including cases that the windows miss."""
    return conflicts.travel_conflicts(TableFolder(spark, data_dir).ledger)


def travel_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of impossible travel jumps per origin and destination."""
    return travel.travel_corridors(TableFolder(spark, data_dir).ledger)


def travel_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's overlapping suspect windows into episodes."""
    return travel.travel_episodes(TableFolder(spark, data_dir).ledger)


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's baseline behaviour and alert history."""
    tables = TableFolder(spark, data_dir)
    return users.user_risk_profile(tables.activity(), tables.ledger)


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time features of the user's recent activity for each transaction."""
    return velocity.with_velocity(TableFolder(spark, data_dir).ledger).select(
        "transaction_id",
        "count_10m",
        "count_24h",
        "amount_24h",
        "seconds_since_previous",
        "is_new_location",
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users linked by identical high-value payments in the same location and hour."""
    return rings.fraud_rings(TableFolder(spark, data_dir).ledger)


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops in the fraud ring graph from each user to one with confirmed high-value fraud."""
    tables = TableFolder(spark, data_dir)
    return rings.fraud_proximity(tables.ledger, tables.reviews)


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a user's below-threshold payments add up to more than the threshold."""
    return oversight.detect_split_payments(TableFolder(spark, data_dir).activity())


def detector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hour ranges where high-value payments raised almost no alerts, and report the misses."""
    tables = TableFolder(spark, data_dir)
    return oversight.detector_outages(tables.ledger, tables.alerts)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flagged transactions awaiting a verdict and the time to verdict, per date."""
    tables = TableFolder(spark, data_dir)
    return oversight.review_backlog(tables.ledger, tables.alerts, tables.reviews)
