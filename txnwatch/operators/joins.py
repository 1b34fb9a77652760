"""Joins between alerts and ledger rows.

The ledger has one row per transaction, but a transaction can have any number of alerts, and an
alert may have a null or unknown transaction id (an *orphan*). Unless the result needs one row per
alert, alerts are reduced to one row per transaction first, so that a hot key cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.operators.relational import union_all
from txnwatch.operators.rules import HIGH_VALUE, IMPOSSIBLE_TRAVEL


def alert_counts_by_transaction(alerts: DataFrame) -> DataFrame:
    """Count alerts per transaction id and flag which rules fired."""
    return (
        alerts.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("alert_count"),
            F.bool_or(F.col("fraud_type").eqNullSafe(HIGH_VALUE)).alias(
                "by_high_value"
            ),
            F.bool_or(F.col("fraud_type").eqNullSafe(IMPOSSIBLE_TRAVEL)).alias(
                "by_travel"
            ),
        )
    )


def flagged_transactions(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row per flagged transaction, with its alert count and rule flags."""
    return ledger.join(alert_counts_by_transaction(alerts), "transaction_id")


def with_alert_counts(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the alert count, rule flags and `is_flagged` to every ledger row."""
    return (
        ledger.join(alert_counts_by_transaction(alerts), "transaction_id", "left")
        .fillna({"alert_count": 0, "by_high_value": False, "by_travel": False})
        .withColumn("is_flagged", F.col("alert_count") > 0)
    )


def non_fraud_transactions(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the ledger rows that have no alerts."""
    return ledger.join(
        alerts.select("transaction_id").distinct(), "transaction_id", "left_anti"
    )


def alerted_transactions(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Inner join the ledger to alerts, one row per match. `user_id` comes from the ledger."""
    return ledger.join(alerts.drop("user_id"), "transaction_id")


def label_transactions(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add `fraud_type` and `is_fraud` to transactions: one row per alert, or one if unflagged.

    This is a left join written as an inner and an anti join, because adaptive query execution
    cannot split a hot key on the right side of a left join.
    """
    transactions = ledger.filter(F.isnotnull("transaction_id"))
    matched = transactions.join(
        alerts.select("transaction_id", "fraud_type"), "transaction_id"
    )
    labelled = union_all([matched, non_fraud_transactions(transactions, alerts)])
    return labelled.withColumn("is_fraud", F.isnotnull("fraud_type"))


def enrich_alerts(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `in_ledger` and the ledger columns (null for orphans) to every alert."""
    return (
        alerts.withColumnRenamed("user_id", "alert_user_id")
        .join(ledger.withColumn("in_ledger", F.lit(True)), "transaction_id", "left")
        .fillna(False, "in_ledger")
    )
