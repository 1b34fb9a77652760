"""One-row summaries of the ledger, the alerts and the validated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import sum_or_zero
from txnwatch.functions.money import (
    amount_or_zero,
    percent,
    ratio,
    total,
    total_or_zero,
)
from txnwatch.functions.times import seconds_between
from txnwatch.operators.activity import roll_up_fraud
from txnwatch.operators.joins import alerted_transactions
from txnwatch.operators.relational import combine_summaries


def transaction_totals(ledger: DataFrame) -> DataFrame:
    """`total_count` and `total_amount`, which is 0 for an empty ledger."""
    return ledger.agg(
        F.count("*").alias("total_count"), total_or_zero("amount").alias("total_amount")
    )


def validated_totals(validated: DataFrame) -> DataFrame:
    """`validated_count` and `validated_amount`, which is 0 for an empty table."""
    return transaction_totals(validated).toDF("validated_count", "validated_amount")


def transaction_profile(ledger: DataFrame) -> DataFrame:
    """Volume, amount range and the exact numbers of categories and users.

    Two distinct counts triple the rows of an aggregate, so rows are reduced beforehand.
    """
    reduced = ledger.groupBy("user_id", "merchant_category").agg(
        F.count("*").alias("rows"),
        F.count("amount").alias("amounts"),
        total("amount").alias("amount"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
    )
    return reduced.agg(
        sum_or_zero("rows").alias("total_count"),
        total("amount").alias("total_amount"),
        ratio(total("amount"), F.sum("amounts")).alias("avg_amount"),
        F.min("least").alias("min_amount"),
        F.max("greatest").alias("max_amount"),
        F.count_distinct("merchant_category").alias("category_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def alert_totals(alerts: DataFrame) -> DataFrame:
    """`total_fraud_alerts`, repeats and orphans included, and the distinct `fraud_type_count`."""
    return alerts.agg(
        F.count("*").alias("total_fraud_alerts"),
        F.count_distinct("fraud_type").alias("fraud_type_count"),
    )


def fraud_totals(activity: DataFrame) -> DataFrame:
    """The flagged transactions: their number, their amounts once each and once per alert."""
    return roll_up_fraud(activity).select(
        F.col("flagged_count").alias("fraud_count"),
        amount_or_zero("flagged_amount").alias("flagged_amount"),
        amount_or_zero("alert_amount").alias("fraud_amount"),
    )


def overall_fraud_rate(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts per hundred transactions. It can exceed 100, and is 0 for an empty ledger."""
    counts = combine_summaries(
        ledger.agg(F.count("*").alias("transactions")),
        alerts.agg(F.count("*").alias("alerts")),
    )
    rate = F.coalesce(percent("alerts", "transactions"), F.lit(0.0))
    return counts.select(rate.alias("fraud_rate_percent"))


def processing_latency(ledger: DataFrame) -> DataFrame:
    """Mean seconds from a payment to its storage; 0 with nothing to measure."""
    return ledger.agg(_mean_seconds_to("processing_time").alias("avg_latency_seconds"))


def detection_latency(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Mean seconds from a payment to an alert on it, per alert; 0 with nothing to measure."""
    pairs = alerted_transactions(ledger, alerts)
    return pairs.agg(_mean_seconds_to("detection_time").alias("avg_latency_seconds"))


def _mean_seconds_to(end: str) -> Column:
    return F.coalesce(F.avg(seconds_between("event_time", end)), F.lit(0.0))
