"""Reconciliation diagnostics: transaction-level breaks and prematurely validated transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import TOTAL_TYPE, amount_or_zero, total_where
from txnwatch.functions.times import ceil_time
from txnwatch.operators.joins import non_fraud_transactions
from txnwatch.operators.reconcile import VALIDATION_PERIOD
from txnwatch.operators.relational import union_all
from txnwatch.schemas import LEDGER


def reconciliation_breaks(
    ledger: DataFrame, alerts: DataFrame, validated: DataFrame
) -> DataFrame:
    """Return transactions that are pending, double-counted or mismatched between tables.

    Their differences sum to the reconciliation difference at the `alert` grain.
    """
    is_booked = F.col("booked")
    is_validated = F.col("passed")
    alert_count = F.col("alert_count")
    break_type = (
        F.when(~is_booked, "not_in_ledger")
        .when(is_validated & (alert_count > 0), "flagged_and_validated")
        .when(alert_count > 1, "several_alerts")
        .when(~is_validated & (alert_count == 0), "pending")
        .when(
            is_validated & ~F.equal_null("ledger_amount", "validated_amount"),
            "amount_differs",
        )
    )
    difference = amount_or_zero(
        F.col("ledger_amount") * (1 - alert_count)
    ) - amount_or_zero("validated_amount")
    return (
        _combine_by_transaction_id(ledger, alerts, validated)
        .filter(is_booked | is_validated)
        .select(
            "transaction_id",
            break_type.alias("break_type"),
            "alert_count",
            "ledger_amount",
            "validated_amount",
            difference.cast(TOTAL_TYPE).alias("difference"),
        )
        .filter(F.isnotnull("break_type"))
    )


def _combine_by_transaction_id(
    ledger: DataFrame, alerts: DataFrame, validated: DataFrame
) -> DataFrame:
    """Combine the three tables into one row per transaction id.

    Uses a union and aggregation because two outer joins would shuffle the ledger twice.
    """
    combined = union_all(
        [
            ledger.select(
                "transaction_id",
                F.lit(True).alias("booked"),
                F.col("amount").alias("in_ledger"),
            ),
            validated.select(
                "transaction_id",
                F.lit(True).alias("passed"),
                F.col("amount").alias("in_validated"),
            ),
            alerts.select("transaction_id", F.lit(True).alias("alerted")),
        ]
    )
    return combined.groupBy("transaction_id").agg(
        (F.count("booked") > 0).alias("booked"),
        (F.count("passed") > 0).alias("passed"),
        F.count("alerted").alias("alert_count"),
        F.max("in_ledger").alias("ledger_amount"),
        F.max("in_validated").alias("validated_amount"),
    )


def validated_changes(
    ledger: DataFrame, alerts: DataFrame, validated: DataFrame
) -> DataFrame:
    """Return the inserts, updates and deletes that sync `validated` with the unflagged ledger.

    Deletes carry the existing validated row; inserts and updates carry the ledger row.
    """
    values = F.struct(*(name for name in LEDGER.columns if name != "transaction_id"))
    source = non_fraud_transactions(ledger, alerts).select(
        "transaction_id", values.alias("wanted")
    )
    target = validated.select("transaction_id", values.alias("held"))
    change_type = (
        F.when(F.isnull("held"), "insert")
        .when(F.isnull("wanted"), "delete")
        .otherwise("update")
    )
    return (
        source.join(target, "transaction_id", "full")
        .filter(~F.equal_null("wanted", "held"))
        .withColumn("row", F.coalesce("wanted", "held"))
        .select("transaction_id", change_type.alias("change_type"), "row.*")
    )


def validation_schedule_replay(
    ledger: DataFrame, alerts: DataFrame, period: timedelta = VALIDATION_PERIOD
) -> DataFrame:
    """Compute what each scheduled run would have validated, and how much was flagged later.

    A run sees the rows stored by its run time. An alert with a null detection time is treated as
    visible to every run.
    """
    first_alerts = alerts.groupBy("transaction_id").agg(
        F.min("detection_time").alias("known_from"),
        F.bool_or(F.isnull("detection_time")).alias("always_known"),
    )
    run_time = ceil_time(F.coalesce("processing_time", "event_time"), period)
    is_premature = ~F.col("always_known") & (F.col("known_from") > F.col("run_time"))
    is_validated = F.isnull("always_known") | is_premature
    return (
        ledger.withColumn("run_time", run_time)
        .join(first_alerts, "transaction_id", "left")
        .groupBy("run_time")
        .agg(
            F.count("*").alias("seen_count"),
            F.count_if(is_validated).alias("validated_count"),
            total_where(is_validated).alias("validated_amount"),
            F.count_if(is_premature).alias("premature_count"),
            total_where(is_premature).alias("premature_amount"),
        )
    )
