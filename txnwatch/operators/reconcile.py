"""Reconcile the ingested amount against the sum of the fraud and validated amounts.

The statement counts fraud once per alert, so it fails even on correct data when a transaction has
multiple alerts. `reconcile_amounts` also reports the transaction grain, which balances exactly.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import explode_structs, named_struct, sum_or_zero
from txnwatch.functions.money import (
    CENT,
    TOTAL_TYPE,
    amount_or_zero,
    percent,
    ratio,
    total,
    total_or_zero,
    total_where,
)
from txnwatch.functions.times import floor_time
from txnwatch.operators.activity import CATEGORY, FRAUD_TYPE, roll_up
from txnwatch.operators.relational import combine_summaries, union_all
from txnwatch.operators.rules import HIGH_VALUE
from txnwatch.operators.totals import alert_totals, validated_totals

VALIDATION_PERIOD = timedelta(hours=6)

# The executive summary counts only high-value fraud and uses a larger tolerance.
SUMMARY_TOLERANCE = Decimal(100)

_FRAUD_COLUMN_BY_GRAIN = {"alert": "fraud_amount", "transaction": "flagged_amount"}


def reconcile_amounts(
    activity: DataFrame, validated: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return the signed difference and pass/fail result at the `alert` and `transaction` grains."""
    grains = explode_structs(
        named_struct(grain=grain, fraud_total=F.col(name))
        for grain, name in _FRAUD_COLUMN_BY_GRAIN.items()
    )
    difference = (
        F.col("total_amount") - F.col("fraud_total") - F.col("validated_amount")
    )
    return (
        _reconciliation_totals(activity, validated)
        .select("*", grains)
        .select(
            "grain",
            F.col("total_amount").alias("total_ingest"),
            "fraud_total",
            F.col("validated_amount").alias("validated_total"),
            difference.cast(TOTAL_TYPE).alias("difference"),
            _is_within_tolerance(difference, tolerance).alias("passed"),
        )
    )


def reconcile_statement(
    activity: DataFrame,
    validated: DataFrame,
    tolerance: Decimal = CENT,
    grain: str = "alert",
) -> DataFrame:
    """Build the single-row financial statement. `reconciled` depends only on the amounts.

    `grain` sets whether that check counts fraud once per `alert` or once per `transaction`.
    """
    expected_count = F.col("total_count") - F.col("fraud_count")
    difference = (
        F.col("total_amount")
        - F.col(_FRAUD_COLUMN_BY_GRAIN[grain])
        - F.col("validated_amount")
    )
    return _reconciliation_totals(activity, validated).select(
        "total_count",
        "total_amount",
        "fraud_count",
        "flagged_amount",
        "fraud_amount",
        F.coalesce(percent("fraud_count", "total_count"), F.lit(0.0)).alias(
            "fraud_percent"
        ),
        "validated_count",
        "validated_amount",
        expected_count.alias("expected_validated"),
        F.abs(expected_count - F.col("validated_count")).alias("count_difference"),
        F.abs(difference).cast(TOTAL_TYPE).alias("amount_difference"),
        _is_within_tolerance(difference, tolerance).alias("reconciled"),
    )


def reconcile_metrics(
    activity_by_type: DataFrame,
    alerts: DataFrame,
    validated: DataFrame,
    tolerance: Decimal = SUMMARY_TOLERANCE,
) -> DataFrame:
    """Return the summary reconciliation metrics as a single row.

    Unlike the statement, these count every alert as a fraud case, include only high-value alerts
    in the fraud amount, and report signed differences.
    """
    ledger_totals = roll_up(activity_by_type, CATEGORY, FRAUD_TYPE).agg(
        sum_or_zero("tx_count").alias("total_transactions"),
        total_or_zero("total_amount").alias("total_amount"),
        ratio(total("total_amount"), F.sum("amount_count")).alias("avg_amount"),
        F.count_distinct(CATEGORY).alias("category_count"),
        total_where(F.col(FRAUD_TYPE) == HIGH_VALUE, "alert_amount").alias(
            "fraud_amount"
        ),
    )
    expected_count = F.col("total_transactions") - F.col("total_fraud_alerts")
    difference = (
        F.col("total_amount") - F.col("validated_amount") - F.col("fraud_amount")
    )
    rate = percent("total_fraud_alerts", "total_transactions")
    return combine_summaries(
        ledger_totals, alert_totals(alerts), validated_totals(validated)
    ).withColumns(
        {
            "expected_validated": expected_count,
            "validation_gap": expected_count - F.col("validated_count"),
            "amount_reconciliation": difference.cast(TOTAL_TYPE),
            "fraud_rate": F.coalesce(rate, F.lit(0.0)),
            "reconciled": _is_within_tolerance(difference, tolerance),
        }
    )


def executive_summary(metrics: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the exact distinct user count to `reconcile_metrics`, with columns in report order."""
    user_count = ledger.agg(F.count_distinct("user_id").alias("unique_users"))
    return combine_summaries(metrics, user_count).select(
        "total_transactions",
        "total_amount",
        "avg_amount",
        "unique_users",
        "category_count",
        "total_fraud_alerts",
        "fraud_type_count",
        "validated_count",
        "validated_amount",
        "fraud_amount",
        "expected_validated",
        "validation_gap",
        "amount_reconciliation",
        "fraud_rate",
        "reconciled",
    )


def status_distribution(metrics: DataFrame) -> DataFrame:
    """Unpivot `reconcile_metrics` into validated, fraud and pending shares of count and amount."""
    statuses = {
        "Validated": (F.col("validated_count"), F.col("validated_amount")),
        "Fraud": (F.col("total_fraud_alerts"), F.col("fraud_amount")),
        "Pending": (
            F.greatest("validation_gap", F.lit(0)),
            F.abs("amount_reconciliation"),
        ),
    }
    total_count = sum(count for count, _ in statuses.values())
    total_amount = sum(amount for _, amount in statuses.values())
    shares = (
        named_struct(
            status=status,
            row_count=count,
            amount=amount,
            count_percent=percent(count, total_count),
            amount_percent=percent(amount, total_amount),
        )
        for status, (count, amount) in statuses.items()
    )
    return metrics.select(explode_structs(shares))


def reconciliation_by_period(
    activity: DataFrame,
    validated: DataFrame,
    period: timedelta = VALIDATION_PERIOD,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Return each period's difference at the transaction grain, along with its running total.

    The unpartitioned window for the running total processes only one row per period.
    """
    period_start = floor_time("event_time", period).alias("period_start")
    validated_by_period = validated.groupBy(period_start).agg(
        F.count("*").alias("validated_count"), total("amount").alias("validated_amount")
    )
    difference = (
        F.col("total_amount") - F.col("flagged_amount") - F.col("validated_amount")
    )
    return (
        union_all([roll_up(activity, period_start), validated_by_period])
        .groupBy("period_start")
        .agg(
            sum_or_zero("tx_count").alias("total_count"),
            total_or_zero("total_amount").alias("total_amount"),
            sum_or_zero("flagged_count").alias("flagged_count"),
            total_or_zero("flagged_amount").alias("flagged_amount"),
            sum_or_zero("validated_count").alias("validated_count"),
            total_or_zero("validated_amount").alias("validated_amount"),
        )
        .withColumn("difference", difference.cast(TOTAL_TYPE))
        .withColumn(
            "running_difference",
            F.sum("difference").over(Window.orderBy("period_start")),
        )
        .withColumn("reconciled", _is_within_tolerance(F.col("difference"), tolerance))
    )


def _reconciliation_totals(activity: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the counts and amounts of all, flagged and validated transactions as a single row."""
    ledger_totals = roll_up(activity).select(
        F.col("tx_count").alias("total_count"),
        amount_or_zero("total_amount").alias("total_amount"),
        F.col("flagged_count").alias("fraud_count"),
        amount_or_zero("flagged_amount").alias("flagged_amount"),
        amount_or_zero("alert_amount").alias("fraud_amount"),
    )
    return combine_summaries(ledger_totals, validated_totals(validated))


def _is_within_tolerance(difference: Column, tolerance: Decimal) -> Column:
    return F.abs(difference) < F.lit(tolerance)
