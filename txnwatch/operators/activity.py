"""Additive traffic and fraud metrics from which every report is rolled up.

`activity` is the only join of ledger and alerts that a report needs. Its metrics are additive, so
the output of `roll_up` can be rolled up again. A single query passes the unaggregated join to a
report function and lets Catalyst prune it. A job with many output tables materializes one roll-up
over all their grouping columns and derives each table from it without rescanning the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import ColumnOrName
from txnwatch.functions.money import TOTAL_TYPE, ratio

CATEGORY = "merchant_category"
FRAUD_TYPE = "fraud_type"
HOUR_OF_DAY = "hour_of_day"

# The ledger's `user_id` on flagged rows and null otherwise, to keep roll-up cardinality low.
FLAGGED_USER = "flagged_user"

# Each joined row's contribution to the metrics. `is_first` is true on one row per transaction, and
# `alerts` is null for transactions without alerts.
_COUNTS = {
    "tx_count": "int(is_first)",
    "amount_count": "int(is_first AND amount IS NOT NULL)",
    "flagged_count": "int(is_first AND alerts IS NOT NULL)",
    "alert_count": "coalesce(alerts, 0)",
    "typed_count": "coalesce(typed_alerts, 0)",
    "alert_amount_count": "if(amount IS NOT NULL, coalesce(alerts, 0), 0)",
}
_AMOUNTS = {
    "total_amount": "if(is_first, amount, NULL)",
    "flagged_amount": "if(is_first AND alerts IS NOT NULL, amount, NULL)",
    "alert_amount": "amount * alerts",
}


def activity(ledger: DataFrame, alerts: DataFrame, by_type: bool = False) -> DataFrame:
    """Join the ledger to its alert counts and add row-level report metrics.

    tx_count, total_amount: include each transaction once.
    flagged_count, flagged_amount: include each flagged transaction once.
    alert_count, alert_amount: include each transaction once per alert.
    typed_count: number of alerts with a non-null fraud type.
    amount_count, alert_amount_count: number of non-null amounts in those sums, used for means.
    max_amount: the maximum amount.

    With `by_type`, a transaction has one row per `fraud_type` raised against it. Alerts are
    pre-aggregated, so a transaction ID with many alerts cannot skew the join.
    """
    alert_counts = (
        alerts.filter(F.isnotnull("transaction_id"))
        .groupBy(["transaction_id", FRAUD_TYPE] if by_type else ["transaction_id"])
        .agg(F.count("*").alias("alerts"), F.count(FRAUD_TYPE).alias("typed_alerts"))
    )
    type_window = Window.partitionBy("transaction_id").orderBy(FRAUD_TYPE)
    type_rank = F.row_number().over(type_window) if by_type else F.lit(1)
    return (
        ledger.join(
            alert_counts.withColumn("type_number", type_rank), "transaction_id", "left"
        )
        .withColumn("is_first", F.expr("coalesce(type_number, 1) = 1"))
        .selectExpr(
            *ledger.columns,
            *([FRAUD_TYPE] if by_type else []),
            f"hour(event_time) AS {HOUR_OF_DAY}",
            f"if(alerts IS NOT NULL, user_id, NULL) AS {FLAGGED_USER}",
            *(f"{expr} AS {name}" for name, expr in (_COUNTS | _AMOUNTS).items()),
            "amount AS max_amount",
        )
    )


def roll_up(activity_df: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate the metrics per group. With no input values, counts are 0 and amounts are null."""
    return activity_df.groupBy(*group_cols).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNTS),
        *(F.expr(f"sum(CAST({name} AS {TOTAL_TYPE})) AS {name}") for name in _AMOUNTS),
        F.expr("max(max_amount) AS max_amount"),
    )


def roll_up_fraud(activity_df: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate fraud metrics for groups with alerts. Unflagged rows are dropped at the join."""
    fraud_df = roll_up(activity_df.filter("alert_count > 0"), *group_cols)
    return fraud_df.drop("tx_count", "amount_count", "total_amount")


def mean_amount() -> Column:
    """Compute the mean transaction amount from a roll-up."""
    return ratio("total_amount", "amount_count")


def mean_alert_amount() -> Column:
    """Compute the mean transaction amount from a roll-up, weighted by alert count."""
    return ratio("alert_amount", "alert_amount_count")


def labelled_count() -> Column:
    """Compute the number of alerts plus unflagged transactions from a roll-up."""
    return F.expr("tx_count - flagged_count + alert_count")
