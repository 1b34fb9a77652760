"""Alert counts and amounts per fraud type. Null is its own type, and types are matched exactly.

Amounts come from an activity table split by type (see `activity`). That table excludes alerts on
unknown transactions, so counts that include them come from `alerts_by_type`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import desc_with_tie_breakers
from txnwatch.functions.money import AMOUNT_TYPE, amount_or_zero, rounded_ratio
from txnwatch.operators.activity import FRAUD_TYPE, mean_alert_amount, roll_up_fraud
from txnwatch.operators.relational import union_all
from txnwatch.operators.skew import lookup_join


def alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Count alerts per fraud type, including orphans, ordered by count descending."""
    return _order_by_alert_count(
        alerts.groupBy(FRAUD_TYPE).agg(F.count("*").alias("alert_count"))
    )


def fraud_amount_by_type(activity_by_type: DataFrame) -> DataFrame:
    """Return alert count and amount per fraud type, excluding orphans, by count descending."""
    amount = amount_or_zero("alert_amount").alias("total_amount")
    type_totals = roll_up_fraud(activity_by_type, FRAUD_TYPE)
    return _order_by_alert_count(type_totals.select(FRAUD_TYPE, "alert_count", amount))


def fraud_impact(activity_by_type: DataFrame, alert_counts: DataFrame) -> DataFrame:
    """Add total, mean and maximum amounts to the `alerts_by_type` counts, defaulting to 0."""
    amounts = roll_up_fraud(activity_by_type, FRAUD_TYPE).drop("alert_count")
    impact = lookup_join(alert_counts, amounts, [FRAUD_TYPE]).select(
        FRAUD_TYPE,
        "alert_count",
        amount_or_zero("alert_amount").alias("total_amount"),
        F.coalesce(mean_alert_amount(), F.lit(0.0)).alias("avg_amount"),
        amount_or_zero("max_amount").cast(AMOUNT_TYPE).alias("max_amount"),
    )
    return _order_by_alert_count(impact)


def fraud_type_share(activity_by_type: DataFrame, alert_counts: DataFrame) -> DataFrame:
    """Return each type's percentage of `all_alerts` and of typed alerts that are `in_ledger`."""
    matched_counts = roll_up_fraud(activity_by_type, FRAUD_TYPE).filter(
        F.isnotnull(FRAUD_TYPE)
    )
    counts = union_all(
        df.select(F.lit(scope).alias("scope"), FRAUD_TYPE, "alert_count")
        for scope, df in (("all_alerts", alert_counts), ("in_ledger", matched_counts))
    )
    share = rounded_ratio(F.col("alert_count") * 100, "in_scope", 1).cast(
        "decimal(4,1)"
    )
    return (
        counts.withColumn(
            "in_scope", F.sum("alert_count").over(Window.partitionBy("scope"))
        )
        .select("scope", FRAUD_TYPE, "alert_count", share.alias("share_percent"))
        .orderBy("scope", *desc_with_tie_breakers("alert_count", FRAUD_TYPE))
    )


def _order_by_alert_count(df: DataFrame) -> DataFrame:
    return df.orderBy(*desc_with_tie_breakers("alert_count", FRAUD_TYPE))
