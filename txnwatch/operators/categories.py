"""Transaction and fraud metrics per merchant category, from an activity table (see `activity`).

Most metrics count a transaction once per alert, because that is how the reports define them.
Null is treated as its own category unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import desc_with_tie_breakers, named_struct
from txnwatch.functions.money import (
    AMOUNT_TYPE,
    mean,
    amount_or_zero,
    rounded_ratio,
    total,
)
from txnwatch.operators.activity import (
    CATEGORY,
    FRAUD_TYPE,
    labelled_count,
    mean_alert_amount,
    mean_amount,
    roll_up,
    roll_up_fraud,
)
from txnwatch.operators.relational import constant_rows, top_n, union_all


def transactions_by_category(ledger: DataFrame) -> DataFrame:
    """Return the ledger's row count, total and mean amount per category, by count descending."""
    return (
        ledger.groupBy(CATEGORY)
        .agg(
            F.count("*").alias("tx_count"),
            total("amount").alias("total_amount"),
            mean("amount").alias("avg_amount"),
        )
        .orderBy(*desc_with_tie_breakers("tx_count", CATEGORY))
    )


def category_comparison(activity: DataFrame) -> DataFrame:
    """Return overall and fraud metrics per category, by transaction count descending."""
    tx_columns = ("tx_count", "total_amount", mean_amount().alias("avg_amount"))
    comparison = roll_up(activity, CATEGORY).select(
        CATEGORY, *tx_columns, *_fraud_metric_columns()
    )
    return comparison.orderBy(*desc_with_tie_breakers("tx_count", CATEGORY))


def fraud_by_merchant(activity: DataFrame) -> DataFrame:
    """Return alert count, total and mean amount per category with alerts, by count descending."""
    return _order_by_fraud_count(
        roll_up_fraud(activity, CATEGORY).select(CATEGORY, *_fraud_metric_columns())
    )


def distinct_fraud_by_merchant(activity: DataFrame) -> DataFrame:
    """Count flagged transactions and alerts per category, ordered by flagged count descending.

    The total amount includes a transaction once per alert.
    """
    flagged = roll_up_fraud(activity, CATEGORY).select(
        CATEGORY,
        F.col("flagged_count").alias("fraud_count"),
        "alert_count",
        amount_or_zero("alert_amount").alias("total_fraud_amount"),
    )
    return _order_by_fraud_count(flagged)


def fraud_summary(activity: DataFrame) -> DataFrame:
    """Count alerts with a fraud type per non-null category, ordered by category."""
    return (
        roll_up_fraud(activity, CATEGORY)
        .filter(F.isnotnull(CATEGORY) & (F.col("typed_count") > 0))
        .select(CATEGORY, F.col("typed_count").alias("fraud_count"))
        .orderBy(CATEGORY)
    )


def merchant_fraud_report(activity_by_type: DataFrame) -> DataFrame:
    """Return alert count, amounts and number of fraud types per category, most alerts first."""
    avg_amount = rounded_ratio(total("alert_amount"), F.sum("alert_amount_count"), 2)
    report = (
        roll_up_fraud(activity_by_type, CATEGORY, FRAUD_TYPE)
        .groupBy(CATEGORY)
        .agg(
            F.sum("alert_count").alias("fraud_count"),
            avg_amount.cast(AMOUNT_TYPE).alias("avg_fraud_amount"),
            total("alert_amount").alias("total_fraud_amount"),
            F.count(FRAUD_TYPE).alias("fraud_types_count"),
        )
    )
    return _order_by_fraud_count(report)


def category_risk_bands(
    activity: DataFrame, medium_threshold: float = 5, high_threshold: float = 10
) -> DataFrame:
    """Return the fraud rate and risk band per category with a typed alert, by rate descending."""
    rate = F.col("fraud_rate_pct")
    band = (
        F.when(rate < medium_threshold, "low")
        .when(rate < high_threshold, "medium")
        .otherwise("high")
    )
    return (
        roll_up(activity, CATEGORY)
        .filter(F.col("typed_count") > 0)
        .select(
            CATEGORY,
            labelled_count().alias("total_tx"),
            F.col("typed_count").alias("fraud_tx"),
            _fraud_rate(),
        )
        .withColumn("risk_band", band)
        .orderBy(*desc_with_tie_breakers("fraud_rate_pct", CATEGORY))
    )


def category_scorecard(activity: DataFrame, limit: int = 6) -> DataFrame:
    """Rank the top `limit` categories by alert count, with their amounts and fraud rate."""
    alerted = roll_up(activity, CATEGORY).filter(F.col("alert_count") > 0)
    ranked = top_n(alerted, desc_with_tie_breakers("alert_count", CATEGORY), limit)
    return ranked.select(CATEGORY, "place", *_fraud_metric_columns(), _fraud_rate())


def non_fraud_summary(activity: DataFrame) -> DataFrame:
    """Sum unflagged amounts per non-null category, plus a grand total row marked `is_total`.

    The grand total row is always present and includes transactions with a null category.
    """
    unflagged = (
        roll_up(activity, CATEGORY)
        .filter(F.col("tx_count") > F.col("flagged_count"))
        .select(
            CATEGORY,
            (amount_or_zero("total_amount") - amount_or_zero("flagged_amount")).alias(
                "amount"
            ),
        )
    )
    # A rollup over empty input has no grand total, so always include a zero-amount row.
    zero_row = constant_rows(activity.sparkSession, [named_struct(amount=0)])
    return (
        union_all([unflagged, zero_row])
        .rollup(CATEGORY)
        .agg(
            (F.grouping(CATEGORY) == 1).alias("is_total"),
            total("amount").alias("total_amount"),
        )
        .filter(F.col("is_total") | F.isnotnull(CATEGORY))
        .orderBy("is_total", CATEGORY)
    )


def _fraud_metric_columns() -> list[Column]:
    return [
        F.col("alert_count").alias("fraud_count"),
        F.col("alert_amount").alias("fraud_amount"),
        mean_alert_amount().alias("avg_fraud_amount"),
    ]


def _fraud_rate() -> Column:
    rate = rounded_ratio(F.col("typed_count") * 100, labelled_count(), 2)
    return (
        F.when(F.col("typed_count") > 0, rate)
        .cast("decimal(5,2)")
        .alias("fraud_rate_pct")
    )


def _order_by_fraud_count(df: DataFrame) -> DataFrame:
    return df.orderBy(*desc_with_tie_breakers("fraud_count", CATEGORY))
