"""Transaction and fraud analytics: joins, totals and breakdowns by category, type, time and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators import categories, fraud_types, joins, timeline, totals, users
from txnwatch.sources.tables import TableFolder

_ALERT_COLUMNS = ("alert_id", "transaction_id", "fraud_type", "detection_time")
_PAYMENT_COLUMNS = ("user_id", "event_time", "merchant_category", "amount", "location")

_SCREENING_BY_LOCATION = """
    SELECT t.location,
           count(*) AS tx_count,
           count_if(t.amount > :threshold) AS above_count,
           count(a.transaction_id) AS alerted_count,
           count(v.transaction_id) AS validated_count
    FROM wallet_transactions t
    LEFT JOIN (SELECT DISTINCT transaction_id FROM fraud_alerts WHERE fraud_type = :kind) a
        ON a.transaction_id = t.transaction_id
    LEFT JOIN validated_transactions v ON v.transaction_id = t.transaction_id
    GROUP BY t.location
"""


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-value, alerted and validated rows per location using parameterized SQL."""
    parameters = {"threshold": 5000, "kind": "HIGH_VALUE"}
    return TableFolder(spark, data_dir).sql(_SCREENING_BY_LOCATION, parameters)


def enriched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join alerts to their transactions, keeping unmatched alerts."""
    tables = TableFolder(spark, data_dir)
    enriched = joins.enrich_alerts(tables.alerts, tables.ledger)
    return enriched.select(
        *_ALERT_COLUMNS, "alert_user_id", "in_ledger", *_PAYMENT_COLUMNS
    )


def alerted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join alerts to their transactions, dropping unmatched alerts."""
    matched_alerts = joins.alerted_transactions(
        *_read_ledger_and_alerts(spark, data_dir)
    )
    return matched_alerts.select(*_ALERT_COLUMNS, *_PAYMENT_COLUMNS)


def non_fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows that have no alert and would therefore pass validation."""
    return joins.non_fraud_transactions(*_read_ledger_and_alerts(spark, data_dir))


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every ledger row with each fraud type raised against it."""
    return joins.label_transactions(*_read_ledger_and_alerts(spark, data_dir))


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's row count and total amount."""
    return totals.transaction_totals(TableFolder(spark, data_dir).ledger)


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's volume, amount range and exact distinct category and user counts."""
    return totals.transaction_profile(TableFolder(spark, data_dir).ledger)


def alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and distinct fraud types."""
    return totals.alert_totals(TableFolder(spark, data_dir).alerts)


def validated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated table's row count and total amount."""
    return totals.validated_totals(TableFolder(spark, data_dir).validated)


def fraud_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions and sum their amounts, once per transaction and once per alert."""
    return totals.fraud_totals(TableFolder(spark, data_dir).activity())


def overall_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of alerts per 100 transactions."""
    return totals.overall_fraud_rate(*_read_ledger_and_alerts(spark, data_dir))


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean latency from payment to storage."""
    return totals.processing_latency(TableFolder(spark, data_dir).ledger)


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean latency from payment to alert."""
    return totals.detection_latency(*_read_ledger_and_alerts(spark, data_dir))


def transactions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all transactions by merchant category."""
    return categories.transactions_by_category(TableFolder(spark, data_dir).ledger)


def fraud_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count and the total and mean alerted amount per merchant category."""
    return categories.fraud_by_merchant(TableFolder(spark, data_dir).activity())


def alerts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per merchant category."""
    return fraud_by_merchant(spark, data_dir).select("merchant_category", "fraud_count")


def category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overall transaction volume with fraud for each merchant category."""
    return categories.category_comparison(TableFolder(spark, data_dir).activity())


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six merchant categories by alert count."""
    return categories.category_scorecard(TableFolder(spark, data_dir).activity())


def category_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each merchant category's fraud rate as low, medium or high."""
    return categories.category_risk_bands(TableFolder(spark, data_dir).activity())


def distinct_fraud_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged transaction count and alerted amount per merchant category."""
    flagged = categories.distinct_fraud_by_merchant(
        TableFolder(spark, data_dir).activity()
    )
    return flagged.drop("alert_count")


def non_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount that passed screening, per merchant category and overall."""
    return categories.non_fraud_summary(TableFolder(spark, data_dir).activity())


def alerts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per fraud type."""
    return fraud_types.alerts_by_type(TableFolder(spark, data_dir).alerts)


def fraud_amount_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of alerts with a matching transaction, per fraud type."""
    return fraud_types.fraud_amount_by_type(
        TableFolder(spark, data_dir).activity(by_type=True)
    )


def fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count and the total, mean and maximum amount per fraud type."""
    activity = TableFolder(spark, data_dir).activity(by_type=True)
    return fraud_types.fraud_impact(activity, alerts_by_type(spark, data_dir))


def fraud_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fraud type's share of all alerts and of alerts with a matching transaction."""
    activity = TableFolder(spark, data_dir).activity(by_type=True)
    return fraud_types.fraud_type_share(activity, alerts_by_type(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions and fraud by hour of day."""
    return timeline.hourly_pattern(TableFolder(spark, data_dir).activity())


def fraud_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per calendar hour, zero-filling hours without alerts."""
    return timeline.fraud_timeseries(TableFolder(spark, data_dir).activity())


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fraud metrics per merchant category, with a trailing seven-day rate."""
    tables = TableFolder(spark, data_dir)
    return timeline.daily_fraud_trend(tables.activity(), tables.ledger)


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions and fraud by category, location and date, with all subtotals."""
    tables = TableFolder(spark, data_dir)
    return timeline.fraud_cube(tables.activity(), tables.ledger)


def high_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by flagged transaction count."""
    return users.high_risk_users(TableFolder(spark, data_dir).activity())


def _read_ledger_and_alerts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = TableFolder(spark, data_dir)
    return tables.ledger, tables.alerts
