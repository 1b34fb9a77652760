"""Transaction, fraud, validation and latency metrics, as a flat table or a nested report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import named_struct
from txnwatch.functions.money import TOTAL_TYPE, ratio, total
from txnwatch.functions.times import format_iso_time, seconds_between
from txnwatch.operators.joins import alerted_transactions
from txnwatch.operators.relational import constant_rows, union_all

_ENTRY_TYPES = {
    "item": "string",
    "row_count": "bigint",
    "amount": TOTAL_TYPE,
    "numerator": "double",
    "denominator": "bigint",
}


def analysis_metrics(
    ledger: DataFrame, alerts: DataFrame, validated: DataFrame
) -> DataFrame:
    """Return all report metrics as rows of `section`, `item`, `row_count`, `amount` and `figure`."""
    default_entries = [
        _entry("transactions", row_count=0, amount=0),
        _entry("validated", row_count=0, amount=0),
        _entry("fraud_alerts", row_count=0),
        _entry("fraud_rate_percent", denominator=0),
        _entry("processing_latency", denominator=0),
        _entry("detection_latency", denominator=0),
    ]
    metric_value = F.coalesce(
        ratio(F.sum("numerator"), F.sum("denominator")), F.lit(0.0)
    )
    return (
        _build_section_entries(ledger, alerts, validated)
        .unionByName(constant_rows(ledger.sparkSession, default_entries))
        .groupBy("section", "item")
        .agg(
            F.sum("row_count").alias("row_count"),
            total("amount").alias("amount"),
            F.when(F.count("denominator") > 0, metric_value).alias("figure"),
        )
    )


def _build_section_entries(
    ledger: DataFrame, alerts: DataFrame, validated: DataFrame
) -> DataFrame:
    """Build one entry per group and report section, aggregating each table and the join once."""
    row_count = F.count("*")
    total_amount = total("amount")
    category = F.col("merchant_category")
    fraud_type = F.col("fraud_type")

    def build_latency_entry(section: str, end_col: str) -> Column:
        seconds = seconds_between("event_time", end_col)
        return _entry(section, numerator=F.sum(seconds), denominator=F.count(end_col))

    ledger_entries = ledger.groupBy(category).agg(
        _entries(
            _entry("transactions", row_count=row_count, amount=total_amount),
            _entry(
                "transactions_by_category",
                item=category,
                row_count=row_count,
                amount=total_amount,
            ),
            _entry("fraud_rate_percent", denominator=row_count),
            build_latency_entry("processing_latency", "processing_time"),
        )
    )
    alert_entries = alerts.groupBy(fraud_type).agg(
        _entries(
            _entry("fraud_alerts", row_count=row_count),
            _entry("fraud_by_type", item=fraud_type, row_count=row_count),
            _entry("fraud_rate_percent", numerator=row_count * 100),
        )
    )
    joined_entries = (
        alerted_transactions(ledger, alerts)
        .groupBy(fraud_type, category)
        .agg(
            _entries(
                _entry(
                    "fraud_impact",
                    item=fraud_type,
                    row_count=row_count,
                    amount=total_amount,
                ),
                _entry("fraud_by_category", item=category, row_count=row_count),
                build_latency_entry("detection_latency", "detection_time"),
            )
        )
    )
    validated_entries = validated.agg(
        _entries(_entry("validated", row_count=row_count, amount=total_amount))
    )
    all_entries = union_all(
        [ledger_entries, alert_entries, joined_entries, validated_entries]
    )
    return all_entries.select(F.inline("entries"))


def _entry(section: str, **values: object) -> Column:
    fields = {
        name: F.lit(values.get(name)).cast(dtype)
        for name, dtype in _ENTRY_TYPES.items()
    }
    return named_struct(section=section, **fields)


def _entries(*entries: Column) -> Column:
    return F.array(*entries).alias("entries")


def analysis_document(metrics: DataFrame, now: Column) -> DataFrame:
    """Reshape `analysis_metrics` output into one nested row, with lists sorted by descending count.

    Amounts inside lists are decimal strings to avoid precision loss in JSON readers.
    """

    def get_scalar(section: str, column: str) -> Column:
        return F.max(F.when(F.col("section") == section, F.col(column)))

    def collect_entries(section: str, **fields: Column) -> Column:
        sortable = F.struct(
            -F.col("row_count"), F.isnull("item"), named_struct(**fields).alias("entry")
        )
        return F.sort_array(
            F.collect_list(F.when(F.col("section") == section, sortable))
        )["entry"]

    item = F.col("item")
    count = F.col("row_count")
    amount = F.col("amount").cast("string")
    return metrics.agg(
        format_iso_time(now).alias("generated_at"),
        named_struct(
            total_transactions=get_scalar("transactions", "row_count"),
            total_transaction_amount=get_scalar("transactions", "amount"),
            transactions_by_category=collect_entries(
                "transactions_by_category",
                merchant_category=item,
                count=count,
                total_amount=amount,
            ),
        ).alias("transaction_stats"),
        named_struct(
            total_fraud_alerts=get_scalar("fraud_alerts", "row_count"),
            fraud_by_type=collect_entries(
                "fraud_by_type", fraud_type=item, count=count
            ),
            fraud_impact=collect_entries(
                "fraud_impact", fraud_type=item, count=count, total_amount=amount
            ),
            fraud_by_category=collect_entries(
                "fraud_by_category", merchant_category=item, fraud_count=count
            ),
        ).alias("fraud_stats"),
        named_struct(
            validated_transactions=get_scalar("validated", "row_count"),
            validated_amount=get_scalar("validated", "amount"),
            fraud_rate_percent=get_scalar("fraud_rate_percent", "figure"),
        ).alias("validation_stats"),
        named_struct(
            avg_processing_latency_seconds=get_scalar("processing_latency", "figure"),
            avg_fraud_detection_latency_seconds=get_scalar(
                "detection_latency", "figure"
            ),
        ).alias("performance_stats"),
    )
