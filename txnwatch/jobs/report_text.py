"""Format the plain-text reports as ordered DataFrames of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import ColumnOrName, named_struct
from txnwatch.functions.times import format_iso_time
from txnwatch.operators.relational import constant_rows, union_all

_NULL_LABEL = "(none)"

_ANALYSIS_SECTIONS = {
    "transactions": "Transactions",
    "transactions_by_category": "Transactions per category",
    "fraud_alerts": "Alerts",
    "fraud_by_type": "Alerts per type",
    "fraud_impact": "Alerts on known transactions, per type",
    "fraud_by_category": "Alerts on known transactions, per category",
    "validated": "Validated transactions",
    "fraud_rate_percent": "Alerts per hundred transactions",
    "processing_latency": "Mean seconds until storage",
    "detection_latency": "Mean seconds until an alert",
}


def format_statement_lines(
    statement: DataFrame, by_type: DataFrame, generated_at: Column
) -> DataFrame:
    """Format the reconciliation statement, followed by alert counts and amounts per fraud type."""
    status = F.when(F.col("reconciled"), "RECONCILED").otherwise("MISMATCH")
    summary_lines = [
        F.lit("Reconciliation statement"),
        F.concat(F.lit("Generated at "), format_iso_time(generated_at)),
        F.lit(""),
        _format_line(
            F.lit("Ingested"),
            _format_number("total_count"),
            _format_number("total_amount", 2),
        ),
        _format_line(
            F.lit("Fraud (per alert)"),
            _format_number("fraud_count"),
            _format_number("fraud_amount", 2),
        ),
        _format_line(
            F.lit("Validated"),
            _format_number("validated_count"),
            _format_number("validated_amount", 2),
        ),
        _format_line(
            F.lit("Difference"),
            _format_number("count_difference"),
            _format_number("amount_difference", 2),
        ),
        F.lit(""),
        _format_line(F.lit("Expected validated"), _format_number("expected_validated")),
        _format_line(F.lit("Flagged percent"), _format_number("fraud_percent", 2)),
        _format_line(F.lit("Verdict"), status),
        F.lit(""),
        F.lit("Alerts on known transactions, per type"),
    ]
    type_line = _format_line(
        F.col("fraud_type"),
        _format_number("alert_count"),
        _format_number("total_amount", 2),
    )
    summary = statement.select(F.lit(0), F.posexplode(F.array(*summary_lines)))
    return _union_ordered_lines(
        summary, by_type.select(F.lit(1), -F.col("alert_count"), type_line)
    )


def format_analysis_lines(metrics: DataFrame, generated_at: Column) -> DataFrame:
    """Format `analysis_metrics` output with one heading per section, largest counts first."""
    title = F.concat(
        F.lit("Fraud analysis, generated at "), format_iso_time(generated_at)
    )
    headings = [
        title,
        *(F.lit(f"\n{heading}") for heading in _ANALYSIS_SECTIONS.values()),
    ]
    is_breakdown = F.col("section").rlike("_by_|_impact")
    line = _format_line(
        F.when(is_breakdown, F.col("item")).otherwise("all"),
        F.coalesce(_format_number("row_count"), _format_number("figure", 3)),
        _format_number("amount", 2),
    )
    section_index = F.array_position(F.lit(list(_ANALYSIS_SECTIONS)), F.col("section"))
    heading_rows = (
        named_struct(part=index, at=None, line=text)
        for index, text in enumerate(headings)
    )
    body = metrics.select(
        section_index, F.coalesce(-F.col("row_count"), F.lit(0)), line
    )
    return _union_ordered_lines(constant_rows(metrics.sparkSession, heading_rows), body)


def _format_number(value: ColumnOrName, decimal_places: int = 0) -> Column:
    return F.format_number(value, decimal_places)


def _format_line(label: Column, *values: Column) -> Column:
    cells = (F.coalesce(value, F.lit("")) for value in values)
    template = "%-32s" + " %20s" * len(values)
    return F.rtrim(
        F.format_string(template, F.coalesce(label, F.lit(_NULL_LABEL)), *cells)
    )


def _union_ordered_lines(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames of (section index, position in section, line) and return the sorted lines."""
    lines = union_all(df.toDF("part", "at", "line") for df in dfs)
    return lines.orderBy("part", "at", "line").select("line")
