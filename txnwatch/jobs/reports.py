"""Report jobs. Each returns the metrics it wrote, and a rerun overwrites its files.

Each report joins the ledger and alerts once. To reuse that join across reports, pass them the
result of `materialize_activity_rollup`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.times import HOUR, floor_time, utc_now
from txnwatch.jobs.report_text import format_analysis_lines, format_statement_lines
from txnwatch.operators import categories, fraud_types, reconcile, timeline, users
from txnwatch.operators.activity import (
    CATEGORY,
    FLAGGED_USER,
    FRAUD_TYPE,
    HOUR_OF_DAY,
    roll_up,
)
from txnwatch.operators.analysis import analysis_document, analysis_metrics
from txnwatch.runtime.session import run_concurrently
from txnwatch.runtime.workspace import materialize
from txnwatch.sources.exports import (
    export_csv,
    export_csv_folder,
    export_json,
    export_text,
)
from txnwatch.sources.tables import TableSource

# Column headers expected by downstream consumers of the merchant CSV.
MERCHANT_CSV_HEADER = (
    "Merchant Category",
    "Fraud Count",
    "Avg Fraud Amount",
    "Total Fraud Amount",
    "Fraud Types Count",
)

ANALYSIS_FORMATS = ("json", "text", "csv")


def materialize_activity_rollup(tables: TableSource) -> DataFrame:
    """Materialize an activity rollup over all grouping columns used by the reports."""
    group_cols = (CATEGORY, FRAUD_TYPE, HOUR_OF_DAY, FLAGGED_USER)
    return materialize(roll_up(tables.activity(by_type=True), *group_cols))


def write_statement(
    tables: TableSource, path: str, activity: DataFrame | None = None
) -> DataFrame:
    """Write the reconciliation statement and status as text. A mismatch does not fail the job."""
    activity = tables.activity(by_type=True) if activity is None else activity
    by_type = materialize(roll_up(activity, FRAUD_TYPE))
    statement = materialize(reconcile.reconcile_statement(by_type, tables.validated))
    lines = format_statement_lines(
        statement, fraud_types.fraud_amount_by_type(by_type), utc_now()
    )
    export_text(lines, path)
    return statement


def write_merchant_csv(
    tables: TableSource, path: str, activity: DataFrame | None = None
) -> DataFrame:
    """Write fraud metrics per merchant category to one CSV file, by descending alert count."""
    activity = tables.activity(by_type=True) if activity is None else activity
    report = categories.merchant_fraud_report(
        _materialize_fraud_rollup(activity, CATEGORY, FRAUD_TYPE)
    )
    export_csv(report, path, MERCHANT_CSV_HEADER)
    return report


def write_fraud_summary(
    tables: TableSource, folder: str, activity: DataFrame | None = None
) -> DataFrame:
    """Write `fraud_summary.csv`: the typed alerts of each named category, by name."""
    activity = tables.activity() if activity is None else activity
    summary = categories.fraud_summary(_materialize_fraud_rollup(activity, CATEGORY))
    export_csv(summary, f"{folder}/fraud_summary.csv", ("merchant_category", "count"))
    return summary


def write_analysis_report(
    tables: TableSource, folder: str, formats: Collection[str] = ("json",)
) -> DataFrame:
    """Write the analysis report in any of `ANALYSIS_FORMATS`.

    `json` and `text` contain the same metrics. `csv` writes the chart series: alerts per
    category, per type and per hour.
    """
    if unknown := set(formats) - set(ANALYSIS_FORMATS):
        raise ValueError(f"unknown report formats: {', '.join(sorted(unknown))}")
    metrics = materialize(analysis_metrics(*tables.books))
    if "json" in formats:
        export_json(
            analysis_document(metrics, utc_now()),
            f"{folder}/fraud_analysis_report.json",
        )
    if "text" in formats:
        export_text(
            format_analysis_lines(metrics, utc_now()),
            f"{folder}/fraud_analysis_report.txt",
        )
    if "csv" in formats:
        _write_chart_series(tables, folder)
    return metrics


def write_analytical_report(
    tables: TableSource, folder: str, activity: DataFrame | None = None
) -> DataFrame:
    """Write each table of the analytical report as CSV and return the executive summary."""
    by_user, alert_counts = run_concurrently(
        tables.spark,
        lambda: materialize_activity_rollup(tables) if activity is None else activity,
        lambda: materialize(fraud_types.alerts_by_type(tables.alerts)),
    )
    rollup = materialize(roll_up(by_user, CATEGORY, FRAUD_TYPE, HOUR_OF_DAY))

    def write_summary() -> DataFrame:
        metrics = reconcile.reconcile_metrics(rollup, tables.alerts, tables.validated)
        summary = materialize(reconcile.executive_summary(metrics, tables.ledger))
        statuses = reconcile.status_distribution(summary)
        export_csv_folder(
            {"executive_summary": summary, "status_distribution": statuses}, folder
        )
        return summary

    def write_breakdowns() -> None:
        breakdowns = {
            "fraud_impact": fraud_types.fraud_impact(rollup, alert_counts),
            "fraud_type_share": fraud_types.fraud_type_share(rollup, alert_counts),
            "fraud_by_merchant": categories.fraud_by_merchant(rollup),
            "category_risk_bands": categories.category_risk_bands(rollup),
            "category_scorecard": categories.category_scorecard(rollup),
            "category_comparison": categories.category_comparison(rollup),
            "hourly_pattern": timeline.hourly_pattern(rollup),
            "high_risk_users": users.high_risk_users(by_user),
        }
        export_csv_folder(breakdowns, folder)

    return run_concurrently(tables.spark, write_summary, write_breakdowns)[0]


def _write_chart_series(tables: TableSource, folder: str) -> None:
    hourly = tables.activity(by_type=True).withColumn(
        "event_time", floor_time("event_time", HOUR)
    )
    fraud_rollup = _materialize_fraud_rollup(hourly, CATEGORY, FRAUD_TYPE, "event_time")
    write_fraud_summary(tables, folder, fraud_rollup)
    alert_counts = fraud_types.alerts_by_type(tables.alerts)
    series = {
        "fraud_type_share": fraud_types.fraud_type_share(fraud_rollup, alert_counts),
        "fraud_timeseries": timeline.fraud_timeseries(fraud_rollup),
    }
    export_csv_folder(series, folder)


def _materialize_fraud_rollup(activity: DataFrame, *group_cols: str) -> DataFrame:
    """Materialize a rollup of flagged transactions only."""
    return materialize(roll_up(activity.filter(F.col("alert_count") > 0), *group_cols))
