"""Queries that write a report and return its metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.jobs import reports
from txnwatch.jobs.end_to_end import run_end_to_end
from txnwatch.operators.relational import combine_summaries
from txnwatch.plans.sandbox import Sandbox
from txnwatch.schemas import MESSAGES, QUARANTINE


def reconciliation_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the financial statement and return it as a single row."""
    sandbox = Sandbox(spark, data_dir)
    return reports.write_statement(sandbox.given, sandbox.path("statement.txt")).drop(
        "flagged_amount"
    )


def merchant_fraud_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fraud metrics per merchant category to CSV and return the exported rows."""
    sandbox = Sandbox(spark, data_dir)
    return reports.write_merchant_csv(
        sandbox.given, sandbox.path("fraud_by_merchant.csv")
    )


def fraud_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a per-merchant-category summary of alerts with a fraud type and return its rows."""
    sandbox = Sandbox(spark, data_dir)
    return reports.write_fraud_summary(sandbox.given, sandbox.path("reports"))


def analysis_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis report as a single JSON document and return its metrics as rows."""
    sandbox = Sandbox(spark, data_dir)
    return reports.write_analysis_report(sandbox.given, sandbox.path("reports"))


def analytical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every table of the analytical report and return its executive summary."""
    sandbox = Sandbox(spark, data_dir)
    return reports.write_analytical_report(sandbox.given, sandbox.path("reports"))


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw messages to reports on an empty store and return a reconciliation."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    statement = run_end_to_end(
        sandbox.given.message_stream(),
        sandbox.store,
        sandbox.path("checkpoint"),
        sandbox.path("reports"),
    )
    return combine_summaries(
        sandbox.given.read(MESSAGES).agg(F.count("*").alias("message_count")),
        sandbox.store.read(QUARANTINE).agg(F.count("*").alias("rejected_count")),
        sandbox.store.alerts.agg(F.count("*").alias("alert_count")),
        statement.select(
            "total_count",
            "total_amount",
            "validated_count",
            "validated_amount",
            "fraud_count",
            "flagged_amount",
            "fraud_amount",
            "reconciled",
        ),
    )
