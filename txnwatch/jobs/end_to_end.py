"""Run the full pipeline, from raw messages to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnwatch.jobs.reports import (
    ANALYSIS_FORMATS,
    materialize_activity_rollup,
    write_analysis_report,
    write_analytical_report,
    write_merchant_csv,
    write_statement,
)
from txnwatch.jobs.setup import create_tables
from txnwatch.jobs.validation import run_validation
from txnwatch.operators.rules import HighValueRule, TravelRule
from txnwatch.runtime.session import run_concurrently
from txnwatch.sources.store import Store
from txnwatch.streaming.detector import run_detector
from txnwatch.streaming.runner import StreamRun


def run_end_to_end(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    report_folder: str,
    high_value_rule: HighValueRule = HighValueRule(),
    travel_rule: TravelRule = TravelRule(),
) -> DataFrame:
    """Ingest a message stream's backlog into the store, run validation, and write all reports.

    Returns the reconciliation statement. Reruns add no rows to the store: the same `checkpoint`
    resumes the stream, and a new one reads it from the start.
    """
    create_tables(store)
    run_detector(
        messages, store, StreamRun.backlog(checkpoint), high_value_rule, travel_rule
    )
    activity, _ = run_concurrently(
        store.spark,
        lambda: materialize_activity_rollup(store),
        lambda: run_validation(store, f"{report_folder}/validation"),
    )
    statement, *_ = run_concurrently(
        store.spark,
        lambda: write_statement(
            store, f"{report_folder}/reconciliation_statement.txt", activity
        ),
        lambda: write_merchant_csv(
            store, f"{report_folder}/fraud_by_merchant.csv", activity
        ),
        lambda: write_analysis_report(store, report_folder, ANALYSIS_FORMATS),
        lambda: write_analytical_report(
            store, f"{report_folder}/analytical_report", activity
        ),
    )
    return statement
