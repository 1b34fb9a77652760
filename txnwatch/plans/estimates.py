"""Approximate queries that use compact sketches with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators import sketches
from txnwatch.operators.messages import valid_payments
from txnwatch.plans.sandbox import Sandbox
from txnwatch.runtime.workspace import write_and_read
from txnwatch.sources.tables import TableFolder


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per date and category, then estimate daily and weekly active users."""
    sandbox = Sandbox(spark, data_dir)
    daily_sketches = sketches.daily_user_sketches(sandbox.given.ledger)
    return sketches.active_users(
        write_and_read(daily_sketches, sandbox.path("user_sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category and location to compare with the fixed threshold."""
    return sketches.amount_quantiles(TableFolder(spark, data_dir).ledger)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily processing and detection latency percentiles, and report target breaches."""
    tables = TableFolder(spark, data_dir)
    return sketches.latency_percentiles(tables.ledger, tables.alerts)


def approx_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact membership filter of ledger IDs and pre-screen incoming IDs against it."""
    sandbox = Sandbox(spark, data_dir)
    filter_blocks = write_and_read(
        sketches.build_id_filter(sandbox.given.ledger), sandbox.path("id_filter")
    )
    incoming_by_id = valid_payments(sandbox.given.messages).groupBy("transaction_id")
    return sketches.probe_id_filter(
        incoming_by_id.agg(F.count("*").alias("message_count")), filter_blocks
    )
