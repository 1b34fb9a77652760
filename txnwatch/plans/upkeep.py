"""Maintenance queries that initialize, repair, purge or export the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txnwatch.jobs import daily_totals, data_export, privacy, repair, retention, setup
from txnwatch.operators.alert_quality import ALERT_DEDUP_KEY
from txnwatch.plans.sandbox import Sandbox
from txnwatch.schemas import ERASURE_REQUESTS

RETENTION_CUTOFF = date(2024, 2, 26)


def store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the three core tables and return row and null counts per column."""
    sandbox = Sandbox(spark, data_dir, empty=True)
    setup.load_tables(sandbox.store, sandbox.given)
    return setup.profile_null_counts(sandbox.store)


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescreen the full ledger, then backfill and return the alerts that the detector missed."""
    return repair.backfill_alerts(Sandbox(spark, data_dir).store).drop(
        "detection_time", "details"
    )


def alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts and return each retained alert with its occurrence count."""
    deduplicated = repair.deduplicate_alerts(Sandbox(spark, data_dir).store)
    return deduplicated.select("alert_id", *ALERT_DEDUP_KEY, "detection_time", "copies")


def daily_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily category totals from the ledger, upsert from new messages and return the table."""
    sandbox = Sandbox(spark, data_dir)
    daily_totals.initialize_daily_totals(sandbox.store)
    daily_totals.merge_messages(sandbox.store, sandbox.given.messages)
    return daily_totals.read_daily_totals(sandbox.store)


def masked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flagged ledger with tokenized users and locations and return the export.

    The masking secret is read from the `TXNWATCH_MASKING_SECRET` environment variable.
    """
    sandbox = Sandbox(spark, data_dir)
    return privacy.export_masked(
        sandbox.given, sandbox.path("export"), privacy.get_masking_secret()
    )


def user_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the data of each user who requested erasure as JSON and return the export index."""
    sandbox = Sandbox(spark, data_dir)
    requests = sandbox.given.read(ERASURE_REQUESTS)
    export_dir = sandbox.path("export")
    return data_export.build_export_index(
        data_export.export_user_data(sandbox.given, requests, export_dir)
    )


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests and return a summary of deletions per table."""
    sandbox = Sandbox(spark, data_dir)
    return privacy.erase_users(sandbox.store, sandbox.given.read(ERASURE_REQUESTS))


def retention_archive(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Archive rows older than `cutoff` and return row counts by table, date and storage tier."""
    sandbox = Sandbox(spark, data_dir)
    retention.archive_before(sandbox.store, sandbox.path("archive"), cutoff)
    return retention.count_rows_by_tier(sandbox.store, sandbox.path("archive"))
