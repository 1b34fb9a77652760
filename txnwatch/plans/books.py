"""Queries that validate transactions and reconcile the ledger, alerts and validated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.jobs.repair import resync_validated
from txnwatch.jobs.validation import run_validation
from txnwatch.operators import discrepancies, reconcile
from txnwatch.plans.sandbox import Sandbox
from txnwatch.schemas import VALIDATED
from txnwatch.sources.tables import TableFolder


def validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic validation job and return the validated table with new rows marked."""
    sandbox = Sandbox(spark, data_dir)
    run_validation(sandbox.store, sandbox.path("reports"))
    return sandbox.store.read_with_origin(VALIDATED)


def validated_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the validated table and return the applied inserts, updates and deletes."""
    return resync_validated(Sandbox(spark, data_dir).store)


def reconcile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the ingested amount equals fraud plus validated, per alert and per transaction."""
    tables = TableFolder(spark, data_dir)
    return reconcile.reconcile_amounts(tables.activity(), tables.validated)


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed count and amount differences, with only high-value alerts in the fraud amount."""
    tables = TableFolder(spark, data_dir)
    activity = tables.activity(by_type=True)
    return reconcile.reconcile_metrics(activity, tables.alerts, tables.validated)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated, fraud and pending shares by count and amount."""
    return reconcile.status_distribution(reconcile_metrics(spark, data_dir))


def reconciliation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction that fails to reconcile and its contribution to the discrepancy."""
    return discrepancies.reconciliation_breaks(*TableFolder(spark, data_dir).books)


def reconciliation_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each six-hour period, carrying the outstanding difference forward."""
    tables = TableFolder(spark, data_dir)
    return reconcile.reconciliation_by_period(tables.activity(), tables.validated)


def validation_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each six-hourly run would have validated before a matching alert arrived."""
    tables = TableFolder(spark, data_dir)
    return discrepancies.validation_schedule_replay(tables.ledger, tables.alerts)
