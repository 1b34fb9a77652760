"""Periodic batch job that validates unflagged transactions and then reconciles the tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.operators.activity import CATEGORY, activity, roll_up
from txnwatch.operators.categories import distinct_fraud_by_merchant, non_fraud_summary
from txnwatch.operators.reconcile import reconcile_amounts
from txnwatch.runtime.session import run_concurrently
from txnwatch.runtime.workspace import cached, materialize
from txnwatch.schemas import VALIDATED
from txnwatch.sources.exports import export_csv, export_csv_folder
from txnwatch.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """A run's inserted row count and post-insert reconciliation, with fraud counted per alert."""

    inserted: int
    difference: Decimal
    reconciled: bool


def run_validation(store: Store, report_folder: str) -> ValidationResult:
    """Copy unflagged ledger rows into the validated table and write reconciliation reports.

    Writes `passed_by_category.csv`, `fraud_by_category.csv` and `reconciliation.csv`. The job never
    removes validated rows, and a rerun inserts only missing ones. A mismatch is reported but does
    not fail the job.
    """
    store.create(VALIDATED)
    # The detector writes alerts before their payments, so list the ledger's files first.
    ledger, alerts = store.ledger, store.alerts
    validated_ids = store.validated.select(
        "transaction_id", F.lit(True).alias("is_stored")
    )
    is_pending = (F.col("flagged_count") == 0) & F.isnull("is_stored")
    # One ledger scan feeds the insert and the reports: keep pending rows and aggregate the rest.
    joined = activity(ledger, alerts).join(
        validated_ids.distinct(), "transaction_id", "left"
    )
    pending_row = F.when(is_pending, F.struct(*VALIDATED.columns)).alias("due")
    rollup = materialize(roll_up(joined, CATEGORY, pending_row))

    def append_validated() -> int:
        return store.append(VALIDATED, VALIDATED.admit(rollup.select("due.*")))

    def write_summaries() -> DataFrame:
        by_category = materialize(roll_up(rollup, CATEGORY))
        summaries = {
            "passed_by_category": non_fraud_summary(by_category),
            "fraud_by_category": distinct_fraud_by_merchant(by_category),
        }
        export_csv_folder(summaries, report_folder)
        return by_category

    inserted_count, category_rollup = run_concurrently(
        store.spark, append_validated, write_summaries
    )
    with cached(reconcile_amounts(category_rollup, store.validated)) as reconciliation:
        export_csv(reconciliation, f"{report_folder}/reconciliation.csv")
        per_alert = reconciliation.filter("grain = 'alert'").first()
    result = ValidationResult(inserted_count, per_alert.difference, per_alert.passed)
    log.log(
        logging.INFO if result.reconciled else logging.WARNING,
        "validation finished: %s",
        result,
    )
    return result
