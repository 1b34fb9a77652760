"""Idempotent jobs that repair inconsistencies in stored tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.operators.alert_quality import distinct_alerts, missing_alerts
from txnwatch.operators.discrepancies import validated_changes
from txnwatch.operators.rules import DEFAULT_RULES, Rule
from txnwatch.runtime.workspace import materialize
from txnwatch.schemas import ALERTS, VALIDATED, Table
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.store import Store

log = logging.getLogger(__name__)

CHANGE_LOG = Table(
    "validated_changes",
    {**VALIDATED.columns, "change_type": "string", "from_version": "int"},
    key=("transaction_id", "from_version"),
)


def resync_validated(store: ParquetStore) -> DataFrame:
    """Sync the validated table with the unflagged ledger rows and return the changes.

    Changes are logged first, keyed by the table version they apply to, so retrying a run that
    failed before the rewrite does not create duplicate log entries.
    """
    ledger, alerts, validated = store.books
    changes = materialize(validated_changes(ledger, alerts, validated))
    if not changes.isEmpty():
        version = F.lit(store.version(VALIDATED))
        store.insert(CHANGE_LOG, changes.withColumn("from_version", version))
        unchanged = validated.join(changes, "transaction_id", "left_anti")
        upserts = changes.filter(F.col("change_type") != "delete").drop("change_type")
        store.replace(VALIDATED, unchanged.unionByName(upserts))
    return changes


def backfill_alerts(store: Store, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rerun the rules on the full ledger, then insert and return the alerts the detector missed."""
    missing = missing_alerts(store.ledger, store.alerts, rules)
    new_alerts = materialize(
        missing.select(
            "transaction_id",
            "fraud_type",
            "window_start",
            "user_id",
            "amount",
            "detection_time",
            "details",
        )
    )
    inserted_count = store.insert_alerts(new_alerts)
    log.info("backfilled %d alerts", inserted_count)
    return new_alerts


def deduplicate_alerts(store: ParquetStore) -> DataFrame:
    """Deduplicate alerts by transaction, user, rule and window; return them with a `copies` count."""
    deduplicated = materialize(distinct_alerts(store.alerts))
    if not deduplicated.filter(F.col("copies") > 1).isEmpty():
        store.replace(ALERTS, deduplicated)
    return deduplicated
