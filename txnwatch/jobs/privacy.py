"""Right-to-be-forgotten erasure and masked data exports for external analysts."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import named_struct
from txnwatch.functions.hashing import hmac_key, hmac_sha256
from txnwatch.operators.joins import with_alert_counts
from txnwatch.operators.relational import constant_rows
from txnwatch.operators.skew import KeyBloomFilter, lookup_join
from txnwatch.runtime.session import run_concurrently
from txnwatch.runtime.workspace import write_and_read
from txnwatch.schemas import ALERTS, LEDGER, QUARANTINE, REVIEWS, VALIDATED, Table
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.tables import TableSource

SECRET_ENV_VAR = "TXNWATCH_MASKING_SECRET"

ERASABLE_TABLES = (LEDGER, VALIDATED, ALERTS, REVIEWS)

# Stores transaction IDs only, with no user data.
ERASED_TRANSACTIONS = Table(
    "erased_transactions", {"transaction_id": "string"}, key=("transaction_id",)
)


def erase_users(store: ParquetStore, requests: DataFrame) -> DataFrame:
    """Delete the requesting users' transactions from all four tables, along with their alerts.

    Returns the before, removed and after row counts per table. Transaction IDs are persisted
    before any table is modified, because a rerun could not recover them once the ledger rows are
    deleted. Only Bloom filter matches are joined; other rows are copied straight to the new files.

    Erasure is complete only when `list_stale_version_folders` returns no folders.
    """
    store.create(REVIEWS)
    users = requests.select("user_id").dropna().distinct()
    user_filter = KeyBloomFilter.of(users).stored()
    candidate_transactions, _ = user_filter.split(
        store.ledger.unionByName(store.validated)
    )
    user_transactions = lookup_join(
        candidate_transactions, users, ["user_id"], "left_semi"
    )
    store.insert(
        ERASED_TRANSACTIONS, user_transactions.select("transaction_id").distinct()
    )
    erased_ids = store.read(ERASED_TRANSACTIONS)
    id_filter = KeyBloomFilter.of(erased_ids).stored()

    def erase_from_table(table: Table) -> Column:
        df = store.read(table)
        candidates, unmatched = id_filter.split(df)
        retained = unmatched.unionByName(
            candidates.join(erased_ids, "transaction_id", "left_anti")
        )
        if table is ALERTS:
            candidates, unmatched = user_filter.split(retained)
            retained = unmatched.unionByName(
                lookup_join(candidates, users, ["user_id"], "left_anti")
            )
        before = df.count()
        after = store.replace(table, retained) if retained.count() < before else before
        counts = {
            "rows_before": before,
            "rows_removed": before - after,
            "rows_after": after,
        }
        count_cols = {
            name: F.lit(count).cast("bigint") for name, count in counts.items()
        }
        return named_struct(table_name=table.name, **count_cols)

    results = run_concurrently(
        store.spark, *(partial(erase_from_table, table) for table in ERASABLE_TABLES)
    )
    _erase_quarantined(store, users)
    return constant_rows(store.spark, results)


def list_stale_version_folders(store: ParquetStore) -> list[str]:
    """List superseded version folders, which retain erased rows until their owner deletes them."""
    tables = (*ERASABLE_TABLES, QUARANTINE)
    return [folder for table in tables for folder in store.superseded(table)]


def _erase_quarantined(store: ParquetStore, users: DataFrame) -> None:
    """Delete the given users' quarantined messages, including those with truncated payloads."""
    store.create(QUARANTINE)
    quarantined = store.read(QUARANTINE)
    regex_user_id = F.regexp_extract("payload", r'"user_id"\s*:\s*"([^"]*)"', 1)
    user_id = F.coalesce(
        F.get_json_object("payload", "$.user_id"), F.nullif(regex_user_id, F.lit(""))
    )
    retained = lookup_join(
        quarantined.withColumn("user_id", user_id), users, ["user_id"], "left_anti"
    )
    if retained.count() < quarantined.count():
        store.replace(QUARANTINE, retained)


def get_masking_secret() -> bytes:
    """Read the masking secret from the environment. There is deliberately no default."""
    secret = os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise RuntimeError(
            f"set {SECRET_ENV_VAR} to the secret that tokens are derived from"
        )
    return secret.encode()


def export_masked(tables: TableSource, folder: str, secret: bytes) -> DataFrame:
    """Write the ledger and its fraud flags to a new Parquet folder, tokenizing users and locations.

    Tokens are deterministic HMACs, so the travel rule still works on the export, but guessed values
    cannot be verified without the secret. The key never appears in query plans or event logs.
    """
    if not secret:
        raise ValueError("the masking secret must not be empty")
    key = hmac_key(tables.spark, secret)

    def tokenize(column: str) -> Column:
        return hmac_sha256(F.concat(F.lit(f"{column}:"), column), key)

    masked = with_alert_counts(tables.read_spread(LEDGER), tables.alerts).select(
        "transaction_id",
        tokenize("user_id").alias("user_token"),
        tokenize("location").alias("location_token"),
        "event_time",
        "merchant_category",
        "amount",
        "is_flagged",
    )
    return write_and_read(masked, folder)
