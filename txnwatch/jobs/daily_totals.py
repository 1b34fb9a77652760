"""Maintain daily totals per merchant category, merging in new and late-arriving transactions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import TOTAL_TYPE, amount_or_zero, total_or_zero
from txnwatch.functions.times import to_utc_date
from txnwatch.operators.messages import deduplicate_payments, valid_payments
from txnwatch.operators.skew import lookup_join
from txnwatch.schemas import MESSAGE_KEY, LEDGER, Table
from txnwatch.sources.parquet import ParquetStore

_DAY_KEY = ("event_date", "merchant_category")

DAILY_TOTALS = Table(
    "daily_totals",
    {
        "event_date": "date",
        "merchant_category": "string",
        "tx_count": "bigint",
        "added_count": "bigint",
        "total_amount": TOTAL_TYPE,
        "added_amount": TOTAL_TYPE,
    },
    key=_DAY_KEY,
)

# Snapshot of the ledger at initialization. The detector keeps appending to the ledger from the
# same messages, and this job must still treat those transactions as new.
BASELINE_TRANSACTIONS = Table(
    "starting_transactions",
    {
        name: LEDGER.columns[name]
        for name in ("transaction_id", "event_time", "merchant_category", "amount")
    },
    key=LEDGER.key,
)

# Transactions merged into the totals since the baseline snapshot.
MERGED_TRANSACTIONS = replace(LEDGER, name="merged_transactions")


def initialize_daily_totals(store: ParquetStore) -> None:
    """Snapshot the ledger and write its totals per date and category, if not yet initialized."""
    if store.version(BASELINE_TRANSACTIONS) == 0:
        store.replace(BASELINE_TRANSACTIONS, store.ledger)
    if store.version(DAILY_TOTALS) == 0:
        baseline_totals_df = _aggregate_daily_totals(
            store.read(BASELINE_TRANSACTIONS), "tx_count", "total_amount"
        )
        zero_deltas = {"added_count": F.lit(0), "added_amount": F.lit(0)}
        store.replace(DAILY_TOTALS, baseline_totals_df.withColumns(zero_deltas))


def merge_messages(store: ParquetStore, messages: DataFrame) -> None:
    """Upsert the totals by event date to include transactions missing from the baseline.

    Merged transactions are stored by ID, and the `added_*` columns are recomputed from them rather
    than incremented. The merge is idempotent, so a full or partial rerun never double-counts.
    """
    payments_df = valid_payments(messages).select(*MESSAGE_KEY, *LEDGER.columns)
    baseline_df = store.read(BASELINE_TRANSACTIONS)
    new_payments_df = deduplicate_payments(payments_df).join(
        baseline_df, "transaction_id", "left_anti"
    )
    store.insert(MERGED_TRANSACTIONS, new_payments_df)
    added_totals_df = _aggregate_daily_totals(
        store.read(MERGED_TRANSACTIONS), "added_count", "added_amount"
    )
    baseline_totals_df = store.read(DAILY_TOTALS).select(
        *_DAY_KEY,
        (F.col("tx_count") - F.col("added_count")).alias("starting_count"),
        (F.col("total_amount") - F.col("added_amount")).alias("starting_amount"),
    )
    merged_cols = {
        "tx_count": F.coalesce("starting_count", F.lit(0)) + F.col("added_count"),
        "total_amount": amount_or_zero("starting_amount") + F.col("added_amount"),
    }
    store.upsert(
        DAILY_TOTALS,
        lookup_join(added_totals_df, baseline_totals_df, _DAY_KEY).withColumns(
            merged_cols
        ),
    )


def read_daily_totals(store: ParquetStore) -> DataFrame:
    """Read the totals with each row's change from the baseline: `insert`, `update` or `none`."""
    added_count = F.col("added_count")
    change_type = (
        F.when(added_count == F.col("tx_count"), "insert")
        .when(added_count > 0, "update")
        .otherwise("none")
    )
    return (
        store.read(DAILY_TOTALS)
        .drop("added_amount")
        .withColumn("change_type", change_type)
    )


def _aggregate_daily_totals(
    transactions_df: DataFrame, count_alias: str, amount_alias: str
) -> DataFrame:
    return transactions_df.groupBy(
        to_utc_date("event_time").alias("event_date"), "merchant_category"
    ).agg(F.count("*").alias(count_alias), total_or_zero("amount").alias(amount_alias))
