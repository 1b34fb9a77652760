"""Live metrics on the message stream: hourly category totals and heavy-hitter users."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import TOTAL_TYPE, total_or_zero
from txnwatch.functions.times import HOUR, TIMESTAMP_TYPE, floor_time
from txnwatch.operators.messages import valid_payments
from txnwatch.operators.rules import HighValueRule
from txnwatch.operators.sketches import heavy_hitter_users, merge_frequent_users
from txnwatch.schemas import Table
from txnwatch.sources.parquet import ParquetStore
from txnwatch.streaming.carried import SnapshotStateTable
from txnwatch.streaming.first_seen import first_payments
from txnwatch.streaming.runner import QuerySpec, StreamRun, BatchContext

HOURLY_TOTALS = Table(
    "hourly_category_totals",
    {
        "hour_start": TIMESTAMP_TYPE,
        "merchant_category": "string",
        "tx_count": "bigint",
        "total_amount": TOTAL_TYPE,
        "high_value_count": "bigint",
    },
    key=("hour_start", "merchant_category"),
)

_USER_COUNTS = Table(
    "user_counts", {"user_id": "string", "count": "bigint"}, key=("user_id",)
)


def monitor_categories(
    messages: DataFrame,
    store: ParquetStore,
    run: StreamRun,
    rule: HighValueRule = HighValueRule(),
) -> Counter[str]:
    """Maintain `HOURLY_TOTALS`. A late transaction updates its event-time hour, however old."""
    required_cols = ("event_time", "merchant_category", "amount", "wire_amount")
    queries, payments = first_payments(messages, run, required_cols)
    totals = payments.groupBy(
        floor_time("event_time", HOUR).alias("hour_start"), "merchant_category"
    ).agg(
        F.count("*").alias("tx_count"),
        total_or_zero("amount").alias("total_amount"),
        F.count_if(rule.exceeded_by("wire_amount")).alias("high_value_count"),
    )

    def upsert_totals(batch_df: DataFrame, _batch: BatchContext) -> dict[str, int]:
        store.upsert(HOURLY_TOTALS, batch_df)
        return {HOURLY_TOTALS.name: batch_df.count()}

    store.create(HOURLY_TOTALS)
    return run.execute(
        *queries,
        QuerySpec("totals", totals, upsert_totals, output_mode="update").unless_empty(),
    )


def monitor_heavy_users(
    messages: DataFrame, run: StreamRun, share: float = 0.002, summary_size: int = 4000
) -> DataFrame:
    """Return users who may account for at least `share` of valid messages, with estimated counts.

    Only a summary of `summary_size` users is kept between micro-batches. There are no false
    negatives, and counts are underestimated by at most `1 / summary_size` of all messages.
    """
    if share * summary_size <= 1:
        raise ValueError("the summary is too small to find every user with that share")
    summary_state = SnapshotStateTable(messages.sparkSession, run, _USER_COUNTS)

    def update_summary(batch_df: DataFrame, batch: BatchContext) -> None:
        previous_summary = summary_state.load(before=batch.number)
        summary_state.save(
            batch.number, merge_frequent_users(previous_summary, batch_df, summary_size)
        )

    run.execute(
        QuerySpec(
            "heavy_users", valid_payments(messages).select("user_id"), update_summary
        )
    )
    return heavy_hitter_users(summary_state.load(), summary_size, share)
