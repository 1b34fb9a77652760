"""Additional streaming rules on user behaviour: location jumps, bursts, sessions and a watchlist.

All rules deduplicate by transaction ID, keeping the first valid message.
"""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total_or_zero
from txnwatch.functions.times import (
    MINUTE,
    TIMESTAMP_TYPE,
    to_epoch_micros,
    to_interval_string,
)
from txnwatch.operators.rules import TRAVEL_TIME, HighValueRule, SlidingWindows
from txnwatch.operators.skew import lookup_join, prefilter_by_keys
from txnwatch.operators.travel import POSITION, last_positions, location_jumps
from txnwatch.operators.users import repeat_offenders
from txnwatch.runtime.session import run_concurrently
from txnwatch.schemas import ACCEPTED, LEDGER, Table
from txnwatch.sources.parquet import ParquetStore
from txnwatch.streaming.carried import IncrementalStateTable, get_or_create_snapshot
from txnwatch.streaming.first_seen import first_payments, on_first_payments, stored_keys
from txnwatch.streaming.runner import (
    QuerySpec,
    StreamRun,
    BatchContext,
    build_insert_query,
    clock_to_utc,
)

LOCATION_JUMPS = Table(
    "location_jumps",
    {
        "transaction_id": "string",
        "user_id": "string",
        "location": "string",
        "previous_transaction_id": "string",
        "previous_location": "string",
        "gap_seconds": "double",
    },
    key=("transaction_id",),
)

# Bursts and sessions also store their start time as an integer, so Parquet can skip old files.
BURSTS = Table(
    "payment_bursts",
    {
        "user_id": "string",
        "window_start": TIMESTAMP_TYPE,
        "tx_count": "bigint",
        "total_amount": TOTAL_TYPE,
        "first_time": TIMESTAMP_TYPE,
        "last_time": TIMESTAMP_TYPE,
        "start_micros": "bigint",
    },
    key=("user_id", "start_micros"),
)

SESSIONS = Table(
    "user_sessions",
    {
        "user_id": "string",
        "session_start": TIMESTAMP_TYPE,
        "session_end": TIMESTAMP_TYPE,
        "tx_count": "bigint",
        "location_count": "bigint",
        "total_amount": TOTAL_TYPE,
        "is_suspect": "boolean",
        "start_micros": "bigint",
    },
    key=("user_id", "start_micros"),
)

WATCH_QUEUE = Table(
    "watchlist_queue",
    {
        "transaction_id": "string",
        "user_id": "string",
        "event_time": TIMESTAMP_TYPE,
        "amount": AMOUNT_TYPE,
        "location": "string",
        "flagged_count": "bigint",
    },
    key=("transaction_id",),
)

_LAST_POSITIONS = Table(
    "last_positions",
    {name: ACCEPTED.columns[name] for name in ("user_id", *POSITION)},
    key=("user_id",),
)

_EARLIER_JUMPS = Table(
    "earlier_jumps", {"transaction_id": "string"}, key=("transaction_id",)
)

_WATCHLIST = Table(
    "watchlist", {"user_id": "string", "flagged_count": "bigint"}, key=("user_id",)
)


def alert_location_jumps(
    messages: DataFrame,
    store: ParquetStore,
    run: StreamRun,
    within: timedelta = TRAVEL_TIME,
) -> Counter[str]:
    """Alert in the same micro-batch when a payment conflicts with the user's last known position.

    Positions are stored in a table because per-key streaming state would cause skew by sending all
    of a high-volume user's payments to one task.
    """
    queries, payments = first_payments(messages, run, list(_LAST_POSITIONS.columns))
    position_state = IncrementalStateTable(
        store.spark, run, _LAST_POSITIONS, last_positions
    )

    def detect_jumps(batch_df: DataFrame, batch: BatchContext) -> dict[str, int]:
        previous_positions = prefilter_by_keys(
            position_state.load(batch.number), batch_df, "user_id", batch_df.count()
        )
        jumps = location_jumps(batch_df, last_positions(previous_positions), within)
        new_jumps = jumps.join(existing_jumps, "transaction_id", "left_anti")
        write_counts, _ = run_concurrently(
            store.spark,
            lambda: batch.write(store, LOCATION_JUMPS, new_jumps),
            lambda: position_state.save(batch.number, batch_df),
        )
        return write_counts

    store.create(LOCATION_JUMPS)
    # Empty unless the messages were already processed under a different checkpoint.
    existing_jumps = get_or_create_snapshot(
        store.read(LOCATION_JUMPS), run, _EARLIER_JUMPS
    )
    return run.execute(
        *queries,
        QuerySpec("jumps", payments.filter(F.isnotnull("location")), detect_jumps),
    )


def alert_bursts(
    messages: DataFrame,
    store: ParquetStore,
    run: StreamRun,
    min_payments: int = 5,
    windows: SlidingWindows = SlidingWindows(),
) -> Counter[str]:
    """When a window closes, write a burst for each user with at least `min_payments` payments in it."""
    required_cols = ("user_id", "event_time", "amount")
    queries, payments = first_payments(messages, run, required_cols)
    bursts = (
        run.with_clock(payments, "event_time")
        .groupBy(windows.over("clock"), "user_id")
        .agg(
            F.count("*").alias("tx_count"),
            total_or_zero("amount").alias("total_amount"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .filter(F.col("tx_count") >= min_payments)
        .withColumn("window_start", clock_to_utc("window.start"))
        .withColumn("start_micros", to_epoch_micros("window_start"))
    )
    return run.execute(*queries, build_insert_query(bursts, store, BURSTS))


def track_sessions(
    messages: DataFrame,
    store: ParquetStore,
    run: StreamRun,
    gap: timedelta = 10 * MINUTE,
    rule: HighValueRule = HighValueRule(),
) -> Counter[str]:
    """Sessionize payments by user and write each session after inactivity longer than `gap`.

    A session is suspect if it spans multiple locations or contains a high-value payment.
    """
    required_cols = ("user_id", "event_time", "location", "amount", "wire_amount")
    queries, payments = first_payments(messages, run, required_cols)
    sessions = (
        run.with_clock(payments, "event_time")
        .groupBy(F.session_window("clock", to_interval_string(gap)), "user_id")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("tx_count"),
            F.size(F.collect_set("location")).alias("location_count"),
            total_or_zero("amount").alias("total_amount"),
            F.count_if(rule.exceeded_by("wire_amount")).alias("high_value_count"),
        )
        .withColumn(
            "is_suspect",
            (F.col("location_count") > 1) | (F.col("high_value_count") > 0),
        )
        .withColumn("start_micros", to_epoch_micros("session_start"))
    )
    return run.execute(*queries, build_insert_query(sessions, store, SESSIONS))


def route_watched_payments(
    messages: DataFrame, store: ParquetStore, run: StreamRun, min_flagged: int = 2
) -> Counter[str]:
    """Queue new transactions for review if the user has at least `min_flagged` flagged ones.

    The watchlist is snapshotted when the stream first starts and is stored with its checkpoint.
    Its size is unbounded, so it is joined as a regular table.
    """
    offenders = repeat_offenders(store.activity(), min_flagged)
    watchlist = get_or_create_snapshot(
        offenders.withColumnRenamed("fraud_count", "flagged_count"), run, _WATCHLIST
    )

    def enqueue_for_review(batch_df: DataFrame, batch: BatchContext) -> dict[str, int]:
        batch_watchlist = prefilter_by_keys(
            watchlist, batch_df, "user_id", batch_df.count()
        )
        return batch.write(
            store,
            WATCH_QUEUE,
            lookup_join(batch_df, batch_watchlist, ["user_id"], "inner"),
        )

    store.create(WATCH_QUEUE)
    # Read ledger keys only once: the detector keeps adding messages that are still new to this job.
    existing_keys = [
        stored_keys(store, LEDGER, run, once=True),
        stored_keys(store, WATCH_QUEUE, run),
    ]
    required_cols = ("user_id", "event_time", "amount", "location")
    return run.execute(
        *on_first_payments(
            messages, run, required_cols, enqueue_for_review, existing_keys
        )
    )
