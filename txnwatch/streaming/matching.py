"""Match the alert stream against the transaction stream, where either side may arrive first.

A row is buffered until the other stream passes the latest event time at which a match could occur.
An idle stream, as opposed to a slow one, must not block the other indefinitely, so each stream is
assumed to lag the other by at most `max_lag` in event time.
"""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import AMOUNT_TYPE
from txnwatch.functions.times import (
    HOUR,
    MINUTE,
    from_epoch_micros,
    to_epoch_micros,
    duration_micros,
    to_interval_string,
)
from txnwatch.operators.relational import union_all
from txnwatch.operators.skew import prefilter_by_keys
from txnwatch.schemas import VALIDATED, Table
from txnwatch.sources.store import Store
from txnwatch.streaming.first_seen import first_seen, stored_keys
from txnwatch.streaming.relay import StagingTable
from txnwatch.streaming.runner import QuerySpec, StreamRun, BatchContext

MATCHED_ALERTS = Table(
    "matched_alerts",
    {
        "alert_id": "bigint",
        "transaction_id": "string",
        "fraud_type": "string",
        "is_matched": "boolean",
        "merchant_category": "string",
        "amount": AMOUNT_TYPE,
        "latency_seconds": "double",
    },
    key=("alert_id",),
)

# `paid_at` is in epoch microseconds: Parquet data skipping works on integers, not these timestamps.
_MATCHED_TRANSACTION_COLUMNS = {
    "transaction_id": "string",
    "paid_at": "bigint",
    "merchant_category": "string",
    "amount": AMOUNT_TYPE,
}


def match_alerts(
    alerts: DataFrame,
    transactions: DataFrame,
    store: Store,
    run: StreamRun,
    early_tolerance: timedelta = 10 * MINUTE,
    late_tolerance: timedelta = 60 * MINUTE,
    max_lag: timedelta = HOUR,
) -> Counter[str]:
    """Write each alert once, joined to its transaction or marked unmatched after timing out.

    An alert matches if raised between `early_tolerance` before and `late_tolerance` after the
    payment. It is looked up on arrival, however late, and again on timeout. State is keyed by alert
    ID, so one transaction's alerts are distributed across partitions, unlike in a stream-stream join.
    """
    staged_payments = StagingTable(
        store.spark, run, "payments", **_MATCHED_TRANSACTION_COLUMNS
    )
    alerts = alerts.select("alert_id", "transaction_id", "fraud_type", "detection_time")
    raised_at = to_epoch_micros("detection_time")
    # Shift alert event times back, so alerts only trigger timeouts if payments lag beyond `max_lag`.
    lagged_alerts = alerts.withColumn(
        "event_time", from_epoch_micros(raised_at - duration_micros(max_lag))
    )
    watermarked_alerts = run.with_clock(
        lagged_alerts.dropna(subset="event_time"), "event_time", transactions
    )
    timeout_window = F.session_window(
        "clock", to_interval_string(max_lag + early_tolerance)
    )
    expired_alerts = watermarked_alerts.groupBy(*alerts.columns, timeout_window).count()
    event_streams = [
        transactions.withColumn("paid_at", to_epoch_micros("event_time")).select(
            *_MATCHED_TRANSACTION_COLUMNS
        ),
        alerts.withColumn("has_waited", F.lit(False)),
        expired_alerts.select(*alerts.columns, F.lit(True).alias("has_waited")),
    ]

    def match_batch(batch_df: DataFrame, batch: BatchContext) -> dict[str, int]:
        staged_payments.send(batch_df.filter(F.isnotnull("paid_at")), batch)
        is_past_deadline = F.coalesce(
            raised_at + duration_micros(early_tolerance) <= batch.watermark, F.lit(True)
        )
        pending_alerts = (
            batch_df.filter(F.isnotnull("has_waited"))
            .groupBy(*alerts.columns)
            .agg(F.bool_or(F.col("has_waited") | is_past_deadline).alias("is_due"))
        )
        alert_count, min_raised_at, max_raised_at = pending_alerts.agg(
            F.count("*"), F.min(raised_at), F.max(raised_at)
        ).first()
        if not alert_count:
            return {}
        paid_at_range = (min_raised_at or 0) - duration_micros(late_tolerance), (
            max_raised_at or 0
        ) + duration_micros(early_tolerance)
        payments_in_range = staged_payments.read().filter(
            F.col("paid_at").between(*paid_at_range)
        )
        candidates = prefilter_by_keys(
            payments_in_range, pending_alerts, "transaction_id", alert_count
        ).distinct()
        latency = raised_at - F.col("paid_at")
        join_conditions = [
            F.col("transaction_id") == F.col("partner_id"),
            latency.between(
                -duration_micros(early_tolerance), duration_micros(late_tolerance)
            ),
        ]
        match_results = (
            pending_alerts.join(
                candidates.withColumnRenamed("transaction_id", "partner_id"),
                join_conditions,
                "left",
            )
            .withColumns(
                {"is_matched": F.isnotnull("paid_at"), "latency_seconds": latency / 1e6}
            )
            .filter("is_matched OR is_due")
        )
        return {
            MATCHED_ALERTS.name: store.insert(
                MATCHED_ALERTS, match_results, micro_batch=True
            )
        }

    store.create(MATCHED_ALERTS)
    return run.execute(
        QuerySpec("matching", union_all(event_streams), match_batch).unless_empty()
    )


def validate_continuously(
    transactions: DataFrame,
    alerts: DataFrame,
    store: Store,
    run: StreamRun,
    hold_period: timedelta = 15 * MINUTE,
    max_lag: timedelta = HOUR,
) -> Counter[str]:
    """Validate each transaction once it is known to have no alert within `hold_period` of it.

    A transaction's session window has an alert if and only if one falls within `hold_period` of it.
    Unlike a join, sessions merge before the shuffle, so an ID with many alerts stays a single row.
    Transactions that arrive after their hold period are left to the periodic validation job.
    """
    alert_times = alerts.select("transaction_id", "detection_time").dropna()
    lagged_event_time = from_epoch_micros(
        to_epoch_micros("event_time") - duration_micros(max_lag)
    )
    watermarked_streams = [
        run.with_clock(transactions, "event_time"),
        run.with_clock(
            alert_times,
            "detection_time",
            transactions.withColumn("detection_time", lagged_event_time),
        ),
    ]
    value_struct = F.struct(
        *(name for name in VALIDATED.columns if name != "transaction_id")
    )
    unflagged_transactions = (
        union_all(watermarked_streams)
        .groupBy(
            "transaction_id", F.session_window("clock", to_interval_string(hold_period))
        )
        .agg(
            F.count("detection_time").alias("alerts"),
            F.first(value_struct).alias("row"),
        )
        .filter(F.col("alerts") == 0)
        .select("transaction_id", "row.*")
    )

    def write_validated(batch_df: DataFrame, batch: BatchContext) -> dict[str, int]:
        return batch.write(store, VALIDATED, batch_df)

    store.create(VALIDATED)
    staged_transactions = StagingTable(
        store.spark, run, "released", **VALIDATED.columns
    )
    existing_keys = stored_keys(store, VALIDATED, run)
    return run.execute(
        QuerySpec("holding", unflagged_transactions, staged_transactions.send),
        first_seen(
            staged_transactions.stream(),
            VALIDATED.key,
            ["event_time"],
            write_validated,
            [existing_keys],
        ),
    )
