"""Audits of the archived transaction topic: ingest outcomes, conflicts, offset gaps, late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import explode_structs, named_struct, sum_or_zero
from txnwatch.functions.money import total_where
from txnwatch.functions.times import (
    MINUTE,
    to_utc_date,
    to_epoch_micros,
    duration_micros,
)
from txnwatch.operators.relational import first_per_key
from txnwatch.operators.rules import SlidingWindows
from txnwatch.operators.running import ID_CHUNKS, with_earlier
from txnwatch.operators.skew import lookup_join

SWEPT_WAIT_MINUTES = (0, 1, 2, 5, 10, 30, 60, 360, 1440)

# Payload fields compared for conflicts, in the order they are listed in `changed_fields`.
COMPARED_FIELDS = ("user_id", "event_time", "merchant_category", "amount", "location")


def ingest_audit(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count rejected, already stored, resent and new messages per received date and partition.

    Messages are pre-aggregated to one row per id, date and partition, so the window that finds an
    id's first message stays small no matter how often it was resent.
    """
    group_cols = ["received_date", "topic_partition"]
    valid_id = F.when(F.isnull("reject_reason"), F.col("transaction_id"))
    stored_ids = ledger.select("transaction_id", F.lit(True).alias("stored"))
    id_stats = (
        parsed.withColumns(
            {"received_date": to_utc_date("received_at"), "transaction_id": valid_id}
        )
        .groupBy("transaction_id", *group_cols)
        .agg(
            F.count("*").alias("messages"),
            F.min("message_id").alias("first_here"),
            F.min_by("amount", "message_id").alias("amount"),
        )
        .withColumn(
            "first_ever", F.min("first_here").over(Window.partitionBy("transaction_id"))
        )
        .join(stored_ids, "transaction_id", "left")
    )
    not_in_ledger = F.isnotnull("transaction_id") & F.isnull("stored")
    is_new = not_in_ledger & (F.col("first_here") == F.col("first_ever"))

    def count_messages_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("messages")))

    return id_stats.groupBy(*group_cols).agg(
        F.sum("messages").alias("message_count"),
        count_messages_where(F.isnull("transaction_id")).alias("rejected_count"),
        count_messages_where(F.col("stored")).alias("stored_count"),
        (count_messages_where(not_in_ledger) - F.count_if(is_new)).alias(
            "resent_count"
        ),
        F.count_if(is_new).alias("new_count"),
        total_where(is_new).alias("new_amount"),
    )


def resend_conflicts(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return payments that differ from the canonical record for their transaction id.

    The canonical record is the ledger row, or else the id's first payment. Reads `payments` twice.
    """
    payload = F.struct(*COMPARED_FIELDS)
    incoming = payments.select("message_id", "transaction_id", payload.alias("sent"))
    canonical = (
        first_per_key(incoming, ["transaction_id"], ["message_id"], "messages")
        .join(
            ledger.select("transaction_id", payload.alias("booked")),
            "transaction_id",
            "left",
        )
        .filter(F.isnotnull("booked") | (F.col("messages") > 1))
        .select(
            "transaction_id",
            F.when(F.isnull("booked"), "message")
            .otherwise("ledger")
            .alias("kept_from"),
            F.coalesce("booked", "sent").alias("kept"),
        )
    )
    changed_fields = (
        F.when(~F.equal_null(f"sent.{name}", f"kept.{name}"), name)
        for name in COMPARED_FIELDS
    )
    return (
        lookup_join(incoming, canonical, ["transaction_id"], "inner")
        .select(
            "message_id",
            "transaction_id",
            "kept_from",
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            F.col("kept.amount").alias("kept_amount"),
            F.col("sent.amount").alias("message_amount"),
        )
        .filter(F.col("changed_fields") != "")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each topic partition."""
    with_previous = with_earlier(
        messages,
        ["topic_partition"],
        ["topic_offset"],
        ID_CHUNKS,
        maxima={"previous": F.struct("topic_offset", "received_at")},
    )
    offset = F.col("topic_offset")
    prev_offset = F.col("previous.topic_offset")
    return with_previous.filter(offset > prev_offset + 1).select(
        "topic_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        F.col("previous.received_at").alias("received_before"),
        F.col("received_at").alias("received_after"),
    )


def lateness_sweep(
    payments: DataFrame,
    delay_minutes: Sequence[int] = SWEPT_WAIT_MINUTES,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Count late payments, and those dropped from their windows, for each watermark delay.

    Assumes the worst case, where the watermark advances after every message. `lost_both_count`
    counts payments dropped from all their windows, and `lost_one_count` those dropped from only
    some. Reads `payments` twice.
    """
    events = payments.select("message_id", to_epoch_micros("event_time").alias("at"))
    with_latest = with_earlier(
        events, [], ["message_id"], ID_CHUNKS, maxima={"latest": "at"}
    )
    slot_start = F.col("at") - F.pmod("at", F.lit(duration_micros(windows.slide)))
    lateness = with_latest.select(
        (F.col("latest") - F.col("at")).alias("behind"),
        (F.col("latest") - slot_start - duration_micros(windows.slide)).alias(
            "past_first_end"
        ),
        (F.col("latest") - slot_start - duration_micros(windows.size)).alias(
            "past_last_end"
        ),
    )

    def build_metrics(minutes: int) -> Column:
        delay_micros = duration_micros(minutes * MINUTE)
        fully_dropped = F.count_if(F.col("past_last_end") >= delay_micros)
        return named_struct(
            wait_minutes=minutes,
            message_count=F.count("*"),
            behind_count=F.count_if(F.col("behind") > delay_micros),
            lost_one_count=F.count_if(F.col("past_first_end") >= delay_micros)
            - fully_dropped,
            lost_both_count=fully_dropped,
        )

    return lateness.select(
        explode_structs(build_metrics(minutes) for minutes in delay_minutes)
    )
