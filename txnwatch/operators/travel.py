"""Impossible travel analysis: location jumps between consecutive payments, and travel episodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import total_or_zero
from txnwatch.functions.times import (
    to_epoch_micros,
    seconds_between,
    duration_micros,
    to_interval_string,
)
from txnwatch.operators.rules import TRAVEL_TIME, TravelRule
from txnwatch.operators.running import ID_CHUNKS, MICROSECOND_CHUNKS, with_earlier
from txnwatch.operators.skew import lookup_join, mark_hot_keys
from txnwatch.schemas import MESSAGE_KEY

# Fields of a user's position struct. Structs compare field by field, so the max is the latest.
POSITION = ("event_time", *MESSAGE_KEY, "transaction_id", "location")


def travel_corridors(ledger: DataFrame, max_gap: timedelta = TRAVEL_TIME) -> DataFrame:
    """Aggregate location jumps between users' consecutive payments by origin and destination."""
    located_payments = ledger.filter(F.isnotnull("location")).withColumn(
        "at", to_epoch_micros("event_time")
    )
    order_cols = ["at", "transaction_id"]
    with_previous = with_earlier(
        mark_hot_keys(located_payments, "user_id"),
        ["user_id"],
        order_cols,
        MICROSECOND_CHUNKS,
        maxima={"previous": F.struct(*order_cols, "location")},
        split_if="is_busy",
    )
    gap_micros = F.col("at") - F.col("previous.at")
    origin = F.col("previous.location")
    return (
        with_previous.filter(
            (origin != F.col("location")) & (gap_micros <= duration_micros(max_gap))
        )
        .groupBy(origin.alias("from_location"), F.col("location").alias("to_location"))
        .agg(
            F.count("*").alias("jump_count"),
            F.count_distinct("user_id").alias("user_count"),
            (F.avg(gap_micros) / 1e6).alias("avg_gap_seconds"),
            total_or_zero("amount").alias("total_amount"),
        )
    )


def last_positions(located_payments: DataFrame) -> DataFrame:
    """Return each user's latest position by event time, so late data never replaces a newer one."""
    latest = F.max(F.struct(*POSITION)).alias("latest")
    return located_payments.groupBy("user_id").agg(latest).select("user_id", "latest.*")


def location_jumps(
    located_payments: DataFrame,
    known_positions: DataFrame,
    max_gap: timedelta = TRAVEL_TIME,
) -> DataFrame:
    """Return payments within `max_gap` of the user's latest position but at a different location.

    The latest position is taken from the payments that arrived earlier and from `known_positions`,
    the output of `last_positions` as of the start of this batch.
    """
    position = F.struct(*POSITION)
    with_latest = with_earlier(
        mark_hot_keys(located_payments, "user_id"),
        ["user_id"],
        MESSAGE_KEY,
        ID_CHUNKS,
        maxima={"latest": position},
        split_if="is_busy",
    )
    gap_seconds = seconds_between("previous.event_time", "event_time")
    return (
        lookup_join(
            with_latest,
            known_positions.select("user_id", position.alias("known")),
            ["user_id"],
        )
        .withColumn("previous", F.greatest("latest", "known"))
        .filter(F.col("previous.location") != F.col("location"))
        .filter(F.abs(gap_seconds) <= max_gap.total_seconds())
        .select(
            "transaction_id",
            "user_id",
            "location",
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            F.col("previous.location").alias("previous_location"),
            gap_seconds.alias("gap_seconds"),
        )
    )


def travel_episodes(ledger: DataFrame, rule: TravelRule = TravelRule()) -> DataFrame:
    """Merge each user's overlapping or adjacent suspect windows into episodes with payment totals."""
    windows = rule.windows
    episodes = (
        rule.suspect_windows(ledger)
        .groupBy(
            "user_id",
            F.session_window("window_start", to_interval_string(windows.size)),
        )
        .agg(F.count("*").alias("window_count"))
        .select(
            "user_id",
            F.col("session_window.start").alias("episode_start"),
            F.col("session_window.end").alias("episode_end"),
            "window_count",
        )
    )
    episode_slots = F.sequence(
        windows.slot("episode_start"), windows.slot("episode_end") - 1
    )
    return (
        ledger.withColumn("slot", windows.slot("event_time"))
        .join(
            episodes.withColumn("slot", F.explode(episode_slots)), ["user_id", "slot"]
        )
        .groupBy(*episodes.columns)
        .agg(
            F.count("*").alias("tx_count"),
            F.count_distinct("location").alias("location_count"),
            total_or_zero("amount").alias("total_amount"),
        )
    )
