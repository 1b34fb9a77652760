"""The impossible-travel rule evaluated on exact time differences instead of fixed windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import floor_div
from txnwatch.functions.times import to_epoch_micros, duration_micros
from txnwatch.operators.rules import TRAVEL_TIME, SlidingWindows
from txnwatch.operators.skew import lookup_join, split_hot_keys


def travel_conflicts(
    ledger: DataFrame,
    max_gap: timedelta = TRAVEL_TIME,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Find transactions whose user paid from another location at most `max_gap` before or after.

    Returns the number of conflicting payments, the time to the nearest one, and whether any of
    them shares one of the fixed `windows` with the transaction. Avoids a pairwise self-join.
    """
    max_gap_micros = duration_micros(max_gap)
    slide_micros = duration_micros(windows.slide)
    event_micros = F.col("at")
    payments = ledger.filter(F.isnotnull("location")).select(
        "transaction_id",
        "user_id",
        "location",
        to_epoch_micros("event_time").alias("at"),
    )
    regular_rows, hot_key_rows = split_hot_keys(payments, "user_id")
    regular_conflicts = _find_conflicts(
        regular_rows.withColumn("payments", F.lit(1)), ["user_id"], max_gap_micros
    )

    def shares_window(time_col: str) -> Column:
        slots_apart = F.abs(
            floor_div(event_micros, slide_micros) - floor_div(time_col, slide_micros)
        )
        in_same_window = (F.abs(event_micros - F.col(time_col)) <= max_gap_micros) & (
            slots_apart < windows.slot_count
        )
        return F.coalesce(in_same_window, F.lit(False))

    return regular_conflicts.unionByName(
        _find_conflicts_bucketed(hot_key_rows, max_gap_micros)
    ).select(
        "transaction_id",
        "user_id",
        "conflict_count",
        (F.col("nearest") / 1e6).alias("nearest_seconds"),
        (shares_window("before") | shares_window("after")).alias("caught_by_windows"),
    )


def _find_conflicts_bucketed(payments: DataFrame, max_gap_micros: int) -> DataFrame:
    """Run `_find_conflicts` for hot-key users, partitioned into `max_gap_micros` time buckets.

    Rows are replicated to both adjacent buckets, since a conflict is at most one bucket away.
    """
    event_keys = ["user_id", "location", "at"]
    bucket = floor_div("at", max_gap_micros)
    replicated = (
        payments.groupBy(*event_keys)
        .agg(F.count("*").alias("payments"))
        .withColumn("span", F.explode(F.sequence(bucket - 1, bucket + 1)))
    )
    conflicts = _find_conflicts(replicated, ["user_id", "span"], max_gap_micros).filter(
        F.col("span") == bucket
    )
    return lookup_join(payments, conflicts.drop("span"), event_keys, "inner")


def _find_conflicts(
    events: DataFrame, keys: list[str], max_gap_micros: int
) -> DataFrame:
    """Return conflicting events with `conflict_count` and the nearest times at other locations.

    The count is all payments within `max_gap_micros` minus those at the same location. Events
    without a conflict would add equally to both terms, so they are filtered out before counting.
    """

    def count_in_range(*partition_cols: str) -> Column:
        def cumulative_count(offset: int) -> Column:
            frame = window.rangeBetween(Window.unboundedPreceding, offset)
            return F.coalesce(F.sum("payments").over(frame), F.lit(0))

        window = Window.partitionBy(*partition_cols).orderBy("at")
        return cumulative_count(max_gap_micros) - cumulative_count(-max_gap_micros - 1)

    return (
        _with_other_location_times(events, keys)
        .withColumn("nearest", F.expr("least(at - before, after - at)"))
        .filter(F.col("nearest") <= max_gap_micros)
        .withColumn(
            "conflict_count", count_in_range(*keys) - count_in_range(*keys, "location")
        )
    )


def _with_other_location_times(events: DataFrame, keys: list[str]) -> DataFrame:
    """Add `before` and `after`: the previous and next event times at a different location."""
    window = Window.partitionBy(*keys).orderBy("at", "location")
    prev_location_differs = F.lag("location").over(window) != F.col("location")
    next_location_differs = F.lead("location").over(window) != F.col("location")
    # Set the times at the boundaries of each same-location run, then forward- and backward-fill.
    boundary_times = {
        "before": F.when(prev_location_differs, F.lag("at").over(window)),
        "after": F.when(next_location_differs, F.lead("at").over(window)),
    }
    filled_times = {
        "before": F.coalesce("before", F.expr("lag(before) IGNORE NULLS").over(window)),
        "after": F.coalesce("after", F.expr("lead(after) IGNORE NULLS").over(window)),
    }
    return events.withColumns(boundary_times).withColumns(filled_times)
