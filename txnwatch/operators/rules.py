"""Fraud detection rules, shared by batch jobs and streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import ColumnOrName, as_column, floor_div, named_struct
from txnwatch.functions.json_text import to_json_object
from txnwatch.functions.times import (
    DAY,
    MINUTE,
    TIMESTAMP_TYPE,
    period_number,
    period_start,
    to_interval_string,
    utc_now,
)
from txnwatch.operators.messages import wire_fields
from txnwatch.operators.relational import union_all
from txnwatch.operators.skew import lookup_join, split_hot_keys, repartition_by_key

HIGH_VALUE = "HIGH_VALUE"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"

# Payments from two different locations within this interval count as impossible travel.
TRAVEL_TIME = 10 * MINUTE

_PAYMENTS_PER_TASK = 500_000


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive event-time windows of length `size`, starting every `slide` from midnight.

    A *slot* is the interval between consecutive window starts. All timestamps in a slot fall in the
    same windows, so rows are joined to windows by slot instead of being exploded per window.
    """

    size: timedelta = TRAVEL_TIME
    slide: timedelta = 5 * MINUTE

    def __post_init__(self) -> None:
        if (
            not timedelta(0) < self.slide <= self.size
            or self.size % self.slide
            or DAY % self.slide
        ):
            raise ValueError(
                "the slide must be positive and divide both the size and a day"
            )

    @property
    def slot_count(self) -> int:
        """The number of slots per window, which equals the number of windows covering a slot."""
        return self.size // self.slide

    def over(self, time_col: ColumnOrName) -> Column:
        """Return a `window` grouping column with the `start` and `end` of each matching window."""
        return F.window(
            time_col, to_interval_string(self.size), to_interval_string(self.slide)
        )

    def slot(self, time_col: ColumnOrName) -> Column:
        """Return the timestamp's slot number."""
        return period_number(time_col, self.slide)

    def each_slot(self, window_start: ColumnOrName) -> Column:
        """Explode a window into one row per slot."""
        first_slot = self.slot(window_start)
        return F.explode(F.sequence(first_slot, first_slot + (self.slot_count - 1)))


class Rule(Protocol):
    """Interface for the rules applied by `detect_fraud`."""

    def alerts(self, payments: DataFrame, now: Column) -> DataFrame:
        """Return one row per alert: the payment columns, `fraud_type`, `window_start`,
        `detection_time` (set to `now`) and the JSON evidence in `details`."""


@dataclass(frozen=True)
class HighValueRule:
    """Flags a payment whose unrounded amount is strictly above the threshold."""

    threshold: int | Decimal = 5000

    def exceeded_by(self, amount: ColumnOrName) -> Column:
        """Return whether the amount exceeds the threshold, or null for a null amount."""
        return as_column(amount) > F.lit(self.threshold)

    def flagged(self, payments: DataFrame) -> DataFrame:
        """Return the payments above the threshold."""
        return payments.filter(self.exceeded_by("wire_amount"))

    def alerts(self, payments: DataFrame, now: Column) -> DataFrame:
        """Return one alert per flagged payment, with the full message in `details`."""
        alert_cols = {
            "fraud_type": F.lit(HIGH_VALUE),
            "window_start": F.lit(None).cast(TIMESTAMP_TYPE),
            "detection_time": now,
        }
        details = to_json_object(
            *wire_fields(),
            "event_time",
            "processing_time",
            "fraud_type",
            "detection_time",
        )
        # Spark serializes an amount that overflows a double as a string; keep it a JSON number.
        details = F.replace(
            details, F.lit('"amount":"Infinity"'), F.lit('"amount":1e999')
        )
        return (
            self.flagged(payments)
            .withColumns(alert_cols)
            .withColumn("details", details)
        )


@dataclass(frozen=True)
class TravelRule:
    """Flags all of a user's payments in a window where they paid from multiple locations."""

    windows: SlidingWindows = SlidingWindows()
    min_locations: int = 2

    def __post_init__(self) -> None:
        if self.min_locations < 2:
            raise ValueError("travel takes at least two locations")

    def suspect_windows(self, payments: DataFrame) -> DataFrame:
        """Return `user_id`, `window_start` and the sorted `locations` of each suspect window."""
        return self._suspects(self._in_each_window(self._moves(payments)))

    def in_suspect_windows(self, payments: DataFrame) -> DataFrame:
        """Join each payment to every suspect window that contains it."""
        return self._join_by_slot(payments, self.suspect_windows(payments))

    def with_suspicion(self, df: DataFrame, payments: DataFrame) -> DataFrame:
        """Add `is_suspect`: whether a row's user and time match a suspect window in `payments`."""
        suspect_slots = (
            self.suspect_windows(payments)
            .select("user_id", self.windows.each_slot("window_start").alias("_slot"))
            .distinct()
            .withColumn("is_suspect", F.lit(True))
        )
        slotted = df.withColumn("_slot", self.windows.slot("event_time"))
        joined = lookup_join(slotted, suspect_slots, ["user_id", "_slot"])
        return joined.drop("_slot").fillna(False, "is_suspect")

    def alerts(self, payments: DataFrame, now: Column) -> DataFrame:
        """Return one alert per payment and suspect window, including payments with no location."""
        return self._join_by_slot(
            payments, self._raise(self.suspect_windows(payments), now)
        )

    def bare_alerts(self, payments: DataFrame, now: Column) -> DataFrame:
        """Like `alerts`, but keep only each payment's ids. Suited to input that is cheap to rescan.

        A regular user's payments are shuffled once and all their windows are evaluated in one task.
        Hot users' payments are joined to their windows instead, which spreads them across tasks.
        """
        events = payments.select("transaction_id", "user_id", "event_time", "location")
        regular, hot = split_hot_keys(events, "user_id")
        slotted = regular.withColumn("slot", self.windows.slot("event_time")).drop(
            "event_time"
        )
        repartitioned = repartition_by_key(
            slotted, ["user_id"], events.count(), _PAYMENTS_PER_TASK
        )
        locations = F.collect_set("location").over(
            Window.partitionBy("user_id", "window_start")
        )
        suspects = (
            self._in_each_window(repartitioned)
            .withColumn("locations", F.sort_array(locations))
            .filter(F.size("locations") >= self.min_locations)
        )
        regular_alerts = self._raise(suspects, now, "transaction_id")
        return regular_alerts.union(
            self.alerts(hot, now).select(regular_alerts.columns)
        )

    def alerts_in_windows(self, windowed_payments: DataFrame, now: Column) -> DataFrame:
        """Like `alerts`, for rows of complete windows that already have a `window_start`."""
        window_alerts = self._raise(self._suspects(windowed_payments), now)
        return lookup_join(
            windowed_payments, window_alerts, ["user_id", "window_start"], "inner"
        )

    def _moves(self, payments: DataFrame) -> DataFrame:
        """Return (user, slot, location) rows adjacent to a location change within a window.

        Every location in a suspect window has such a row there, so this subset is enough to
        evaluate all windows. Rows are deduplicated before sorting and partitioned by day, which
        bounds partition size even for hot users. Because of that split, all rows in a window that
        spans midnight are kept.
        """
        slots_per_day = DAY // self.windows.slide
        overlap = self.windows.slot_count - 1
        day = floor_div("slot", slots_per_day)
        user_day_window = Window.partitionBy("user_id", day).orderBy("slot", "location")
        spans_midnight = F.pmod(F.col("slot") + overlap, slots_per_day) < 2 * overlap

        def has_moved(offset_fn: Callable[[str], Column]) -> Column:
            slot_distance = F.abs(
                offset_fn("slot").over(user_day_window) - F.col("slot")
            )
            location_changed = offset_fn("location").over(user_day_window) != F.col(
                "location"
            )
            return location_changed & (slot_distance < self.windows.slot_count)

        return (
            payments.filter(F.isnotnull("location"))
            .select(
                "user_id", self.windows.slot("event_time").alias("slot"), "location"
            )
            .distinct()
            .withColumn(
                "is_move", has_moved(F.lag) | has_moved(F.lead) | spans_midnight
            )
            .filter("is_move")
        )

    def _in_each_window(self, slotted: DataFrame) -> DataFrame:
        """Explode each row into one row per window covering its `slot`, adding `window_start`."""
        slot = F.col("slot")
        first_slots = F.sequence(slot - (self.windows.slot_count - 1), slot)
        exploded = slotted.withColumn("first_slot", F.explode(first_slots))
        return exploded.withColumn(
            "window_start", period_start("first_slot", self.windows.slide)
        )

    def _suspects(self, windowed_payments: DataFrame) -> DataFrame:
        return (
            windowed_payments.groupBy("user_id", "window_start")
            .agg(F.sort_array(F.collect_set("location")).alias("locations"))
            .filter(F.size("locations") >= self.min_locations)
        )

    def _raise(
        self, suspects: DataFrame, now: Column, *passthrough_cols: str
    ) -> DataFrame:
        start = F.col("window_start")
        bounds = named_struct(start=start, end=start + F.lit(self.windows.size))
        return suspects.select(
            *passthrough_cols,
            "user_id",
            F.lit(IMPOSSIBLE_TRAVEL).alias("fraud_type"),
            "window_start",
            now.alias("detection_time"),
            to_json_object(bounds.alias("window"), "locations").alias("details"),
        )

    def _join_by_slot(self, payments: DataFrame, windows: DataFrame) -> DataFrame:
        slotted = payments.withColumn("_slot", self.windows.slot("event_time"))
        window_slots = windows.withColumn(
            "_slot", self.windows.each_slot("window_start")
        )
        return lookup_join(slotted, window_slots, ["user_id", "_slot"], "inner").drop(
            "_slot"
        )


DEFAULT_RULES = (HighValueRule(), TravelRule())


def detect_fraud(
    payments: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    now: Column | None = None,
) -> DataFrame:
    """Union the alerts of all rules without deduplicating, so a payment can have several."""
    now = utc_now() if now is None else now
    return union_all(rule.alerts(payments, now) for rule in rules)


def travel_windows(payments: DataFrame, rule: TravelRule = TravelRule()) -> DataFrame:
    """Return each suspect window with its locations, transaction ids and latest `received_at`.

    Ids are collected only for windows already known to be suspect, so no list is built for a hot
    user who stays in one location.
    """
    return (
        rule.in_suspect_windows(payments)
        .groupBy("user_id", "window_start")
        .agg(
            (F.col("window_start") + F.lit(rule.windows.size)).alias("window_end"),
            F.sort_array(F.collect_set("location")).alias("locations"),
            F.sort_array(F.collect_list("transaction_id")).alias("transaction_ids"),
            F.max("received_at").alias("last_received"),
        )
    )
