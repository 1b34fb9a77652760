"""Backtest of the travel rule, sweeping window size, slide and minimum location count."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import (
    explode_structs,
    floor_div,
    named_struct,
    sum_or_zero,
)
from txnwatch.functions.times import DAY, MINUTE, period_number
from txnwatch.operators.relational import constant_rows, union_all
from txnwatch.operators.rules import SlidingWindows

SWEPT_WINDOWS = tuple(
    SlidingWindows(size * MINUTE, slide * MINUTE)
    for size, slide in ((5, 5), (10, 10), (10, 5), (20, 5), (30, 10))
)

_WINDOW_PARAM_COLUMNS = ("size_minutes", "slide_minutes")
_SWEEP_PARAM_COLUMNS = (*_WINDOW_PARAM_COLUMNS, "min_locations")


def travel_window_sweep(
    ledger: DataFrame,
    window_configs: Sequence[SlidingWindows] = SWEPT_WINDOWS,
    thresholds: Sequence[int] = (2, 3),
) -> DataFrame:
    """Count what the travel rule would flag for each window config and location count threshold.

    The ledger is read once for the whole parameter grid and pre-aggregated into *cells*, the
    largest time buckets that align with every window boundary. Each user then has at most one row
    per cell and location, regardless of payment volume.
    """
    if min(thresholds) < 2 or any(config.slide % MINUTE for config in window_configs):
        raise ValueError(
            "a sweep takes windows of whole minutes and at least two locations"
        )
    cell_size = (
        math.gcd(*(config.slide // MINUTE for config in window_configs)) * MINUTE
    )
    cells = _cells_near_location_change(
        ledger, cell_size, max(config.size for config in window_configs)
    )
    window_assignments = (
        named_struct(
            **_window_params(config),
            window=floor_div("cell", config.slide // cell_size) - offset,
        )
        for config in window_configs
        for offset in range(config.slot_count)
    )
    suspect_cells = _suspect_cells(
        cells.select("*", explode_structs(window_assignments)), thresholds
    )
    param_grid = (
        named_struct(**_window_params(config), min_locations=threshold)
        for config in window_configs
        for threshold in thresholds
    )
    return (
        union_all([suspect_cells, constant_rows(ledger.sparkSession, param_grid)])
        .groupBy(*_SWEEP_PARAM_COLUMNS)
        .agg(
            sum_or_zero("windows").alias("window_count"),
            sum_or_zero("alerts").alias("alert_count"),
            sum_or_zero("payments").alias("tx_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def _window_params(config: SlidingWindows) -> dict[str, int]:
    return dict(
        zip(_WINDOW_PARAM_COLUMNS, (config.size // MINUTE, config.slide // MINUTE))
    )


def _cells_near_location_change(
    ledger: DataFrame, cell_size: timedelta, max_window_size: timedelta
) -> DataFrame:
    """Count payments per user, cell and location within `max_window_size` of a location change.

    Only these cells can fall in a suspect window, so most cells are pruned. Timelines are
    partitioned by day, so cells near midnight are always kept.
    """
    cell = period_number("event_time", cell_size).alias("cell")
    cells = ledger.groupBy("user_id", cell, "location").agg(
        F.count("*").alias("payments")
    )
    user_day_window = Window.partitionBy("user_id", floor_div("cell", DAY // cell_size))
    previous_location = F.expr("lag(location) IGNORE NULLS").over(
        user_day_window.orderBy("cell", "location")
    )
    max_offset = max_window_size // cell_size - 1
    lookahead_window = user_day_window.orderBy("cell").rangeBetween(
        Window.unboundedPreceding, max_offset
    )
    near_midnight = (
        F.pmod(F.col("cell") + max_offset, DAY // cell_size) < 2 * max_offset
    )
    return (
        cells.withColumn(
            "move", F.when(previous_location != F.col("location"), F.col("cell"))
        )
        .withColumn("move", F.max("move").over(lookahead_window))
        .filter((F.col("move") >= F.col("cell") - max_offset) | near_midnight)
        .drop("move")
    )


def _suspect_cells(windowed_cells: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the cells in suspect windows for each parameter combination.

    Each window is attributed to one of its cells to avoid double counting.
    """
    window = Window.partitionBy("user_id", *_WINDOW_PARAM_COLUMNS, "window")
    by_location = window.orderBy(F.asc_nulls_last("location"))
    location_rank = F.when(F.isnotnull("location"), F.dense_rank().over(by_location))
    return (
        windowed_cells.withColumns(
            {"place": location_rank, "leads": F.row_number().over(by_location) == 1}
        )
        .withColumn("places", F.max("place").over(window))
        .withColumn("min_locations", F.explode(F.lit(list(thresholds))))
        .filter(F.col("places") >= F.col("min_locations"))
        .groupBy("user_id", *_SWEEP_PARAM_COLUMNS, "cell", "location")
        .agg(
            F.count_if("leads").alias("windows"),
            F.sum("payments").alias("alerts"),
            F.max("payments").alias("payments"),
        )
    )
