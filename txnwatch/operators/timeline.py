"""Transaction volume and fraud by event time, computed from an activity table (see `activity`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.money import amount_or_zero, percent, total_or_zero
from txnwatch.functions.times import HOUR, to_utc_date, period_number, period_start
from txnwatch.operators.activity import (
    CATEGORY,
    HOUR_OF_DAY,
    labelled_count,
    roll_up,
    roll_up_fraud,
)
from txnwatch.operators.relational import union_all
from txnwatch.operators.skew import repartition_by_key

# Maps each of the cube's grouping flags to its dimension column.
_CUBE_FLAGS = {
    "by_category": CATEGORY,
    "by_location": "location",
    "by_date": "event_date",
}

# A task counting the cube's distinct users holds up to eight entries per transaction in memory.
_CUBE_ROWS_PER_TASK = 100_000


def hourly_pattern(activity: DataFrame) -> DataFrame:
    """Count transactions (once per alert) and typed alerts by UTC hour of day, across all dates."""
    counts = (
        labelled_count().alias("tx_count"),
        F.col("typed_count").alias("fraud_count"),
    )
    return (
        roll_up(activity, HOUR_OF_DAY).select(HOUR_OF_DAY, *counts).orderBy(HOUR_OF_DAY)
    )


def fraud_timeseries(activity: DataFrame) -> DataFrame:
    """Count typed alerts by the calendar hour of their payment, filling gaps with zeros.

    Each hour with alerts is exploded into the hours up to the next one. The unpartitioned window
    that finds the next hour processes only one row per hour, regardless of ledger size.
    """
    hourly = roll_up_fraud(
        activity, period_number("event_time", HOUR).alias("alerted_hour")
    )
    next_alerted_hour = F.lead("alerted_hour").over(Window.orderBy("alerted_hour"))
    alert_count = F.when(
        F.col("hour") == F.col("alerted_hour"), F.col("typed_count")
    ).otherwise(0)
    return (
        hourly.filter(F.col("typed_count") > 0)
        .withColumn("until", F.coalesce(next_alerted_hour - 1, "alerted_hour"))
        .withColumn("hour", F.explode(F.sequence("alerted_hour", "until")))
        .select(
            period_start("hour", HOUR).alias("hour_start"),
            alert_count.alias("alert_count"),
        )
    )


def daily_fraud_trend(activity: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return daily totals and trailing seven-day rates by category over the ledger's date range."""
    active_days = roll_up(
        activity, CATEGORY, to_utc_date("event_time").alias("active_date")
    )
    is_active = F.col("event_date") == F.col("active_date")
    daily = _fill_date_gaps(active_days, ledger).select(
        CATEGORY,
        "event_date",
        F.when(is_active, F.col("tx_count")).otherwise(0).alias("tx_count"),
        F.when(is_active, F.col("flagged_count")).otherwise(0).alias("flagged_count"),
        amount_or_zero(F.when(is_active, F.col("flagged_amount"))).alias(
            "flagged_amount"
        ),
    )
    window_7d = Window.partitionBy(CATEGORY).orderBy("event_date").rowsBetween(-6, 0)
    rate = percent(
        F.sum("flagged_count").over(window_7d), F.sum("tx_count").over(window_7d)
    )
    return daily.withColumn("flagged_percent_7d", rate)


def _fill_date_gaps(active_days: DataFrame, ledger: DataFrame) -> DataFrame:
    """Explode each row into one row per `event_date` up to the category's next `active_date`.

    Each category's first and last rows are extended to cover the ledger's full date range.
    """
    bounds = (
        to_utc_date(F.min("event_time")).alias("first"),
        to_utc_date(F.max("event_time")).alias("last"),
    )
    date_window = Window.partitionBy(CATEGORY).orderBy("active_date")
    is_first = F.row_number().over(date_window) == 1
    range_cols = {
        "since": F.when(is_first, F.col("span.first")).otherwise(F.col("active_date")),
        "until": F.coalesce(
            F.date_sub(F.lead("active_date").over(date_window), 1), "span.last"
        ),
    }
    return (
        active_days.withColumn("span", ledger.agg(F.struct(*bounds)).scalar())
        .withColumns(range_cols)
        .withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.datediff("until", "since")))
        )
        .withColumn("event_date", F.date_add("since", "day"))
    )


def fraud_cube(activity: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build a cube of volume and fraud metrics by category, location and date, with subtotals.

    The `by_*` flags distinguish subtotals from real nulls. Sums are rolled up from the finest
    grain. Distinct user counts are not additive, so rows are repartitioned by user and date (null
    for date subtotals) and expanded into four grouping sets within each task, which avoids
    shuffling four copies. The task count scales with the ledger, keeping memory per task bounded.
    """
    dimensions = [CATEGORY, "location", to_utc_date("event_time").alias("event_date")]
    group_cols = [*_CUBE_FLAGS, *_CUBE_FLAGS.values()]
    user_cells = _expand_grouping_sets(
        ledger.select("user_id", *dimensions), "by_date"
    ).distinct()
    repartitioned = repartition_by_key(
        user_cells, ["user_id", "event_date"], ledger.count(), _CUBE_ROWS_PER_TASK
    )
    distinct_users = _expand_grouping_sets(
        repartitioned, "by_category", "by_location"
    ).distinct()
    user_counts = distinct_users.groupBy(*group_cols).count()
    sums = _expand_grouping_sets(roll_up(activity, *dimensions), *_CUBE_FLAGS)
    return (
        union_all([sums, user_counts])
        .groupBy(*group_cols)
        .agg(
            F.sum("tx_count").alias("tx_count"),
            total_or_zero("total_amount").alias("total_amount"),
            F.sum("count").alias("user_count"),
            F.sum("flagged_count").alias("flagged_count"),
            total_or_zero("flagged_amount").alias("flagged_amount"),
        )
    )


def _expand_grouping_sets(df: DataFrame, *flags: str) -> DataFrame:
    """Emit each row once per subset of the flags' dimensions, setting the excluded ones to null."""

    def mask_dimension(flag: str) -> Column:
        return F.when(F.col(flag), F.col(_CUBE_FLAGS[flag]))

    for flag in flags:
        df = df.withColumn(flag, F.explode(F.lit([True, False])))
    return df.withColumns({_CUBE_FLAGS[flag]: mask_dimension(flag) for flag in flags})
