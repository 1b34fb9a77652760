"""Gaps in fraud screening: split payments, detector outages and alerts pending review."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.money import total, total_where
from txnwatch.functions.times import HOUR, to_utc_date, floor_time, seconds_between
from txnwatch.operators.activity import mean_amount, roll_up
from txnwatch.operators.joins import flagged_transactions, with_alert_counts
from txnwatch.operators.rules import HighValueRule

# The detector's assumed miss rate during an outage, and the bounds on its baseline miss rate.
_OUTAGE_MISS_RATE = 0.95
_BASELINE_MISS_RATE_BOUNDS = 0.01, 0.2

# The likelihood ratio (outage vs. baseline) that must be exceeded to report an outage.
_OUTAGE_ODDS = 10_000


def detect_split_payments(
    activity: DataFrame, rule: HighValueRule = HighValueRule()
) -> DataFrame:
    """Find each user and date whose payments exceed the threshold in total but not individually.

    Positive payments count however small. For ranking, `closeness` is the mean payment divided by
    the threshold: near 1 for a few payments just under it, near 0 for many small purchases.
    `flagged_count` is the number of these payments flagged by any rule.
    """
    below_threshold = activity.filter(
        (F.col("amount") > 0) & ~rule.exceeded_by("amount")
    )
    metric_cols = ("tx_count", "total_amount", "max_amount", "flagged_count")
    closeness = mean_amount() / float(rule.threshold)
    return (
        roll_up(
            below_threshold, "user_id", to_utc_date("event_time").alias("event_date")
        )
        .filter(rule.exceeded_by("total_amount"))
        .select("user_id", "event_date", *metric_cols, closeness.alias("closeness"))
    )


def detector_outages(
    ledger: DataFrame, alerts: DataFrame, rule: HighValueRule = HighValueRule()
) -> DataFrame:
    """Find the hour ranges in which stored high-value payments raised almost no alerts.

    An hour is down if its misses are more likely under the outage miss rate than the baseline.
    Only a healthy hour splits a range, and ranges explainable by chance are dropped. The
    unpartitioned windows process only one row per hour.
    """
    missed = F.col("missed_count")
    alerted = F.col("alerted_count")
    stored_at = F.coalesce("processing_time", "event_time")
    hourly_stats = (
        with_alert_counts(ledger.filter(rule.exceeded_by("amount")), alerts)
        .groupBy(floor_time(stored_at, HOUR).alias("hour"))
        .agg(
            F.count_if(~F.col("by_high_value")).alias("missed_count"),
            F.count_if("by_high_value").alias("alerted_count"),
            total_where(~F.col("by_high_value")).alias("amount"),
        )
    )
    global_window = Window.partitionBy()
    overall_rate = F.sum(missed).over(global_window) / F.sum(missed + alerted).over(
        global_window
    )
    baseline_rate = F.least(
        F.greatest(overall_rate, F.lit(_BASELINE_MISS_RATE_BOUNDS[0])),
        F.lit(_BASELINE_MISS_RATE_BOUNDS[1]),
    )
    log_odds = missed * F.log(_OUTAGE_MISS_RATE / baseline_rate)
    log_odds += alerted * F.log((1 - _OUTAGE_MISS_RATE) / (1 - baseline_rate))
    is_healthy = F.col("log_odds") <= 0
    return (
        hourly_stats.withColumn("log_odds", log_odds)
        .withColumn(
            "hours_up_before", F.count_if(is_healthy).over(Window.orderBy("hour"))
        )
        .filter(~is_healthy)
        .groupBy("hours_up_before")
        .agg(
            F.min("hour").alias("outage_start"),
            (F.max("hour") + F.lit(HOUR)).alias("outage_end"),
            F.sum(missed).alias("missed_count"),
            total("amount").alias("missed_amount"),
            F.sum("log_odds").alias("log_odds"),
        )
        .filter(F.col("log_odds") > math.log(_OUTAGE_ODDS))
        .drop("hours_up_before", "log_odds")
    )


def review_backlog(
    ledger: DataFrame, alerts: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize flagged transactions pending review and mean time to decision, per event date."""
    decisions = (
        reviews.filter(F.isnotnull("is_fraud"))
        .groupBy("transaction_id")
        .agg(F.min("reviewed_at").alias("decided_at"))
    )
    is_pending = F.isnull("decided_at")
    return (
        flagged_transactions(ledger, alerts)
        .join(decisions, "transaction_id", "left")
        .groupBy(to_utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("flagged_count"),
            F.count_if(is_pending).alias("waiting_count"),
            total_where(is_pending).alias("waiting_amount"),
            (F.avg(seconds_between("event_time", "decided_at")) / 3600).alias(
                "hours_to_decision"
            ),
        )
    )
