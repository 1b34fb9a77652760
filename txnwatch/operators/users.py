"""Per-user fraud rankings and behaviour profiles.

The ledger can be heavily skewed towards one account, so no step collects all of a user's rows in
a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import desc_with_tie_breakers
from txnwatch.functions.money import total_or_zero, to_cents
from txnwatch.operators.activity import CATEGORY, FLAGGED_USER, roll_up_fraud
from txnwatch.operators.relational import top_n
from txnwatch.operators.running import CENT_CHUNKS, with_earlier
from txnwatch.runtime.workspace import materialize


def repeat_offenders(activity: DataFrame, min_flagged: int = 2) -> DataFrame:
    """Return users with at least `min_flagged` flagged transactions.

    The user ID comes from the ledger, not from the alert.
    """
    return (
        roll_up_fraud(activity, FLAGGED_USER, CATEGORY)
        .groupBy(F.col(FLAGGED_USER).alias("user_id"))
        .agg(
            F.sum("flagged_count").alias("fraud_count"),
            F.sum("alert_amount").alias("total_fraud_amount"),
            F.count(CATEGORY).alias("categories_affected"),
        )
        .filter(F.col("fraud_count") >= min_flagged)
    )


def high_risk_users(
    activity: DataFrame, min_flagged: int = 2, limit: int = 10
) -> DataFrame:
    """Return the top `limit` repeat offenders, ranked by flagged transaction count."""
    offenders = repeat_offenders(activity, min_flagged)
    ranked = top_n(offenders, desc_with_tie_breakers("fraud_count", "user_id"), limit)
    return ranked.select("user_id", "place", *offenders.columns[1:])


def user_locations(ledger: DataFrame) -> DataFrame:
    """Return each user's distinct location count, most frequent location and row counts.

    Rows with a null location are ignored.
    """
    location_counts = (
        ledger.filter(F.isnotnull("location")).groupBy("user_id", "location").count()
    )
    return location_counts.groupBy("user_id").agg(
        F.count("*").alias("location_count"),
        F.min_by("location", F.struct(-F.col("count"), "location")).alias(
            "home_location"
        ),
        F.max("count").alias("home_count"),
        F.sum("count").alias("located_count"),
    )


def median_amounts(ledger: DataFrame) -> DataFrame:
    """Compute the exact `median_amount` for each user with a non-null amount.

    Spark's `median` holds all values of a group in one task, so this uses a cumulative count
    instead. The count starts at minus half the user's payment count and increases by the frequency
    of each distinct amount. The middle amounts are those at which it reaches or leaves zero.
    """
    amount_counts = (
        ledger.filter(F.isnotnull("amount"))
        .groupBy("user_id", to_cents("amount").alias("cents"))
        .agg(F.count("*").alias("copies"))
    )
    initial_offsets = amount_counts.groupBy("user_id").agg(
        (F.min("cents") - 1).alias("cents"), (-F.sum("copies") / 2).alias("copies")
    )
    cumulative_counts = with_earlier(
        initial_offsets.unionByName(amount_counts),
        ["user_id"],
        ["cents"],
        CENT_CHUNKS,
        sums={"balance": "copies"},
    )
    return (
        cumulative_counts.filter("balance <= 0 AND balance + copies >= 0")
        .groupBy("user_id")
        .agg((F.avg("cents") / 100).alias("median_amount"))
    )


def user_risk_profile(activity: DataFrame, ledger: DataFrame) -> DataFrame:
    """Profile each user's volume, first and last payment, median amount, home location and alerts."""
    user_stats = materialize(
        activity.groupBy("user_id").agg(
            F.sum("tx_count").alias("tx_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.sum("flagged_count").alias("flagged_count"),
            total_or_zero("flagged_amount").alias("flagged_amount"),
        )
    )
    return (
        _with_risk_rank(user_stats)
        .join(median_amounts(ledger), "user_id", "left")
        .join(user_locations(ledger), "user_id", "left")
        .fillna(0, "location_count")
        .select(
            "user_id",
            "tx_count",
            "first_seen",
            "last_seen",
            "median_amount",
            "location_count",
            "home_location",
            "flagged_count",
            "flagged_amount",
            "risk_rank",
        )
    )


def _with_risk_rank(user_stats: DataFrame) -> DataFrame:
    """Rank users by `flagged_count` from the number of users per count, avoiding a global sort.

    A ledger of n rows has at most sqrt(2n) + 1 distinct counts, which bounds the size of both the
    unpartitioned window and the broadcast.
    """
    higher_counts_window = Window.orderBy(F.desc("flagged_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0)) + 1
    user_counts = user_stats.groupBy("flagged_count").count()
    ranks = user_counts.select("flagged_count", rank.alias("risk_rank"))
    return user_stats.join(F.broadcast(ranks), "flagged_count")
