"""Graph analysis of users linked by high-value payments with the same amount, location and hour.

Such a group of payments is a *cluster*. Users are linked through clusters rather than pairwise, so
a cluster of n users takes n rows. Each traversal iteration is materialized to shared storage,
which truncates the query plan and lets the job recover from executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import total
from txnwatch.functions.times import HOUR, period_number
from txnwatch.operators.backtest import latest_verdicts
from txnwatch.operators.graph import connected_components
from txnwatch.operators.rules import HighValueRule
from txnwatch.operators.skew import lookup_join, prefilter_by_keys
from txnwatch.runtime.workspace import IntermediateResults, materialize

_CLUSTER_KEY = ("amount", "location", "hour")


def cluster_members(
    ledger: DataFrame, rule: HighValueRule = HighValueRule()
) -> DataFrame:
    """Return members of multi-user clusters with their `paid` total and the lowest member id."""
    members = (
        ledger.filter(rule.exceeded_by("amount") & F.isnotnull("location"))
        .withColumn("hour", period_number("event_time", HOUR))
        .groupBy(*_CLUSTER_KEY, "user_id")
        .agg(total("amount").alias("paid"))
    )
    multi_user_clusters = (
        members.groupBy(*_CLUSTER_KEY)
        .agg(F.min("user_id").alias("first_user"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    return lookup_join(
        members, multi_user_clusters.drop("users"), _CLUSTER_KEY, "inner"
    )


def fraud_rings(ledger: DataFrame, rule: HighValueRule = HighValueRule()) -> DataFrame:
    """Return each linked user with their ring's id (lowest user id), size and linked amount."""
    members = materialize(cluster_members(ledger, rule))
    components = connected_components(
        members.select("user_id", "first_user").toDF("a", "b")
    )
    users = materialize(
        members.groupBy("user_id")
        .agg(total("paid").alias("paid"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id")
    )
    rings = users.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        total("paid").alias("ring_amount"),
    )
    return lookup_join(users, rings, ["component"], "inner").drop("component", "paid")


def fraud_proximity(
    ledger: DataFrame, reviews: DataFrame, rule: HighValueRule = HighValueRule()
) -> DataFrame:
    """Return each reachable user's hop count to the nearest user with confirmed high-value fraud.

    Runs a multi-source breadth-first search. The graph is undirected, so an iteration can only
    revisit the last two levels and need not read the full visited set. With a small frontier, an
    iteration scans all members but shuffles only the matching ones.
    """
    cluster = F.struct(*_CLUSTER_KEY).alias("cluster")
    members = materialize(cluster_members(ledger, rule).select(cluster, "user_id"))
    sources = (
        ledger.filter(rule.exceeded_by("amount"))
        .join(latest_verdicts(reviews).filter("verdict"), "transaction_id")
        .select(
            "user_id", F.lit(0).alias("hops"), F.col("user_id").alias("source_user_id")
        )
        .distinct()
    )
    nearest_source = F.min("source_user_id").alias("source_user_id")
    levels = IntermediateResults(ledger.sparkSession)
    prev_frontier = frontier = levels.add(sources)
    for hops in count(1):
        if not (size := frontier.count()):
            return levels.all()
        out_edges = prefilter_by_keys(members, frontier, "user_id", size).join(
            frontier, "user_id"
        )
        adjacent_clusters = materialize(
            out_edges.groupBy("cluster").agg(nearest_source)
        )
        next_frontier = (
            prefilter_by_keys(
                members, adjacent_clusters, "cluster", adjacent_clusters.count()
            )
            .join(adjacent_clusters, "cluster")
            .groupBy("user_id")
            .agg(F.lit(hops).alias("hops"), nearest_source)
            .join(frontier.union(prev_frontier), "user_id", "left_anti")
        )
        prev_frontier = frontier
        frontier = levels.add(next_frontier)
