"""Tests for fraud rings and fraud proximity on long chains and large clusters."""

from __future__ import annotations

from itertools import pairwise

from tests.builders import at, make_dataframe, transaction
from tests.compare import assert_same_rows, collect_rows
from txnwatch.operators.rings import fraud_proximity, fraud_rings
from txnwatch.schemas import LEDGER, REVIEWS


def make_linked_payments(*clusters):
    """Build payments that link the users in each cluster, using a distinct amount per cluster."""
    return [
        transaction(f"{user}/{cluster_id}", user, amount=6000 + cluster_id)
        for cluster_id, users in enumerate(clusters)
        for user in users
    ]


def test_long_chain_and_large_cluster_each_form_one_ring(spark):
    chain = [f"chain {index:03}" for index in range(300)]
    cluster = [f"crowd {index:04}" for index in range(2000)]
    unlinked = [
        transaction("twice 1", "alone", amount=9000),
        transaction("twice 2", "alone", amount=9000),
        transaction("next hour", "late", "11:00", amount=6000),
        transaction("elsewhere", "far", amount=6000, location="Y"),
    ]
    rings_df = fraud_rings(
        make_dataframe(
            spark, LEDGER, make_linked_payments(cluster, *pairwise(chain)) + unlinked
        )
    )
    chain_amount = sum(2 * (6000 + cluster_id) for cluster_id in range(1, 300))
    assert sorted(collect_rows(rings_df)) == [
        *((user, chain[0], 300, chain_amount) for user in chain),
        *((user, cluster[0], 2000, 2000 * 6000) for user in cluster),
    ]


def test_proximity_uses_nearest_source_and_breaks_ties_by_lowest_id(spark):
    chain = ["z", *(f"user {index:02}" for index in range(1, 12)), "a"]
    ledger = make_linked_payments(*pairwise(chain), ["no", "source"], ["lone source"])
    fraud_reviews = [
        {
            "review_id": review_id,
            "transaction_id": transaction_id,
            "reviewed_at": at("12:00"),
            "is_fraud": True,
        }
        for review_id, transaction_id in enumerate(["z/0", "a/11", "lone source/13"])
    ]
    distances_df = fraud_proximity(
        make_dataframe(spark, LEDGER, ledger),
        make_dataframe(spark, REVIEWS, fraud_reviews),
    )
    expected = [
        (user, min(index, 12 - index), "z" if index < 6 else "a")
        for index, user in enumerate(chain)
    ]
    assert_same_rows(
        collect_rows(distances_df), [*expected, ("lone source", 0, "lone source")]
    )
