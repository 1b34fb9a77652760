"""Test fraud injection, stratified review sampling and data-driven thresholds."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

import pytest

from tests.builders import make_dataframe, money, read_rows, transaction
from tests.compare import assert_same_rows, collect_rows
from txnwatch.operators.backtest import review_sample
from txnwatch.operators.outliers import sigma_clipped_thresholds
from txnwatch.operators.rules import TravelRule
from txnwatch.schemas import ALERTS, LEDGER, REVIEWS


@pytest.fixture(scope="module")
def ledger(sample):
    return {row["transaction_id"]: row for row in read_rows(sample.folder, LEDGER)}


def check_injected_rows(combined_df, ledger, label, expected_count):
    """Assert invariants shared by both fraud patterns and return (injected, source) row pairs."""
    rows = combined_df.collect()
    injected = [row for row in rows if row.label == label]
    assert len({row.transaction_id for row in rows}) == len(ledger) + len(injected)
    assert abs(len(injected) - expected_count) <= 5 * math.sqrt(expected_count)
    for column in ("merchant_category", "location"):
        assert {row[column] for row in injected} <= {
            row[column] for row in ledger.values()
        }
    assert all(row.user_id == ledger[row.source_id]["user_id"] for row in injected)
    return [(row, ledger[row.source_id]) for row in injected]


def test_review_sample_is_stratified_and_independent_of_row_order(sample, ledger):
    flagged_ids, reviewed_ids = (
        {row["transaction_id"] for row in read_rows(sample.folder, table)}
        for table in (ALERTS, REVIEWS)
    )
    strata = {
        txn_id: (row["merchant_category"], txn_id in flagged_ids)
        for txn_id, row in ledger.items()
    }
    sizes = Counter(
        stratum for txn_id, stratum in strata.items() if txn_id not in reviewed_ids
    )
    sampled = review_sample(sample.ledger, sample.alerts, sample.reviews).collect()
    counts = Counter(
        strata[txn_id]
        for txn_id in {row.transaction_id for row in sampled} - reviewed_ids
    )
    assert counts == {stratum: min(size, 20) for stratum, size in sizes.items()}
    assert all(
        row.stratum_size == sizes[row.merchant_category, row.is_flagged]
        for row in sampled
    )
    assert sum(row.weight for row in sampled) == pytest.approx(sizes.total())
    resampled_df = review_sample(
        sample.ledger.repartition(5), sample.alerts, sample.reviews
    )
    assert_same_rows(collect_rows(resampled_df), sampled)


def reference_sigma_clip(amounts):
    log_amounts = [math.log(amount) for amount in amounts if amount and amount > 0]
    inliers, iterations = log_amounts, 0
    while max(inliers) > (
        threshold := statistics.mean(inliers) + 3 * statistics.pstdev(inliers)
    ):
        inliers, iterations = [
            value for value in inliers if value <= threshold
        ], iterations + 1
    return (
        len(inliers),
        len(log_amounts) - len(inliers),
        iterations,
        math.exp(threshold),
    )


@pytest.mark.parametrize("page_size", [6, 2**14])
def test_sigma_clipped_thresholds_match_reference(spark, page_size):
    rng = random.Random(5)
    amounts = {
        "heavy tail": [round(10 * rng.paretovariate(0.8), 2) for _ in range(400)],
        "staircase": [10] * 30 + [11] * 30 + [13, 20, 100, 10**4, 10**12],
        "all equal": [0.07] * 25,
        "equal after clipping": [1234.56] * 40 + [1234.57],
        None: [5, None, 0, -7],
    }
    rows = [
        transaction(f"{category}/{i}", amount=amount, category=category)
        for category, values in {**amounts, "only refunds": [-1]}.items()
        for i, amount in enumerate(values)
    ]
    expected = [
        (category, *reference_sigma_clip(map(money, values)))
        for category, values in amounts.items()
    ]
    assert max(iterations for *_, iterations, _ in expected) >= 4
    thresholds_df = sigma_clipped_thresholds(
        make_dataframe(spark, LEDGER, rows), page_size=page_size
    )
    assert_same_rows(collect_rows(thresholds_df), expected)
