"""Test that approximate results match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from tests.builders import read_rows
from tests.compare import collect_rows
from txnwatch.functions.times import DAY
from txnwatch.operators import sketches
from txnwatch.operators.messages import valid_payments
from txnwatch.plans import estimates, streams
from txnwatch.schemas import ALERTS, LEDGER


def assert_quantiles(values, approx_quantiles):
    """Assert that each estimate occurs in `values` and has a rank error of at most 0.1%."""
    values = sorted(values)
    for probability, estimate in approx_quantiles.items():
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (probability + 0.001) * len(values) + 1
        assert upper_rank >= (probability - 0.001) * len(values) - 1


def test_active_user_estimates_are_within_five_percent(sample):
    users = defaultdict(list)
    for row in read_rows(sample.folder, LEDGER):
        users[row["event_time"].date(), row["merchant_category"]].append(row["user_id"])
    estimate_rows = collect_rows(
        estimates.approx_active_users(sample.spark, sample.folder)
    )
    assert len(estimate_rows) == len(users)
    for date, category, count, daily, weekly in estimate_rows:
        assert count == len(users[date, category])
        for days, estimate in ((1, daily), (7, weekly)):
            exact = len(
                set().union(*(users[date - lag * DAY, category] for lag in range(days)))
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_daily_sketches_merge_across_dates(sample):
    exact = len({row["user_id"] for row in read_rows(sample.folder, LEDGER)})
    [estimate] = (
        sketches.daily_user_sketches(sample.ledger)
        .agg(sketches.estimated_users())
        .first()
    )
    assert abs(estimate - exact) <= 0.05 * exact


def test_amount_quantiles_for_small_edge_case_groups(awkward):
    amounts = defaultdict(list)
    for row in read_rows(awkward.folder, LEDGER):
        if row["amount"] is not None:
            amounts[row["merchant_category"], row["location"]].append(row["amount"])
    groups = sketches.amount_quantiles(awkward.ledger).collect()
    assert len(groups) == len(amounts)
    for group in groups:
        values = amounts[group.merchant_category, group.location]
        assert group.amount_count == len(values)
        assert group.above_count == sum(value > 5000 for value in values)
        assert_quantiles(values, {0.5: group.p50, 0.9: group.p90, 0.99: group.p99})


def test_amount_quantiles_for_group_exceeding_sketch_capacity(spark):
    amounts_df = spark.range(-1000, 300_000, numPartitions=7).selectExpr(
        "'Gas' AS merchant_category",
        "'X' AS location",
        "CAST(id AS decimal(18,2)) AS amount",
    )
    group = sketches.amount_quantiles(amounts_df).first()
    assert_quantiles(
        range(-1000, 300_000), {0.5: group.p50, 0.9: group.p90, 0.99: group.p99}
    )


def test_latency_percentiles(sample):
    ledger = {row["transaction_id"]: row for row in read_rows(sample.folder, LEDGER)}
    stage_completions = [
        ("processing", row, row["processing_time"]) for row in ledger.values()
    ] + [
        (
            alert["fraud_type"],
            ledger.get(alert["transaction_id"]),
            alert["detection_time"],
        )
        for alert in read_rows(sample.folder, ALERTS)
        if alert["fraud_type"] in ("HIGH_VALUE", "IMPOSSIBLE_TRAVEL")
    ]
    latencies = defaultdict(list)
    for stage, row, end_time in filter(all, stage_completions):
        latencies[stage, row["event_time"].date()].append(
            (end_time - row["event_time"]).total_seconds()
        )
    groups = sketches.latency_percentiles(sample.ledger, sample.alerts).collect()
    assert len(groups) == len(latencies)
    for group in groups:
        values, target_seconds = latencies[group[:2]], (
            1 if group.stage == "processing" else 2
        )
        assert group.latency_count == len(values)
        assert group.slow_count == sum(value >= target_seconds for value in values)
        assert_quantiles(values, {0.5: group.p50, 0.95: group.p95, 0.99: group.p99})


def test_id_filter_has_no_false_negatives_and_few_false_positives(sample):
    stored_ids = {row["transaction_id"] for row in read_rows(sample.folder, LEDGER)}
    rows = estimates.approx_known_ids(sample.spark, sample.folder).collect()
    stored_id_flags = [
        row.maybe_stored for row in rows if row.transaction_id in stored_ids
    ]
    new_id_flags = [
        row.maybe_stored for row in rows if row.transaction_id not in stored_ids
    ]
    assert stored_id_flags and all(stored_id_flags)
    assert sum(new_id_flags) <= 0.02 * len(new_id_flags)
    assert (
        sum(row.message_count for row in rows)
        == valid_payments(sample.messages).count()
    )


def test_finds_all_heavy_hitters_and_excludes_infrequent_users(large_sample):
    counts_df = (
        valid_payments(large_sample.messages).groupBy("user_id").agg(F.count("*"))
    )
    exact_counts = dict(collect_rows(counts_df))
    total = sum(exact_counts.values())
    estimate_rows = streams.approx_heavy_users(
        large_sample.spark, large_sample.folder
    ).collect()
    heavy_hitters = {
        user for user, count in exact_counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.user_id for row in estimate_rows}
    for user, estimate, reported_total in estimate_rows:
        assert reported_total == total
        assert abs(estimate - exact_counts[user]) <= 0.001 * total <= exact_counts[user]
