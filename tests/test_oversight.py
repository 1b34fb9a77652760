"""Tests for split payments, detector outages and drift against hand-calculated values."""

from __future__ import annotations

import math

import pytest

from tests.builders import (
    make_alert,
    at,
    make_dataframe,
    messages,
    payload,
    transaction,
)
from tests.compare import assert_same_rows, collect_rows
from txnwatch.functions.times import HOUR
from txnwatch.operators.activity import activity
from txnwatch.operators.drift import traffic_drift
from txnwatch.operators.messages import valid_payments
from txnwatch.operators.oversight import detector_outages, detect_split_payments
from txnwatch.schemas import ALERTS, LEDGER, MESSAGES


def test_detects_split_payments_regardless_of_part_size(spark):
    amounts_by_user = {
        "many": [999] * 20,
        "two": [4900, 900, -700],
        "even": [2500] * 2,
        "open": [6000, 10],
    }
    rows = [
        transaction(f"{user}{index}", user, amount=amount)
        for user, amounts in amounts_by_user.items()
        for index, amount in enumerate(amounts)
    ]
    splits_df = detect_split_payments(
        activity(make_dataframe(spark, LEDGER, rows), make_dataframe(spark, ALERTS, []))
    )
    actual = collect_rows(splits_df, "user_id", "tx_count", "total_amount", "closeness")
    assert_same_rows(actual, [("many", 20, 19980, 0.1998), ("two", 2, 5800, 0.58)])


def test_outage_detection_ignores_late_alerts_and_isolated_misses(spark):
    def make_high_value(transaction_id, event_time, processing_time=None):
        return {
            **transaction(transaction_id, time=event_time, amount=6000),
            "processing_time": at(processing_time or event_time),
        }

    missed = [
        make_high_value(str(n), at("10:00") + n % 2 * HOUR) for n in range(500)
    ] + [make_high_value("s", "15:00")]
    detected = [
        make_high_value("late", "10:30", "13:00"),
        make_high_value("lucky", "11:30"),
        make_high_value("after", "16:00"),
    ]
    alerts = [
        make_alert(alert_id, row["transaction_id"])
        for alert_id, row in enumerate(detected)
    ]
    outages_df = detector_outages(
        make_dataframe(spark, LEDGER, missed + detected),
        make_dataframe(spark, ALERTS, alerts),
    )
    assert collect_rows(outages_df) == [(at("10:00"), at("12:00"), 500, 3_000_000)]


def test_sample_has_two_outages(large_sample):
    outages_df = detector_outages(large_sample.ledger, large_sample.alerts)
    first, second = sorted(collect_rows(outages_df, "outage_start", "outage_end"))
    assert first[0] == at("2024-02-27T09:00") and first[1] >= at("2024-02-27T19:00")
    assert second[0] == at("2024-03-09T12:00")


def test_population_stability_index_includes_bins_from_both_distributions(spark):
    ledger = [
        transaction(str(index), location=location)
        for index, location in enumerate("XXXY")
    ]
    payloads = [
        payload("0", location="Y"),
        payload("a"),
        payload("a"),
        payload("b", location=None),
    ]
    payments_df = valid_payments(make_dataframe(spark, MESSAGES, messages(payloads)))
    drift_df = traffic_drift(payments_df, make_dataframe(spark, LEDGER, ledger))
    drift_by_feature = {row.feature: row[2:] for row in drift_df.collect()}
    proportions = zip(
        (3.5 / 5.5, 1.5 / 5.5, 0.5 / 5.5), (1.5 / 3.5, 0.5 / 3.5, 1.5 / 3.5)
    )
    expected_psi = sum((p - q) * math.log(p / q) for p, q in proportions)
    assert drift_by_feature["location"] == (2, 1, pytest.approx(expected_psi))
    assert drift_by_feature["amount"] == (2, 0, pytest.approx(0))
