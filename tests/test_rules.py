"""Tests for the two fraud rules, using worked examples and a brute-force reference."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.builders import at, make_dataframe, messages, payload, read_rows, transaction
from tests.compare import assert_same_rows, collect_rows
from txnwatch.functions.times import MINUTE, time_literal
from txnwatch.operators.alert_quality import with_evidence
from txnwatch.operators.messages import filter_accepted, as_payments, parse_messages
from txnwatch.operators.rules import (
    HighValueRule,
    TravelRule,
    SlidingWindows,
    detect_fraud,
)
from txnwatch.plans import screening
from txnwatch.schemas import LEDGER, MESSAGES


def run_rule(spark, payloads, rule):
    now = time_literal(at("12:00"))
    payments_df = filter_accepted(
        parse_messages(make_dataframe(spark, MESSAGES, messages(payloads)), now)
    )
    return rule.alerts(payments_df, now)


@pytest.mark.parametrize(
    ("rule", "flagged"),
    [
        (HighValueRule(), [5000.004, 6000, 7500]),
        (HighValueRule(threshold=6000), [7500]),
    ],
)
def test_unrounded_amount_must_be_strictly_above_the_threshold(spark, rule, flagged):
    amounts = [100, 5000, 5000.004, 6000, 7500, -9000, None, "9000"]
    alerts_df = run_rule(
        spark, [payload("t", amount=amount) for amount in amounts], rule
    )
    assert sorted(row.wire_amount for row in alerts_df.collect()) == flagged


def test_high_value_evidence_contains_message_fields_and_timestamps(spark):
    alert = run_rule(
        spark, [payload("t", amount=6000.5, location=None)], HighValueRule()
    ).first()
    assert json.loads(alert.details) == {
        "transaction_id": "t",
        "user_id": "u",
        "timestamp": "2024-01-01T10:00:00Z",
        "merchant_category": "Gas",
        "amount": 6000.5,
        "event_time": "2024-01-01T10:00:00.000000Z",
        "processing_time": "2024-01-01T12:00:00.000000Z",
        "fraud_type": "HIGH_VALUE",
        "detection_time": "2024-01-01T12:00:00.000000Z",
    }


def test_evidence_preserves_overflowing_amount_as_infinity(spark):
    alerts_df = run_rule(
        spark, [payload("t", amount=7777).replace("7777", "1e999")], HighValueRule()
    )
    assert with_evidence(alerts_df.select("details")).first().amount == math.inf


def test_high_value_alerts_match_full_batch_detection(awkward):
    columns = ("message_id", "transaction_id", "user_id")
    all_alerts_df = screening.detect_fraud_batch(awkward.spark, awkward.folder)
    assert_same_rows(
        collect_rows(
            screening.high_value_alerts(awkward.spark, awkward.folder), *columns
        ),
        collect_rows(all_alerts_df.filter("fraud_type = 'HIGH_VALUE'"), *columns),
    )


def test_travel_evidence_contains_window_and_locations(spark):
    payloads = [
        payload("a", time="10:00", location="Y"),
        payload("b", time="10:05", location="X"),
    ]
    evidence = {
        "window": {
            "start": "2024-01-01T10:00:00.000000Z",
            "end": "2024-01-01T10:10:00.000000Z",
        },
        "locations": ["X", "Y"],
    }
    alerts = run_rule(spark, payloads, TravelRule()).collect()
    assert [json.loads(alert.details) for alert in alerts] == [evidence, evidence]


def test_every_payment_in_a_suspect_window_alerts_once_per_window_and_rule(spark):
    ledger = [
        transaction("large", "traveller", "10:01", 6000, "X"),
        transaction("elsewhere", "traveller", "10:03", location="Y"),
        transaction("nowhere", "traveller", "10:09:59.999999", location=None),
        transaction("at the end", "traveller", "10:10", location=None),
        transaction("six minutes", "unaligned", "10:04", location="X"),
        transaction("but no shared window", "unaligned", "10:10", location="Y"),
        transaction("null is", "local", "10:00", location="X"),
        transaction("no second location", "local", "10:02", location=None),
    ]
    alerts_df = detect_fraud(as_payments(make_dataframe(spark, LEDGER, ledger)))
    assert_same_rows(
        collect_rows(alerts_df, "transaction_id", "fraud_type", "window_start"),
        [
            ("large", "HIGH_VALUE", None),
            ("large", "IMPOSSIBLE_TRAVEL", at("09:55")),
            ("large", "IMPOSSIBLE_TRAVEL", at("10:00")),
            ("elsewhere", "IMPOSSIBLE_TRAVEL", at("09:55")),
            ("elsewhere", "IMPOSSIBLE_TRAVEL", at("10:00")),
            ("nowhere", "IMPOSSIBLE_TRAVEL", at("10:00")),
        ],
    )


@pytest.mark.parametrize(
    ("size", "slide", "least"), [(10, 10, 2), (20, 5, 3), (30, 10, 4)]
)
def test_suspect_windows_with_custom_settings_match_brute_force(
    awkward, size, slide, least
):
    window_locations = defaultdict(set)
    for row in read_rows(awkward.folder, LEDGER):
        latest_start = row["event_time"] - (row["event_time"] - datetime.min) % (
            slide * MINUTE
        )
        for offset in range(0, size, slide):
            window_locations[row["user_id"], latest_start - offset * MINUTE] |= {
                row["location"]
            } - {None}
    expected = [
        (*key, sorted(locations))
        for key, locations in window_locations.items()
        if len(locations) >= least
    ]
    rule = TravelRule(SlidingWindows(size * MINUTE, slide * MINUTE), least)
    assert expected
    assert_same_rows(collect_rows(rule.suspect_windows(awkward.ledger)), expected)


@pytest.mark.parametrize(("size", "slide"), [(10, 0), (5, 10), (10, 4), (14, 7)])
def test_sliding_windows_reject_invalid_slide(size, slide):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(timedelta(minutes=size), timedelta(minutes=slide))


def test_travel_rule_requires_at_least_two_locations():
    with pytest.raises(ValueError, match="two locations"):
        TravelRule(min_locations=1)
