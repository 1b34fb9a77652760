"""Test the file-based drill and the per-user data export."""

from __future__ import annotations

import json
from decimal import Decimal

from tests.builders import make_alert, at, transaction, write_tables
from txnwatch.plans import upkeep
from txnwatch.schemas import ALERTS, ERASURE_REQUESTS, LEDGER, REVIEWS, VALIDATED


def test_export_contains_exactly_the_requesting_users_rows(spark, tmp_path):
    max_amount = "9999999999999999.99"
    review = {"review_id": 7, "transaction_id": "gone", "reviewed_at": at("12:00")}
    tables = {
        LEDGER.name: [
            transaction(
                "b", "ann", "10:00:00.000001", max_amount, location="", category=None
            ),
            transaction("c", "ann", amount=None, location='line\n"break"'),
            transaction("a", "ann", amount=max_amount),
            transaction("bob's", "bob"),
        ],
        VALIDATED.name: [transaction("gone", "ann")],
        ALERTS.name: [
            make_alert(alert_id, txn_id, user="ann")
            for alert_id, txn_id in enumerate(["a", "bob's", None, "x"])
        ],
        REVIEWS.name: [
            review,
            review,
            {**review, "review_id": 8, "transaction_id": "bob's"},
        ],
        ERASURE_REQUESTS.name: [
            {"request_id": request_id, "user_id": user, "requested_at": at("12:00")}
            for request_id, user in enumerate(["ann", "ann", "ANN", None])
        ],
    }
    unknown_user, ann = sorted(
        upkeep.user_data_export(spark, write_tables(tmp_path, tables)).collect()
    )
    assert unknown_user[2:] == ([], [], [], [], 0)
    assert ann[2:] == (
        ["a", "c", "b"],
        ["gone"],
        [0, 2, 3],
        [7],
        2 * Decimal(max_amount),
    )
    _, second, third = json.loads(ann.document, parse_float=Decimal)["ledger"]
    assert (second["location"], second["amount"]) == ('line\n"break"', None)
    assert (third["location"], third["merchant_category"]) == ("", None)
    assert (third["amount"], third["event_time"]) == (
        Decimal(max_amount),
        "2024-01-01T10:00:00.000001",
    )
