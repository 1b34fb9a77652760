"""Tests for the report files, using tables small enough to verify by hand."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from tests.builders import make_alert, money, transaction, write_tables
from tests.compare import collect_rows
from txnwatch.jobs import reports
from txnwatch.operators.categories import category_risk_bands
from txnwatch.operators.reconcile import reconcile_amounts, reconcile_statement
from txnwatch.schemas import ALERTS, LEDGER, VALIDATED
from txnwatch.sources.tables import TableFolder

TRANSACTIONS = [
    transaction("e1", "u1", "10:01", 6000, "X", "Travel"),
    transaction("e2", "u1", "10:03", 40, "Y", "Gas"),
    transaction("e3", "u2", "10:04", 5000, "X", "Gas"),
    transaction("e4", "u2", "10:10", 20, "Y", "Online"),
    transaction("e5", "u3", "10:00", 30, "Z", "Online"),
    transaction("e6", "u3", "10:02", 10, None, None),
    transaction("e7", "u4", "13:00", 5000.01, "Y", "Travel"),
    transaction("e8", "u5", "13:30", None, "Y", "Gas"),
]
RAISED_ALERTS = [("e1", "HIGH_VALUE"), ("e7", "HIGH_VALUE")] + 2 * [
    ("e1", "IMPOSSIBLE_TRAVEL"),
    ("e2", "IMPOSSIBLE_TRAVEL"),
]


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Build consistent tables where a transaction is validated if and only if it has no alert."""
    tables = {
        LEDGER.name: TRANSACTIONS,
        ALERTS.name: [
            make_alert(alert_id, *alert) for alert_id, alert in enumerate(RAISED_ALERTS)
        ],
        VALIDATED.name: [
            row
            for row in TRANSACTIONS
            if row["transaction_id"] not in dict(RAISED_ALERTS)
        ],
    }
    return TableFolder(spark, write_tables(tmp_path_factory.mktemp("books"), tables))


def read_normalized_lines(path: Path) -> list[str]:
    return [" ".join(line.split()) for line in path.read_text().splitlines()]


def test_consistent_tables_reconcile_per_transaction_but_not_per_alert(books):
    reconciliation_df = reconcile_amounts(books.activity(), books.validated)
    assert collect_rows(
        reconciliation_df, "grain", "fraud_total", "difference", "passed"
    ) == [
        ("alert", money("23080.01"), money("-12040.00"), False),
        ("transaction", money("11040.01"), 0, True),
    ]
    statement_df = reconcile_statement(
        books.activity(), books.validated, grain="transaction"
    )
    assert collect_rows(statement_df, "amount_difference", "reconciled") == [(0, True)]


def test_statement_shows_mismatch_and_alert_types_sorted_by_count(books, tmp_path):
    reports.write_statement(books, str(tmp_path / "statement.txt"))
    title, timestamp_line, *body = filter(
        None, read_normalized_lines(tmp_path / "statement.txt")
    )
    assert (title, timestamp_line[:15]) == (
        "Reconciliation statement",
        "Generated at 20",
    )
    assert body == [
        "Ingested 8 16,100.01",
        "Fraud (per alert) 3 23,080.01",
        "Validated 5 5,060.00",
        "Difference 0 12,040.00",
        "Expected validated 5",
        "Flagged percent 37.50",
        "Verdict MISMATCH",
        "Alerts on known transactions, per type",
        "IMPOSSIBLE_TRAVEL 4 12,080.00",
        "HIGH_VALUE 2 11,000.01",
    ]


def test_merchant_csv_overwrites_existing_file(books, tmp_path):
    path = tmp_path / "merchants.csv"
    path.write_text("an older and longer report\n" * 50)
    reports.write_merchant_csv(books, str(path))
    assert read_normalized_lines(path) == [
        "Merchant Category,Fraud Count,Avg Fraud Amount,Total Fraud Amount,Fraud Types Count",
        "Travel,4,5750.00,23000.01,2",
        "Gas,2,40.00,80.00,1",
    ]


def test_csv_preserves_edge_case_categories_in_sorted_order(awkward, tmp_path):
    summary_df = reports.write_fraud_summary(awkward, str(tmp_path))
    with open(tmp_path / "fraud_summary.csv", newline="", encoding="utf-8") as file:
        header, *rows = csv.reader(file)
    assert header == ["merchant_category", "count"]
    assert [(category, int(count)) for category, count in rows] == sorted(
        collect_rows(summary_df)
    )
    assert {" Gas ", 'Pop-up "Night"', "A, B", "夜市", ""} <= dict(rows).keys()


def test_analysis_report_in_every_format(books, tmp_path):
    reports.write_analysis_report(books, str(tmp_path), reports.ANALYSIS_FORMATS)
    report = json.loads((tmp_path / "fraud_analysis_report.json").read_text())
    assert report["generated_at"].endswith("Z")
    assert report["transaction_stats"] == {
        "total_transactions": 8,
        "total_transaction_amount": 16100.01,
        "transactions_by_category": [
            {"merchant_category": "Gas", "count": 3, "total_amount": "5040.00"},
            {"merchant_category": "Online", "count": 2, "total_amount": "50.00"},
            {"merchant_category": "Travel", "count": 2, "total_amount": "11000.01"},
            {"merchant_category": None, "count": 1, "total_amount": "10.00"},
        ],
    }
    assert report["fraud_stats"]["fraud_by_type"] == [
        {"fraud_type": "IMPOSSIBLE_TRAVEL", "count": 4},
        {"fraud_type": "HIGH_VALUE", "count": 2},
    ]
    assert report["validation_stats"]["fraud_rate_percent"] == 75
    assert report["performance_stats"]["avg_fraud_detection_latency_seconds"] == -1890
    assert "Travel 2 11,000.01" in read_normalized_lines(
        tmp_path / "fraud_analysis_report.txt"
    )
    hourly_lines = read_normalized_lines(tmp_path / "fraud_timeseries.csv")[1:]
    assert [line.split(",")[1] for line in hourly_lines] == ["5", "0", "0", "1"]


def test_unknown_report_format_is_rejected(books, tmp_path):
    with pytest.raises(ValueError, match="pdf"):
        reports.write_analysis_report(books, str(tmp_path), ["json", "pdf"])


def test_analytical_report_writes_every_table(books, tmp_path):
    summary = reports.write_analytical_report(books, str(tmp_path)).first()
    assert (summary.fraud_amount, summary.validation_gap) == (money("11000.01"), -3)
    assert (summary.amount_reconciliation, summary.reconciled) == (40, True)
    first_rows = {
        path.stem: read_normalized_lines(path)[1] for path in tmp_path.glob("[!.]*.csv")
    }
    assert first_rows.pop("executive_summary").startswith("8,16100.01,")
    assert first_rows.pop("status_distribution").startswith("Validated,5,5060.00,")
    assert first_rows == {
        "fraud_impact": "IMPOSSIBLE_TRAVEL,4,12080.00,3020.0,6000.00",
        "fraud_type_share": "all_alerts,IMPOSSIBLE_TRAVEL,4,66.7",
        "fraud_by_merchant": "Travel,4,23000.01,5750.0025",
        "category_risk_bands": "Travel,4,4,100.00,high",
        "category_scorecard": "Travel,1,4,23000.01,5750.0025,100.00",
        "category_comparison": "Gas,3,5040.00,2520.0,2,80.00,40.0",
        "hourly_pattern": "10,9,5",
        "high_risk_users": "u1,1,2,18080.00,2",
    }


def test_risk_band_uses_rounded_rate(books):
    values_sql = "('a', 4994), ('b', 4995), ('c', 9994), ('d', 9995)"
    rollup_df = books.spark.sql(
        f"""SELECT *, 100000 tx_count, typed_count flagged_count, typed_count alert_count,
                   0 amount_count, 0 alert_amount_count,
                   0 total_amount, 0 flagged_amount, 0 alert_amount, 0 max_amount
            FROM VALUES {values_sql} AS (merchant_category, typed_count)"""
    )
    assert collect_rows(
        category_risk_bands(rollup_df), "fraud_rate_pct", "risk_band"
    ) == [
        (money("10.00"), "high"),
        (money("9.99"), "medium"),
        (money("5.00"), "medium"),
        (money("4.99"), "low"),
    ]


def test_parameter_binding_prevents_sql_injection(books):
    statement = "SELECT count(*) FROM transactions WHERE merchant_category = :name"
    assert collect_rows(books.sql(statement, {"name": "Gas"})) == [(3,)]
    assert collect_rows(books.sql(statement, {"name": "Gas' OR '1' = '1"})) == [(0,)]
