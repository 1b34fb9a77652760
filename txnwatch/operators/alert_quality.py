"""Parsing, deduplication, auditing and backfilling of stored alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import evaluate_once
from txnwatch.functions.json_text import (
    parse_json_object,
    json_string,
    extract_json_strings,
)
from txnwatch.functions.times import parse_iso_time
from txnwatch.operators.joins import enrich_alerts
from txnwatch.operators.messages import as_payments
from txnwatch.operators.relational import first_per_key
from txnwatch.operators.rules import (
    DEFAULT_RULES,
    HIGH_VALUE,
    IMPOSSIBLE_TRAVEL,
    HighValueRule,
    Rule,
    TravelRule,
    detect_fraud,
)

# Alerts that match on these columns are duplicates.
ALERT_DEDUP_KEY = ("transaction_id", "user_id", "fraud_type", "window_start")

_EVIDENCE_FIELDS = {
    "amount": "double",
    "merchant_category": "variant",
    "location": "variant",
    "event_time": "string",
    "locations": "variant",
    "window": "struct<start: string, end: string>",
}


def with_evidence(alerts: DataFrame) -> DataFrame:
    """Parse the `details` JSON into typed columns, supporting both evidence schemas.

    Adds `amount`, `merchant_category`, `location`, `event_time`, `window_start`, `window_end` and
    the sorted, distinct `locations`. Missing or unparseable values are null.
    """
    evidence = F.col("_evidence")
    evidence_cols = {
        "amount": evidence["amount"],
        "merchant_category": json_string(evidence["merchant_category"]),
        "location": json_string(evidence["location"]),
        "event_time": parse_iso_time(evidence["event_time"]),
        "window_start": parse_iso_time(evidence["window"]["start"]),
        "window_end": parse_iso_time(evidence["window"]["end"]),
        "locations": F.sort_array(
            F.array_distinct(extract_json_strings(evidence["locations"]))
        ),
    }
    parsed = evaluate_once(parse_json_object("details", _EVIDENCE_FIELDS))
    return (
        alerts.withColumn("_evidence", parsed)
        .withColumns(evidence_cols)
        .drop("_evidence")
    )


def with_window_start(alerts: DataFrame) -> DataFrame:
    """Add only `window_start`, the part of the deduplication key stored in `details`."""
    evidence = parse_json_object("details", {"window": "struct<start: string>"})
    extracted_df = alerts.withColumn(
        "_start", evaluate_once(evidence["window"]["start"])
    )
    return extracted_df.withColumn("window_start", parse_iso_time("_start")).drop(
        "_start"
    )


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts, keeping the lowest `alert_id`. Adds `window_start` and a `copies` count.

    Alerts with a null `transaction_id` are never treated as duplicates.
    """
    fallback_key = F.when(F.isnull("transaction_id"), F.col("alert_id"))
    keyed_df = with_window_start(alerts).withColumn("_alone", fallback_key)
    return first_per_key(
        keyed_df, [*ALERT_DEDUP_KEY, "_alone"], ["alert_id"], "copies"
    ).drop("_alone")


def audit_alerts(
    alerts: DataFrame,
    ledger: DataFrame,
    high_value_rule: HighValueRule = HighValueRule(),
    travel_rule: TravelRule = TravelRule(),
) -> DataFrame:
    """Return alerts that fail validation against the ledger, with the first matching `finding`."""
    fraud_type = F.col("fraud_type")
    is_high_value = high_value_rule.exceeded_by("amount").eqNullSafe(True)
    rule_met = F.when(fraud_type == HIGH_VALUE, is_high_value).when(
        fraud_type == IMPOSSIBLE_TRAVEL, F.col("is_suspect")
    )
    finding = (
        F.when(F.isnull("transaction_id"), "no_transaction_id")
        .when(~F.col("in_ledger"), "not_in_ledger")
        .when(F.col("alert_user_id") != F.col("user_id"), "other_user")
        .when(rule_met.isNull(), "unknown_type")
        .when(~rule_met, "rule_not_met")
    )
    return (
        travel_rule.with_suspicion(enrich_alerts(alerts, ledger), ledger)
        .select("alert_id", "transaction_id", "fraud_type", finding.alias("finding"))
        .filter(F.isnotnull("finding"))
    )


def missing_alerts(
    ledger: DataFrame, alerts: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Run `rules` on the ledger and return alerts not yet stored for that transaction and type."""
    existing_keys = alerts.select("transaction_id", "fraud_type").distinct()
    return detect_fraud(as_payments(ledger), rules).join(
        existing_keys, existing_keys.columns, "left_anti"
    )
