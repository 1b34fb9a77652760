"""Parse wire messages into typed payments, and serialize payments back to messages.

A *payment* has the ledger's columns plus two raw message values: `wire_amount` (the unrounded
amount) and `timestamp_text`. The fraud rules operate on payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import evaluate_once
from txnwatch.functions.json_text import parse_json_object, to_json_object
from txnwatch.functions.money import round_to_cents
from txnwatch.functions.times import format_iso_time, parse_iso_time, utc_now
from txnwatch.operators.relational import first_per_key
from txnwatch.schemas import MESSAGE_KEY

# Schema of the message payload.
WIRE_FIELDS = {
    "transaction_id": "string",
    "user_id": "string",
    "timestamp": "string",
    "merchant_category": "string",
    "amount": "double",
    "location": "string",
}

# Column names for the raw values that a payment keeps alongside the converted ones.
_RAW_COLUMNS = {"timestamp": "timestamp_text", "amount": "wire_amount"}


def parse_messages(
    messages: DataFrame, processing_time: Column | None = None
) -> DataFrame:
    """Parse `payload` into payment columns, on a batch or streaming DataFrame.

    Missing or malformed fields become null. `reject_reason` is null for a valid message, and
    otherwise names the first failed validation. `processing_time` defaults to the current time.
    """
    fields = (f"_body.{name} AS {_RAW_COLUMNS.get(name, name)}" for name in WIRE_FIELDS)
    derived_cols = {
        "amount": round_to_cents("wire_amount"),
        "processing_time": utc_now() if processing_time is None else processing_time,
        "reject_reason": F.when(F.isnull("_body"), "not_json_object")
        .when(F.isnull("transaction_id"), "no_transaction_id")
        .when(F.isnull("user_id"), "no_user_id")
        .when(F.isnull("event_time"), "no_event_time"),
    }
    return (
        messages.withColumn(
            "_body", evaluate_once(parse_json_object("payload", WIRE_FIELDS))
        )
        .selectExpr("*", *fields)
        .withColumn("event_time", evaluate_once(parse_iso_time("timestamp_text")))
        .withColumns(derived_cols)
        .drop("_body")
    )


def without_accepted_text(parsed: DataFrame) -> DataFrame:
    """Set `payload` to null for accepted messages to reduce the cache size."""
    return parsed.withColumn(
        "payload", F.when(F.isnotnull("reject_reason"), F.col("payload"))
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid payments from parsed messages, including duplicates."""
    return parsed.filter(F.isnull("reject_reason")).drop("payload", "reject_reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw payload and reject reason."""
    return parsed.filter(F.isnotnull("reject_reason"))


def valid_payments(messages: DataFrame) -> DataFrame:
    """Parse raw messages and return the valid payments, including duplicates."""
    return filter_accepted(parse_messages(messages))


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Keep the first payment received for each transaction id."""
    return first_per_key(payments, ["transaction_id"], MESSAGE_KEY)


def as_payments(ledger: DataFrame) -> DataFrame:
    """Convert ledger rows to the payment schema expected by the rules and the publisher."""
    return ledger.withColumns(
        {
            "wire_amount": F.col("amount"),
            "timestamp_text": format_iso_time("event_time"),
        }
    )


def wire_fields() -> list[Column]:
    """Return payment columns aliased and ordered to match the message schema."""
    return [F.col(_RAW_COLUMNS.get(name, name)).alias(name) for name in WIRE_FIELDS]


def to_messages(ledger: DataFrame) -> DataFrame:
    """Serialize each transaction to a JSON `payload`, omitting null fields."""
    return as_payments(ledger).select(to_json_object(*wire_fields()).alias("payload"))
