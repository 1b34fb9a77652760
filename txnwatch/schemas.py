"""Table definitions for the wallet service: schemas, keys and required columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from txnwatch.functions.money import AMOUNT_TYPE
from txnwatch.functions.times import TIMESTAMP_TYPE


@dataclass(frozen=True)
class Table:
    """A table definition with a unique `key` and non-nullable `required` columns."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts)

    def admit(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null in any required column."""
        return df.dropna(subset=list(self.required)) if self.required else df


# Defines message arrival order. A live source derives message IDs from the arrival time, which is
# not unique, so partition and offset act as tiebreakers.
MESSAGE_KEY = ("message_id", "topic_partition", "topic_offset")

_MESSAGE_METADATA_COLUMNS = {
    "message_id": "bigint",
    "topic_partition": "int",
    "topic_offset": "bigint",
    "received_at": TIMESTAMP_TYPE,
}

MESSAGES = Table(
    "wallet_messages",
    {**_MESSAGE_METADATA_COLUMNS, "payload": "string"},
    key=MESSAGE_KEY,
)

LEDGER = Table(
    "wallet_transactions",
    {
        "transaction_id": "string",
        "user_id": "string",
        "event_time": TIMESTAMP_TYPE,
        "merchant_category": "string",
        "amount": AMOUNT_TYPE,
        "location": "string",
        "processing_time": TIMESTAMP_TYPE,
    },
    key=("transaction_id",),
    required=("transaction_id", "user_id", "event_time"),
)

VALIDATED = replace(LEDGER, name="validated_transactions")

ALERTS = Table(
    "fraud_alerts",
    {
        "alert_id": "bigint",
        "user_id": "string",
        "transaction_id": "string",
        "fraud_type": "string",
        "detection_time": TIMESTAMP_TYPE,
        "details": "string",
    },
    key=("alert_id",),
    required=("alert_id", "user_id"),
)

REVIEWS = Table(
    "case_reviews",
    {
        "review_id": "bigint",
        "transaction_id": "string",
        "reviewed_at": TIMESTAMP_TYPE,
        "is_fraud": "boolean",
    },
    key=("review_id",),
    required=("review_id", "transaction_id", "reviewed_at"),
)

ERASURE_REQUESTS = Table(
    "erasure_requests",
    {"request_id": "bigint", "user_id": "string", "requested_at": TIMESTAMP_TYPE},
    key=("request_id",),
    required=("request_id", "requested_at"),
)

QUARANTINE = Table(
    "quarantined_messages",
    {**MESSAGES.columns, "reject_reason": "string"},
    key=MESSAGE_KEY,
)

ACCEPTED = Table(
    "accepted_messages",
    {**_MESSAGE_METADATA_COLUMNS, **LEDGER.columns, "wire_amount": "double"},
    key=MESSAGE_KEY,
)

# The three tables compared during reconciliation.
CORE_TABLES = (LEDGER, ALERTS, VALIDATED)
