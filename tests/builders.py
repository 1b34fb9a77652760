"""Test data builders. All users, transactions and messages are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from txnwatch import schemas
from txnwatch.schemas import Table

INPUT_TABLES = (
    *schemas.CORE_TABLES,
    schemas.MESSAGES,
    schemas.REVIEWS,
    schemas.ERASURE_REQUESTS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def at(time: str | datetime) -> datetime:
    """Convert `time` to a datetime, defaulting the date to 1 January 2024."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"2024-01-01T{time}")


def money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def transaction(
    transaction_id: str,
    user: str = "u",
    time: str | datetime = "10:00",
    amount: object = 10,
    location: str | None = "X",
    category: str | None = "Gas",
) -> dict:
    return {
        "transaction_id": transaction_id,
        "user_id": user,
        "event_time": at(time),
        "merchant_category": category,
        "amount": money(amount),
        "location": location,
        "processing_time": at(time),
    }


def make_normal_transactions(count: int, users: int) -> list[dict]:
    """Build one transaction per minute, with poorly compressible ids and one location per user."""
    ids = [str(uuid.uuid5(uuid.NAMESPACE_OID, str(n))) for n in range(count + users)]
    times = (at("00:00") + timedelta(minutes=n) for n in range(count))
    return [
        transaction(
            ids[users + n], ids[n % users], time, location=f"town {n % users % 7}"
        )
        for n, time in enumerate(times)
    ]


def make_alert(
    alert_id: int,
    transaction_id: str | None,
    fraud_type: str = "HIGH_VALUE",
    user: str = "u",
) -> dict:
    return {
        "alert_id": alert_id,
        "user_id": user,
        "transaction_id": transaction_id,
        "fraud_type": fraud_type,
        "detection_time": at("10:00"),
    }


def payload(
    transaction_id: str,
    user: str = "u",
    time: str | datetime = "10:00",
    amount: object = 10,
    location: str | None = "X",
    category: str | None = "Gas",
) -> str:
    return json.dumps(
        {
            "transaction_id": transaction_id,
            "user_id": user,
            "timestamp": f"{at(time).isoformat()}Z",
            "merchant_category": category,
            "amount": amount,
            "location": location,
        }
    )


def messages(payloads: Sequence[str | None], first_id: int = 0) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "topic_partition": 0,
            "topic_offset": message_id,
            "received_at": at("12:00"),
            "payload": text,
        }
        for message_id, text in enumerate(payloads, first_id)
    ]


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def read_rows(folder: str, table: Table) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


class StreamSource:
    """A file-based streaming source for one table, to which tests append batches of rows."""

    def __init__(self, spark: SparkSession, folder: Path, table: Table) -> None:
        self._folder = folder / f"inbox-{table.name}"
        self._folder.mkdir()
        self._table = table
        self._rows = 0
        self._files = 0
        self.stream = spark.readStream.schema(table.ddl).parquet(str(self._folder))

    def deliver(self, rows: Sequence[Mapping]) -> None:
        staging_path = self._folder / "_pending"
        pq.write_table(make_arrow_table(self._table, rows), staging_path)
        staging_path.rename(self._folder / f"{self._files}.parquet")
        self._rows += len(rows)
        self._files += 1

    def send(self, *payloads: str | None) -> None:
        self.deliver(messages(payloads, self._rows))
