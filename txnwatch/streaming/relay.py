"""Staging tables that pass rows between a job's queries, so each message is parsed only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.times import utc_now
from txnwatch.operators.messages import (
    filter_accepted,
    parse_messages,
    filter_rejected,
    without_accepted_text,
)
from txnwatch.runtime.session import run_concurrently
from txnwatch.runtime.workspace import cached
from txnwatch.schemas import ACCEPTED, MESSAGE_KEY, QUARANTINE, Table
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.store import Store
from txnwatch.sources.topics import with_offsets
from txnwatch.streaming.runner import QuerySpec, StreamRun, BatchContext

PAYMENT_COLUMNS = {**ACCEPTED.columns, "timestamp_text": "string"}


class StagingTable:
    """A streamable table stored with the checkpoint, with idempotent appends per micro-batch."""

    def __init__(
        self, spark: SparkSession, run: StreamRun, name: str, **columns: str
    ) -> None:
        self._columns = list(columns)
        self._table = Table(name, {**columns, "delivery": "bigint"}, key=("delivery",))
        self._store = ParquetStore(spark, f"{run.checkpoint}/relays")
        self._store.create(self._table)

    def send(self, batch_df: DataFrame, batch: BatchContext) -> None:
        """Append a micro-batch, unless a previous attempt already wrote it."""
        if not (batch.is_repeat and self._holds(batch.number)):
            self._store.append(
                self._table, batch_df.withColumn("delivery", F.lit(batch.number))
            )

    def stream(self) -> DataFrame:
        """Stream rows as they are appended."""
        return self._store.stream(self._table).select(*self._columns)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._store.read(self._table).select(*self._columns)

    def _holds(self, batch_number: int) -> bool:
        return (
            not self._store.read(self._table)
            .filter(F.col("delivery") == batch_number)
            .isEmpty()
        )


def build_ingest_query(
    messages: DataFrame,
    run: StreamRun,
    columns: Sequence[str],
    quarantine: Store | None = None,
    predicate: Column | str = "true",
) -> tuple[QuerySpec, StagingTable]:
    """Return a query that parses messages and a staging table with `columns` of the valid ones.

    If `quarantine` is given, invalid messages are written there with their rejection reason. Only
    payments that satisfy `predicate` are staged.
    """
    spark = messages.sparkSession
    column_types = {
        name: PAYMENT_COLUMNS[name]
        for name in (*MESSAGE_KEY, "transaction_id", *columns)
    }
    staged_payments = StagingTable(spark, run, "payments", **column_types)

    def ingest_batch(batch_df: DataFrame, batch: BatchContext) -> dict[str, int]:
        parsed_df = parse_messages(with_offsets(batch_df), F.col("now"))
        if quarantine is None:
            staged_payments.send(filter_accepted(parsed_df).filter(predicate), batch)
            return {}
        with cached(without_accepted_text(parsed_df)) as cached_df:
            _, quarantined_count = run_concurrently(
                spark,
                lambda: staged_payments.send(
                    filter_accepted(cached_df).filter(predicate), batch
                ),
                lambda: quarantine.insert(
                    QUARANTINE, filter_rejected(cached_df), micro_batch=True
                ),
            )
        return {QUARANTINE.name: quarantined_count}

    if quarantine is not None:
        quarantine.create(QUARANTINE)
    # In a stream, the current timestamp is fixed per micro-batch, so a retry sees the same value.
    return (
        QuerySpec("intake", messages.withColumn("now", utc_now()), ingest_batch),
        staged_payments,
    )
