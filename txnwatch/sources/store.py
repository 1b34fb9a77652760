"""Writable tables. Writes are idempotent by key, so any job can be safely rerun."""

from __future__ import annotations

import math
import threading
from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.columns import floor_div, named_struct
from txnwatch.operators.alert_quality import ALERT_DEDUP_KEY, with_window_start
from txnwatch.operators.relational import constant_rows, first_per_key
from txnwatch.operators.skew import lookup_join, prefilter_by_keys
from txnwatch.runtime.workspace import cached
from txnwatch.schemas import ALERTS, Table
from txnwatch.sources.tables import TableSource

_ALERTS_PER_TASK = 200_000
_ID_LIMIT = 2**63

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_IN_TASK_MASK = 2**33 - 1


class Store(TableSource):
    """Base class for insert-if-absent stores; see `ParquetStore`, `BucketedStore` and `JdbcStore`.

    Only one application at a time may write to a given table.
    """

    # True if a stream cannot list rows added by other jobs and must check every write for duplicates.
    needs_checked_writes = False

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark)
        self._numbering_alerts = threading.Lock()

    @abstractmethod
    def create(self, table: Table) -> None:
        """Create the table if it does not exist, leaving any existing rows unchanged."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows whose keys are known to be new and return the number written."""

    @abstractmethod
    def _append_absent(self, table: Table, df: DataFrame, micro_batch: bool) -> int:
        """Append rows whose key is not already in the table. Keys in `df` must be unique."""

    def insert(
        self,
        table: Table,
        df: DataFrame,
        first_by: Sequence[str] | None = None,
        *,
        micro_batch: bool = False,
    ) -> int:
        """Insert rows that have a new key and all required values, and return the number inserted.

        Existing rows are never updated. If `df` may contain duplicate keys, `first_by` gives the
        sort columns for deduplication. `micro_batch` hints that `df` is small relative to the table.
        """
        self.create(table)
        df = table.admit(df)
        if first_by:
            projected_df = df.select(*dict.fromkeys([*table.columns, *first_by]))
            df = first_per_key(projected_df, table.key, first_by)
        return self._append_absent(table, table.conform(df), micro_batch)

    def insert_alerts(self, alerts: DataFrame, check_stored: bool = True) -> int:
        """Deduplicate alerts, insert the new ones with unused IDs and return the number inserted.

        Alerts with the same transaction, user, type and window must be equal in all columns. Pass
        `check_stored=False` to skip the table scan when all alerts are known to be new.
        """
        with cached(
            alerts.select(*ALERT_DEDUP_KEY, "detection_time", "details")
        ) as new_alerts:
            alert_count = new_alerts.count()
            if alert_count == 0:
                return 0
            with self._numbering_alerts:
                if check_stored:
                    existing_alerts = prefilter_by_keys(
                        self.alerts, new_alerts, "transaction_id", alert_count
                    )
                    existing_keys = (
                        with_window_start(existing_alerts)
                        .select(*ALERT_DEDUP_KEY)
                        .distinct()
                    )
                    new_alerts = lookup_join(
                        new_alerts, existing_keys, ALERT_DEDUP_KEY, "left_anti"
                    )
                return self.append(ALERTS, self._numbered(new_alerts, alert_count))

    def last_alert_id(self) -> int:
        """Return the highest alert ID used so far, or 0 if there is no positive ID."""
        return max(0, self.alerts.agg(F.max("alert_id")).first()[0] or 0)

    def _numbered(self, alerts: DataFrame, max_rows: int) -> DataFrame:
        """Deduplicate alerts and assign unused IDs, above the current maximum unless that overflows.

        IDs are interleaved across partitions, so tasks do not need each other's row counts and a
        retried task cannot collide with another task's IDs.
        """
        num_partitions = math.ceil(max_rows / _ALERTS_PER_TASK)
        first_id = self.last_alert_id() + 1
        if first_id + max_rows * num_partitions > _ID_LIMIT:
            first_id = self._free_range(max_rows * num_partitions)
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        distinct_alerts = alerts.repartition(
            num_partitions, *ALERT_DEDUP_KEY
        ).distinct()
        return distinct_alerts.withColumn(
            "alert_id", first_id + row_index * num_partitions + F.spark_partition_id()
        )

    def _free_range(self, length: int) -> int:
        """Return the start of the highest aligned range of `length` unused IDs."""
        used_ranges = self.alerts.select(
            floor_div("alert_id", length).alias("range")
        ).distinct()
        highest_range = _ID_LIMIT // length - 1
        preceding_ranges = used_ranges.select(F.try_subtract("range", F.lit(1))).toDF(
            "range"
        )
        candidates = preceding_ranges.union(
            constant_rows(self.spark, [named_struct(range=highest_range)])
        )
        return candidates.subtract(used_ranges).agg(F.max("range")).first()[0] * length
