"""A store backed by bucketed Spark catalog tables, for data too large to shuffle repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.runtime.workspace import materialize
from txnwatch.schemas import Table
from txnwatch.sources.store import Store

DEFAULT_BUCKETS = 4096


class BucketedStore(Store):
    """Tables in a catalog database, each bucketed by its key to distribute rows evenly.

    Bucketing lets reports, validation and keyed inserts avoid shuffling the ledger and validated
    tables. The trade-off is that each write adds up to one file per bucket, which suits large
    batches but not frequent micro-batches. Set `buckets` so that each holds a few GB of the ledger.
    """

    def __init__(
        self, spark: SparkSession, database: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(spark)
        self._database = database
        self._buckets = buckets

    def create(self, table: Table) -> None:
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self._database])
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({table.ddl}) USING parquet "
            f"CLUSTERED BY ({', '.join(table.key)}) INTO {self._buckets} BUCKETS",
            [self._name(table)],
        )

    def read(self, table: Table) -> DataFrame:
        # The session's cached file listing can be stale because streams write through other sessions.
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows to the table. A failed commit can leave a partial write; a rerun adds the rest."""
        self.create(table)
        new_df = materialize(table.conform(df))
        if row_count := new_df.count():
            new_df.repartition(self._buckets, *table.key).write.insertInto(
                self._name(table)
            )
        return row_count

    def _append_absent(self, table: Table, df: DataFrame, micro_batch: bool) -> int:
        return self.append(
            table, df.join(self.read(table), list(table.key), "left_anti")
        )

    def _name(self, table: Table) -> str:
        return f"{self._database}.{table.name}"
