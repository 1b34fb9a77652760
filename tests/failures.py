"""A fault-injecting store for testing how reruns recover from a partially completed job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from txnwatch.schemas import Table
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.tables import TableFolder

CRASH_MESSAGE = "crash made up for the test"


class CrashingStore(ParquetStore):
    """Raises right after writing to the `after` table, before the job can record its progress."""

    def __init__(
        self, spark: SparkSession, root: str, base: TableFolder | None, after: Table
    ) -> None:
        super().__init__(spark, root, base)
        self._after = after

    def append(self, table: Table, df: DataFrame) -> int:
        return self._crash_if_due(table, super().append(table, df))

    def replace(self, table: Table, df: DataFrame) -> int:
        return self._crash_if_due(table, super().replace(table, df))

    def replace_files(
        self, table: Table, files: Iterable[str], df: DataFrame, by: str
    ) -> None:
        super().replace_files(table, files, df, by)
        self._crash_if_due(table, written=1)

    def upsert(self, table: Table, df: DataFrame) -> None:
        super().upsert(table, df)
        self._crash_if_due(table, written=1)

    def _crash_if_due(self, table: Table, written: int) -> int:
        if written and table == self._after:
            raise RuntimeError(CRASH_MESSAGE)
        return written
