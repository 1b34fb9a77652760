"""State tables that a streaming job persists across micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnwatch.runtime.files import OwnedFolder, SharedPath
from txnwatch.schemas import Table
from txnwatch.sources.tables import empty_table
from txnwatch.streaming.runner import StreamRun

_CHANGES_PER_FOLD = 32


class SnapshotStateTable:
    """State that each micro-batch derives from the previous snapshot, stored with the checkpoint.

    Snapshots are versioned by batch number, so a batch that is retried after a failure starts
    from the same state as its first attempt.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, table: Table) -> None:
        self._spark = spark
        self._table = table
        self._folder = SharedPath(spark, run.checkpoint) / table.name
        self._own: list[OwnedFolder] = []

    def load(self, before: int | None = None) -> DataFrame:
        """Load the latest snapshot, or the latest one preceding batch `before` if given."""
        batch_numbers = (
            int(name.removeprefix("after-")) for name in self._folder.names("after-")
        )
        latest = max(
            (n for n in batch_numbers if before is None or n < before), default=None
        )
        if latest is None:
            return empty_table(self._spark, self._table)
        return self._spark.read.schema(self._table.ddl).parquet(
            f"{self._folder}/after-{latest}"
        )

    def save(self, number: int, df: DataFrame) -> None:
        """Save the snapshot for batch `number`, unless a previous attempt already did."""
        target_dir = self._folder / f"after-{number}"
        if target_dir.exists():
            return
        staging_dir = self._folder.new_child("pending")
        self._table.conform(df).write.parquet(str(staging_dir))
        self._own.append(staging_dir.publish_as(target_dir))
        # This batch may still be retried, so the previous snapshot must be retained.
        if len(self._own) > 2:
            self._own.pop(0).remove()


class IncrementalStateTable:
    """State that is too large to rewrite every micro-batch, so each batch writes only its changes.

    `merge` reduces the rows for each key to the current one. It is also used to periodically
    compact the changes into a snapshot, which bounds the number of files a batch reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRun,
        table: Table,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._table = table
        self._merge = merge
        self._folded = SnapshotStateTable(spark, run, table)
        self._folder = SharedPath(spark, run.checkpoint) / f"{table.name}_changes"

    def load(self, before: int) -> DataFrame:
        """Load the snapshot and changes preceding batch `before`, without merging them."""
        uncompacted_batches = range(before - before % _CHANGES_PER_FOLD, before)
        change_dirs = [
            str(self._folder / str(number)) for number in uncompacted_batches
        ]
        changes_df = self._spark.read.schema(self._table.ddl).parquet(*change_dirs)
        return self._folded.load(before).union(changes_df)

    def save(self, number: int, changes_df: DataFrame) -> None:
        """Idempotently save the changes for batch `number`. Must be called for every batch."""
        changes_df = self._table.conform(changes_df)
        target_dir = self._folder / str(number)
        if (number + 1) % _CHANGES_PER_FOLD == 0:
            self._folded.save(number, self._merge(self.load(number).union(changes_df)))
        elif not target_dir.exists():
            staging_dir = self._folder.new_child("pending")
            self._merge(changes_df).write.parquet(str(staging_dir))
            staging_dir.publish_as(target_dir)


def get_or_create_snapshot(df: DataFrame, run: StreamRun, table: Table) -> DataFrame:
    """Return a snapshot of `df` taken when the job first started and reused across restarts."""
    snapshot = SnapshotStateTable(df.sparkSession, run, table)
    snapshot.save(0, df)
    return snapshot.load()
