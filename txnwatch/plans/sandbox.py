"""An isolated workspace for a single job run."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from txnwatch.runtime.workspace import allocate_folder
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.tables import TableFolder
from txnwatch.streaming.runner import StreamRun

log = logging.getLogger(__name__)


class Sandbox:
    """A new folder in the shared workspace, with a store seeded from the input tables.

    If `empty` is true, the store starts with no rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str, empty: bool = False) -> None:
        self.given = TableFolder(spark, data_dir)
        self.folder = allocate_folder(spark, "run")
        self.store = ParquetStore(
            spark, self.path("store"), None if empty else self.given
        )
        self.backlog = StreamRun.backlog(self.path("checkpoint"))
        log.info("this run writes to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path to `name` inside the sandbox."""
        return f"{self.folder}/{name}"
