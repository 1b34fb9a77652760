"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txnwatch.runtime.files import OwnedFolder, SharedPath
from txnwatch.runtime.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnwatch-"))
    return sc.getCheckpointDir()


def allocate_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique path under the shared directory."""
    return SharedPath(spark, get_shared_folder(spark)).new_child(f"txnwatch/{prefix}")


def write_and_read(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IntermediateResults:
    """Intermediate results that share a schema and are deleted on application exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = allocate_folder(spark, "steps")
        self._folder.remove_at_exit()
        self._spark = spark
        self._count = 0

    def add(self, df: DataFrame) -> DataFrame:
        """Write the next intermediate result and read it back."""
        self._count += 1
        return write_and_read(df, str(self._folder / str(self._count)))

    def all(self) -> DataFrame:
        """Read all intermediate results in a single scan."""
        return self._spark.read.parquet(str(self._folder), recursiveFileLookup=True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by writing it to the shared directory."""
    return IntermediateResults(df.sparkSession).add(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions and unpersist it on exit.

    Lineage is preserved, so cached blocks can be recomputed after executor loss.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
