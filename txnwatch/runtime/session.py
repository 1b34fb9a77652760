"""Spark session utilities. The library works with any session; `build_session` is a convenience."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all alert partitions are small, to avoid sorting the ledger.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streams and reports plan many small queries. Cache their generated code, share it across
    # cloned streaming sessions, and skip recording a Python call site for every expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_STREAM_DEFAULTS = {
    # Store state on disk instead of the JVM heap, and upload only the changelog on commit.
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot key's rows into session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Micro-batches are cached for only seconds, and their IDs compress poorly.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per file commit.
_LOCAL_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set or on the `spark-submit` master."""
    conf = dict(_SETTINGS)
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
        conf["spark.ui.showConsoleProgress"] = "false"
    conf |= overrides or {}
    return SparkSession.builder.appName("txnwatch").config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default streaming query settings. Values already set on the session take precedence."""
    defaults = dict(_STREAM_DEFAULTS)
    if (
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        == _ROCKSDB_PROVIDER
    ):
        # With this format, a stream-stream join opens one state store per partition instead of four.
        defaults["spark.sql.streaming.join.stateFormatVersion"] = "3"
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _LOCAL_CHECKPOINT_FILE_MANAGER
        )
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]
