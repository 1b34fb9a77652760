"""Start, resume and stop streaming queries, and pass their micro-batches to sinks."""

from __future__ import annotations

import json
import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnwatch.functions.columns import ColumnOrName
from txnwatch.functions.times import (
    DAY,
    MINUTE,
    from_epoch_micros,
    to_epoch_micros,
    duration_micros,
    to_interval_string,
)
from txnwatch.operators.relational import union_all
from txnwatch.runtime.files import SharedPath
from txnwatch.runtime.session import settings, get_stream_defaults
from txnwatch.runtime.workspace import cached
from txnwatch.schemas import Table
from txnwatch.sources.store import Store
from txnwatch.sources.tables import create_file_stream_reader

log = logging.getLogger(__name__)

DEFAULT_WATERMARK_DELAY = 2 * MINUTE

# The initial watermark is 1970, which would make all earlier events late. The `clock` column is
# therefore offset by exactly 2000 years: query progress reports a 2024 watermark as 4024.
_CLOCK_OFFSET_MICROS = duration_micros(730_485 * DAY)

# Exceeds the span between any two four-digit years, so this watermark delay never drops a row.
_UNBOUNDED_DURATION = 4_000_000 * DAY
_MAX_CLOCK_MICROS = duration_micros(3 * _UNBOUNDED_DURATION)

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# A query copies the session config on start, so starts that override it must be serialized.
_QUERY_START_LOCK = threading.Lock()


class StopCondition(Enum):
    """When a streaming job terminates."""

    STOPPED = "stopped"
    """Run until one of the queries is stopped or fails."""

    CAUGHT_UP = "caught-up"
    """Stop after processing available data. Open windows stay checkpointed for the next run."""

    END_OF_INPUT = "end-of-input"
    """Stop after processing available data and closing all windows. No further input is allowed."""


@dataclass(frozen=True)
class BatchContext:
    """Micro-batch metadata passed to a sink.

    number: the query's batch ID. After a failure, the last batch is retried with the same ID.
    is_repeat: whether a previous run may have written part of this batch.
    watermark: in microseconds. Windows ending at or before it accept no more rows.
    """

    number: int
    is_repeat: bool
    watermark: int

    def must_check(self, store: Store) -> bool:
        """Return whether rows that are new to the stream may already exist in the store."""
        return self.is_repeat or store.needs_checked_writes

    def write(self, store: Store, table: Table, df: DataFrame) -> dict[str, int]:
        """Write rows that are new to the stream, checking for existing rows only when needed."""
        write_fn = store.insert if self.must_check(store) else store.append
        return {table.name: write_fn(table, table.admit(df))}


# Processes a micro-batch and optionally returns the number of rows written to each table.
Sink = Callable[[DataFrame, BatchContext], Mapping[str, int] | None]


@dataclass(frozen=True)
class QuerySpec:
    """The definition of a streaming query."""

    name: str
    stream: DataFrame
    sink: Sink
    output_mode: str = "append"

    def unless_empty(self) -> QuerySpec:
        """Return a copy that skips empty micro-batches and caches the rest for the sink to reuse."""

        def process_non_empty(
            batch_df: DataFrame, context: BatchContext
        ) -> Mapping[str, int] | None:
            with cached(batch_df):
                return self.sink(batch_df, context) if batch_df.count() else None

        return replace(self, sink=process_non_empty)


def build_insert_query(stream: DataFrame, store: Store, table: Table) -> QuerySpec:
    """Build a query that inserts a stream into a table.

    The table's key must include a number that increases over time. Only stored rows within the
    micro-batch's range of that number are read.
    """

    def insert_batch(batch_df: DataFrame, _context: BatchContext) -> dict[str, int]:
        return {table.name: store.insert(table, batch_df, micro_batch=True)}

    store.create(table)
    return QuerySpec(table.name, stream.select(*table.columns), insert_batch)


def clock_to_utc(clock: ColumnOrName) -> Column:
    """Convert a `StreamRun.with_clock` column, or a window bound derived from it, to UTC."""
    return from_epoch_micros(F.unix_micros(clock) - _CLOCK_OFFSET_MICROS)


@dataclass(frozen=True)
class StreamRun:
    """Configuration for one run of a streaming job.

    checkpoint: the location of source offsets and window state. Later runs resume from it.
    wait: the watermark delay, in event time. With None, no row is ever late and windows close
        only at the end of the input.
    interval: the processing-time trigger interval of a live run.
    feed: for a replay, callbacks that each publish one more micro-batch to the stream.
    """

    checkpoint: str
    until: StopCondition = StopCondition.STOPPED
    wait: timedelta | None = DEFAULT_WATERMARK_DELAY
    interval: timedelta = timedelta(0)
    feed: Sequence[Callable[[], None]] = ()

    @classmethod
    def backlog(cls, checkpoint: str) -> StreamRun:
        """Create a run over bounded input: no row is late, and every window closes."""
        return cls(checkpoint, StopCondition.END_OF_INPUT, wait=None)

    @property
    def ends_input(self) -> bool:
        """Whether this run closes every window."""
        return self.until is StopCondition.END_OF_INPUT

    def with_clock(
        self, stream: DataFrame, time_col: str, heartbeats: DataFrame | None = None
    ) -> DataFrame:
        """Add `clock`, an offset and watermarked copy of `time_col` for windows. See `clock_to_utc`.

        Spark advances a watermark only when it sees a later row. End of input is therefore
        signaled by a marker row from a second source, which is filtered out after the watermark.
        The `time_col` of the optional `heartbeats` stream advances the watermark in the same way.
        """
        max_clock_sql = f"timestamp_micros({_MAX_CLOCK_MICROS})"
        if heartbeats is not None:
            combined_df = union_all(
                [stream, heartbeats.select(time_col, F.lit(True).alias("_tick"))]
            )
            # The predicate must reference `clock`, or Spark pushes it down below the watermark.
            is_data_row = f"_tick IS NULL OR clock > {max_clock_sql}"
            return (
                self.with_clock(combined_df, time_col).filter(is_data_row).drop("_tick")
            )
        spark = stream.sparkSession
        marker_dir = self._end_marks(spark).make_folder()
        clock_micros = to_epoch_micros(time_col) + _CLOCK_OFFSET_MICROS
        if marker_dir.names("mark"):
            # Any row after end of input would be late, so fail instead of silently dropping it.
            input_ended_error = F.raise_error(
                f"the input of {self.checkpoint} has ended; use a new one"
            )
            clock_micros = F.when(
                clock_micros.isNotNull(), input_ended_error
            ).otherwise(clock_micros)
        markers_df = (
            create_file_stream_reader(spark)
            .text(str(marker_dir))
            .selectExpr("bigint(value) AS clock")
        )
        return (
            union_all([stream.withColumn("clock", clock_micros), markers_df])
            .withColumn("clock", F.timestamp_micros("clock"))
            .withWatermark(
                "clock",
                to_interval_string(
                    _UNBOUNDED_DURATION if self.wait is None else self.wait
                ),
            )
            .filter(f"clock < {max_clock_sql}")
        )

    def execute(self, *specs: QuerySpec) -> Counter[str]:
        """Run the queries. Later queries may read the output of earlier ones.

        Returns the number of rows written to each table.
        """
        counts_per_query = [Counter() for _ in specs]
        with ExitStack() as stack:
            queries = []
            for spec, row_counts in zip(specs, counts_per_query):
                queries.append(self._start(spec, row_counts))
                stack.callback(queries[-1].stop)
                if self._stops_by_itself:
                    queries[-1].awaitTermination()
            if self.until is StopCondition.STOPPED:
                _await_any_termination(queries)
            elif not self._stops_by_itself:
                self._drain(specs[0].stream.sparkSession, queries)
        return sum(counts_per_query, Counter())

    @property
    def _stops_by_itself(self) -> bool:
        return self.until is StopCondition.CAUGHT_UP and not self.feed

    def _end_marks(self, spark: SparkSession) -> SharedPath:
        return SharedPath(spark, self.checkpoint) / "end_of_input"

    def _start(self, spec: QuerySpec, row_counts: Counter[str]) -> StreamingQuery:
        spark = spec.stream.sparkSession
        aqe_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
        # Spark writes the offset log before each micro-batch, with the watermark on the second line.
        offsets_dir = SharedPath(spark, self.checkpoint) / f"{spec.name}/offsets"
        previous_batch_ids = offsets_dir.names()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata = json.loads(
                (offsets_dir / str(batch_id)).read_text().splitlines()[1]
            )
            watermark = metadata["batchWatermarkMs"] * 1000 - _CLOCK_OFFSET_MICROS
            context = BatchContext(
                batch_id, str(batch_id) in previous_batch_ids, watermark
            )
            # Spark disables AQE for stateful queries. The sink's joins are ordinary batch
            # operations and need it to split skewed partitions.
            with settings(batch_df.sparkSession, aqe_conf):
                batch_counts = spec.sink(batch_df, context) or {}
            row_counts.update(batch_counts)
            log.info("%s, delivery %d wrote %s", spec.name, batch_id, batch_counts)

        writer = spec.stream.writeStream.outputMode(spec.output_mode).foreachBatch(
            process_batch
        )
        if self._stops_by_itself:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(self.interval))
        with _QUERY_START_LOCK, settings(spark, self._query_settings(spark)):
            return writer.start(checkpointLocation=f"{self.checkpoint}/{spec.name}")

    def _query_settings(self, spark: SparkSession) -> dict[str, str]:
        conf = get_stream_defaults(spark)
        # With one stateful operator per query, late rows can be filtered by the current watermark.
        # By default Spark uses the previous one, so lateness would depend on no-data batches.
        conf["spark.sql.streaming.statefulOperator.allowMultiple"] = "false"
        if self.feed or self.ends_input:
            # The next batch follows immediately and closes the same windows as a no-data batch.
            conf["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        return conf

    def _drain(self, spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
        def process_all_available() -> None:
            for query in queries:
                query.processAllAvailable()

        process_all_available()
        for publish_batch in self.feed:
            publish_batch()
            process_all_available()
        if self.ends_input:
            # The first marker advances the watermark; the second's batch emits the closed windows.
            marker_dir = self._end_marks(spark)
            for marker in (marker_dir / "mark-1", marker_dir / "mark-2"):
                if marker_dir.exists() and not marker.exists():
                    marker.publish_text(f"{_MAX_CLOCK_MICROS}\n")
                    process_all_available()


def _await_any_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until any query terminates, and raise its exception if it failed."""
    while all(query.isActive for query in queries):
        time.sleep(0.2)
    for query in queries:
        if not query.isActive:
            query.awaitTermination()
