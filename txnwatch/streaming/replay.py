"""Replay a message archive one day at a time to simulate a live stream."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from txnwatch.functions.times import to_utc_date
from txnwatch.runtime.files import SharedPath
from txnwatch.schemas import MESSAGES
from txnwatch.sources.tables import create_file_stream_reader

# Each row group is read by a single task. An archive sorted by receipt time yields one or two files
# per date, so Parquet's default 128 MB row groups would limit parsing a micro-batch to as few cores.
# Payloads rarely repeat, so dictionary encoding would only add overhead.
_SPLITTABLE_PARQUET_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.enable.dictionary": False,
}


def build_daily_replay(
    messages: DataFrame, replay_dir: str
) -> tuple[DataFrame, list[Callable[[], None]]]:
    """Return a message stream and the `feed` callbacks that each publish one day of messages to it.

    The archive is partitioned by receipt date under `replay_dir`, which must be new. A partition
    can have any number of files, which are published to the stream in one atomic rename.
    """
    spark = messages.sparkSession
    staging_dir = SharedPath(spark, replay_dir) / "waiting"
    source_dir = (SharedPath(spark, replay_dir) / "released").make_folder()
    dated_messages = messages.withColumn("day", to_utc_date("received_at"))
    dated_messages.write.options(**_SPLITTABLE_PARQUET_OPTIONS).partitionBy(
        "day"
    ).parquet(str(staging_dir))
    reader = create_file_stream_reader(spark).schema(MESSAGES.ddl)
    stream = reader.parquet(str(source_dir), recursiveFileLookup=True)
    day_partitions = staging_dir.names("day=")
    return stream, [
        partial((staging_dir / day).move_to, source_dir / day) for day in day_partitions
    ]
