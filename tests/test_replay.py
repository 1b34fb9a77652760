"""Tests for the file layout of replay batches."""

from __future__ import annotations

from txnwatch.runtime.session import settings
from txnwatch.streaming.replay import build_daily_replay


def test_daily_batch_from_single_partition_is_read_by_multiple_tasks(spark, tmp_path):
    # The payloads are synthetic and compress poorly.
    archive_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id AS message_id",
        "0 AS topic_partition",
        "id AS topic_offset",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS received_at",
        "sha2(string(id), 512) AS payload",
    )
    _, [release_batch] = build_daily_replay(archive_df, str(tmp_path))
    release_batch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        batch_df = spark.read.parquet(f"{tmp_path}/released")
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000
