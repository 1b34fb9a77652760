"""Compare hash bucket members pairwise in bounded-size tasks, without materializing the pairs.

A bucket's members belong to *groups* that need no internal comparison, such as texts already known
to be connected. The largest group (the *bulk*) and the remaining members are split into blocks
separately. A *tile* is a pair of blocks, at most one of which is a bulk block. Any two members of
different groups are compared in exactly one tile of their bucket, and a single-group bucket
produces no tiles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.workers import ship_library
from txnwatch.operators.skew import lookup_join


def assign_blocks(members_df: DataFrame, capacity: int) -> DataFrame:
    """Assign a `block` to each member (`bucket`, `id`, `group`, `weight`) of a multi-group bucket.

    Each block has a total weight of about `capacity`. The first `rest_blocks` of a bucket's
    `blocks` hold the members outside its largest group.
    """
    rest_weight = F.col("weight") - F.col("bulk.weight")
    multi_group_buckets_df = (
        members_df.groupBy("bucket", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "group")).alias("bulk"),
            F.sum("weight").alias("weight"),
        )
        .filter(rest_weight > 0)
        .select(
            "bucket",
            F.col("bulk.group").alias("bulk_group"),
            F.ceil(rest_weight / capacity).alias("rest_blocks"),
            F.ceil(F.col("bulk.weight") / capacity).alias("bulk_blocks"),
        )
    )
    id_hash = F.xxhash64("id")
    rest_blocks = F.col("rest_blocks")
    block = F.when(
        F.col("group") == F.col("bulk_group"),
        rest_blocks + F.pmod(id_hash, "bulk_blocks"),
    )
    return lookup_join(members_df, multi_group_buckets_df, ["bucket"], "inner").select(
        *members_df.columns,
        block.otherwise(F.pmod(id_hash, rest_blocks)).alias("block"),
        rest_blocks,
        (rest_blocks + F.col("bulk_blocks")).alias("blocks"),
    )


def compare_blocks(
    blocks_df: DataFrame,
    payload_df: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to each tile's members (`bucket`, `id`, `group`) joined with `payload_df`."""
    ship_library(blocks_df.sparkSession)
    block = F.col("block")
    partner = F.col("partner")
    rest_blocks = F.col("rest_blocks")
    partner_limit = F.when(block < rest_blocks, F.col("blocks")).otherwise(rest_blocks)
    partner_blocks = F.array_remove(F.sequence(F.lit(0), partner_limit - 1), block)
    tile_members_df = blocks_df.withColumn("partner", F.explode(partner_blocks)).select(
        "bucket",
        "id",
        "group",
        F.least(block, partner).alias("low"),
        F.greatest(block, partner).alias("high"),
        (block < partner).alias("is_low"),
        # Pairs within a non-bulk block are compared in the tile it shares with the first bulk block.
        ((block > partner) | (partner == rest_blocks)).alias("is_met"),
    )
    tiles = tile_members_df.join(payload_df, "id").groupBy("bucket", "low", "high")
    return tiles.applyInArrow(lambda tile: compare(tile), schema)


def get_pair_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of the pairs to compare in this tile."""
    ids, groups, is_left, is_right = (
        tile[name].to_numpy() for name in ("id", "group", "is_low", "is_met")
    )
    dedup_mask = ~is_left | (ids[:, None] < ids)
    return np.nonzero(
        is_left[:, None] & is_right & dedup_mask & (groups[:, None] != groups)
    )
