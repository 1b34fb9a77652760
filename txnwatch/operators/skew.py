"""Join and partitioning helpers for data with skewed keys.

Broadcasts are limited to a bounded number of 8-byte key hashes or Bloom filter words. Hashes only
route or prefilter rows, so a collision can cost time but never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.runtime.workspace import materialize

# Session config key for the row count above which a key is hot and is split across tasks.
HOT_KEY_ROWS_SETTING = "spark.txnwatch.busyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000

_MAX_HOT_KEYS = 100_000
_MAX_BATCH_KEYS = 2_000_000

# This many keys per 64-bit word gives a Bloom filter false positive rate of about 1%.
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 2_000_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join a possibly skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle, which is not true of a table just aggregated by the join key.
    Null-safe keys force a new shuffle on both sides, so this join can always be split.
    """
    renamed = lookup.withColumnsRenamed({name: f"_key_{name}" for name in key})
    join_condition = " AND ".join(f"`{name}` <=> `_key_{name}`" for name in key)
    return df.join(renamed, F.expr(join_condition), how).drop(
        *(f"_key_{name}" for name in key)
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, key_col: str, batch_size: int
) -> DataFrame:
    """Prefilter `df`, keeping at least every row whose `key_col` value occurs in `batch`.

    A small batch's key hashes are broadcast, so the subsequent join scans the large table without
    shuffling all of it. For a large batch, `df` is returned unfiltered.
    """
    if batch_size > _MAX_BATCH_KEYS:
        return df
    hashes = batch.select(F.xxhash64(key_col).alias("key_hash"))
    return df.join(
        F.broadcast(hashes), F.xxhash64(key_col) == F.col("key_hash"), "left_semi"
    )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter used to avoid shuffling rows that cannot match any of its keys.

    Its size is capped but it accepts any number of keys: beyond eight million, the false positive
    rate gradually rises.
    """

    key: Sequence[str]
    size: int
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, count: int | None = None) -> KeyBloomFilter:
        """Build a filter over all columns of `keys`. `count` is its row count, if known."""
        count = keys.count() if count is None else count
        size = min(count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        word_index, mask = _bloom_word_and_mask(keys.columns, size)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(keys.columns, size, words)

    def stored(self) -> KeyBloomFilter:
        """Return a materialized copy of the filter for reuse across actions."""
        return replace(self, words=materialize(self.words))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        word_index, mask = _bloom_word_and_mask(self.key, self.size)
        probed = df.join(F.broadcast(self.words), word_index == F.col("_word"), "left")
        is_hit = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(is_hit).select(df.columns), probed.filter(~is_hit).select(
            df.columns
        )


def _bloom_word_and_mask(key: Sequence[str], size: int) -> tuple[Column, Column]:
    """Return the key's word index among `size` words and the mask of its three bit positions."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return F.expr(f"pmod(shiftright({hash_sql}, 18), {size})"), F.expr(" | ".join(bits))


def repartition_by_key(
    df: DataFrame, key: Sequence[str], count: int, rows_per_task: int
) -> DataFrame:
    """Repartition `count` rows by key, targeting about `rows_per_task` rows per partition.

    The session's shuffle partition count does not scale with the input, and AQE sizes partitions by
    shuffle bytes, which is a poor estimate of the work when a task explodes its rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(count / rows_per_task)), *key)


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the `key_hash` of each key whose row count exceeds the hot key threshold.

    Only the 100,000 most frequent keys are returned. Any other key has less than 1/100,000 of the
    rows, which is less than one task's share.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    return (
        df.groupBy(F.xxhash64(key).alias("key_hash"))
        .count()
        .filter(F.col("count") > threshold)
        .orderBy(F.desc("count"), "key_hash")
        .limit(_MAX_HOT_KEYS)
        .select("key_hash")
    )


def mark_hot_keys(
    df: DataFrame, key: str, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Add `is_busy`: whether the key is in `hot_keys`, by default `find_hot_keys(df, key)`."""
    hashes = F.broadcast(find_hot_keys(df, key) if hot_keys is None else hot_keys)
    joined = df.join(hashes, F.xxhash64(key) == F.col("key_hash"), "left")
    return joined.withColumn("is_busy", F.isnotnull("key_hash")).drop("key_hash")


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into regular-key rows, which plain window functions can handle, and hot-key rows.

    Hot-key rows are materialized because chunking a timeline reads them several times.
    """
    marked = mark_hot_keys(df, key, materialize(find_hot_keys(df, key)))
    regular, hot = (
        marked.filter(cond).drop("is_busy") for cond in ("NOT is_busy", "is_busy")
    )
    return regular, materialize(hot)
