"""Deterministic pseudorandom values, derived IDs and HMAC tokens.

Values are hashed from row data, so they do not depend on partitioning or task retries.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.columns import ColumnOrName, as_column

# SHA-256 block size and the HMAC inner and outer pads (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic pseudorandom values per `key`, independent across seeds and salts."""

    key: ColumnOrName
    seed: int | str

    def lot(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit hash of the salt, seed and key."""
        return F.xxhash64(F.lit(f"{salt}/{self.seed}"), self.key)

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer from `low` to `high`, inclusive."""
        return F.pmod(self.lot(salt), F.lit(high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return a Bernoulli sample per key that is true with the given probability."""
        num_buckets = 2**53
        return self.between(salt, 0, num_buckets - 1) < round(probability * num_buckets)

    def new_id(self) -> Column:
        """Derive a UUID-formatted ID from the first 128 bits of the SHA-256 of seed and key."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}/"), self.key), 256)
        return F.regexp_replace(
            digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        )


def hmac_key(spark: SparkSession, secret: bytes) -> Column:
    """Return the padded HMAC keys as a scalar subquery, since literals leak into query plans."""
    if len(secret) > _BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    key_block = secret.ljust(_BLOCK_BYTES, b"\0")
    padded_keys = [
        bytes(byte ^ pad for byte in key_block) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    keys_rdd = spark.sparkContext.parallelize([(padded_keys,)], 1)
    return spark.createDataFrame(keys_rdd, "key array<binary>").scalar()


def hmac_sha256(text: ColumnOrName, key: Column) -> Column:
    """Return the HMAC-SHA256 hex digest using a key from `hmac_key`, or null if `text` is null."""
    inner_digest = F.sha2(F.concat(key[0], as_column(text).cast("binary")), 256)
    return F.sha2(F.concat(key[1], F.unhex(inner_digest)), 256)
