"""Approximate queries backed by sketches that are far smaller than the ledger."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import desc_with_tie_breakers
from txnwatch.functions.money import from_cents, to_cents
from txnwatch.functions.times import to_utc_date, seconds_between
from txnwatch.operators.joins import alerted_transactions
from txnwatch.operators.relational import top_n, union_all
from txnwatch.operators.rules import HIGH_VALUE, IMPOSSIBLE_TRAVEL, HighValueRule

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_HLL_LOG_REGISTERS = 14

# Both settings keep a quantile's rank error well below 0.1%.
_KLL_ITEMS = 8192
_PERCENTILE_ACCURACY = 10_000

# Latency targets: store a payment within one second and alert on it within two.
PROCESSING_TARGET_SECONDS = 1
DETECTION_TARGET_SECONDS = 2

# A Bloom filter block has eight 64-bit words, and each id sets one bit in every word. At this load
# the false positive rate is about 0.8%, using under two bytes per id.
_FILTER_WORDS = tuple(f"word_{index}" for index in range(8))
_IDS_PER_BLOCK = 48


def daily_user_sketches(ledger: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of `users` per date and category."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LOG_REGISTERS)
    return ledger.groupBy(
        to_utc_date("event_time").alias("event_date"), "merchant_category"
    ).agg(F.count("*").alias("tx_count"), sketch.alias("users"))


def estimated_users() -> Column:
    """Return an aggregate that estimates distinct users across `daily_user_sketches` rows."""
    return F.hll_sketch_estimate(F.hll_union_agg("users"))


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users per date and category."""
    category_window = Window.partitionBy("merchant_category").orderBy(
        F.unix_date("event_date")
    )
    sketch_7d = F.hll_union_agg("users").over(category_window.rangeBetween(-6, 0))
    return sketches.select(
        "event_date",
        "merchant_category",
        "tx_count",
        F.hll_sketch_estimate("users").alias("users_1d"),
        F.hll_sketch_estimate(sketch_7d).alias("users_7d"),
    )


def amount_quantiles(
    ledger: DataFrame, rule: HighValueRule = HighValueRule()
) -> DataFrame:
    """Estimate amount quantiles per category and location, with an exact high-value count.

    The sketch stores integer cents, so each quantile is an observed amount even when it exceeds
    double precision.
    """
    aggregated = (
        ledger.filter(F.isnotnull("amount"))
        .groupBy("merchant_category", "location")
        .agg(
            F.count("*").alias("amount_count"),
            F.count_if(rule.exceeded_by("amount")).alias("above_count"),
            F.kll_sketch_agg_bigint(to_cents("amount"), _KLL_ITEMS).alias("sketch"),
        )
    )

    def get_quantile(rank: float) -> Column:
        return from_cents(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)))

    quantiles = {
        "p50": get_quantile(0.5),
        "p90": get_quantile(0.9),
        "p99": get_quantile(0.99),
    }
    return aggregated.withColumns(quantiles).drop("sketch")


def latency_percentiles(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles and count missed targets, for storage and each rule."""

    def get_latencies(
        df: DataFrame, stage: Column, end_col: str, target_seconds: int
    ) -> DataFrame:
        return df.filter(F.isnotnull(end_col)).select(
            stage.alias("stage"),
            to_utc_date("event_time").alias("event_date"),
            seconds_between("event_time", end_col).alias("seconds"),
            F.lit(target_seconds).alias("target"),
        )

    rule_alerts = alerts.filter(F.col("fraud_type").isin(HIGH_VALUE, IMPOSSIBLE_TRAVEL))
    alerted = alerted_transactions(ledger, rule_alerts)
    latencies = [
        get_latencies(
            ledger, F.lit("processing"), "processing_time", PROCESSING_TARGET_SECONDS
        ),
        get_latencies(
            alerted, F.col("fraud_type"), "detection_time", DETECTION_TARGET_SECONDS
        ),
    ]
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        union_all(latencies)
        .groupBy("stage", "event_date")
        .agg(
            F.count("*").alias("latency_count"),
            F.count_if(F.col("seconds") >= F.col("target")).alias("slow_count"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def build_id_filter(ledger: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the ledger's transaction ids, with one row per block.

    It is sized from the ledger's row count and probed with a join, so the false positive rate holds
    at any scale and the filter does not have to fit on one machine.
    """
    block_count = F.lit(max(1, math.ceil(ledger.count() / _IDS_PER_BLOCK))).cast(
        "bigint"
    )
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in _filter_bits().items())
    blocks = ledger.groupBy(_filter_block(block_count).alias("block")).agg(*word_aggs)
    return blocks.withColumn("block_count", block_count)


def probe_id_filter(ids: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add `maybe_stored` to distinct ids. False positives are possible; false negatives are not."""
    block_count = blocks.agg(F.max("block_count")).scalar()
    bits_unset = (
        F.col(word).bitwiseAND(mask) == 0 for word, mask in _filter_bits().items()
    )
    maybe_stored = F.coalesce(~F.greatest(*bits_unset), F.lit(False))
    return (
        ids.withColumn("block", _filter_block(block_count))
        .join(blocks, "block", "left")
        .select(*ids.columns, maybe_stored.alias("maybe_stored"))
    )


def _filter_block(block_count: Column) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), block_count)


def _filter_bits() -> dict[str, Column]:
    """Return the id's single-bit mask per word, each derived from six bits of a second hash."""
    bit_hash = F.xxhash64(F.lit("bits"), "transaction_id")
    one = F.lit(1).cast("bigint")
    return {
        word: F.call_function(
            "shiftleft",
            one,
            F.shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_FILTER_WORDS)
    }


def merge_frequent_users(
    summary: DataFrame, payments: DataFrame, capacity: int
) -> DataFrame:
    """Merge payments into a Misra-Gries summary of at most `capacity` users.

    The row with a null user holds the exact total payment count n. After any number of merges, a
    user's `count` never overestimates, and underestimates by at most n / (capacity + 1) (Agarwal
    et al., "Mergeable Summaries", 2012).
    """
    delta = payments.rollup("user_id").count()
    counts = (
        delta.unionByName(summary).groupBy("user_id").agg(F.sum("count").alias("count"))
    )
    is_total = F.isnull("user_id")
    cutoff = capacity + 2
    ranked = top_n(
        counts, [is_total.desc(), *desc_with_tie_breakers("count", "user_id")], cutoff
    )
    cutoff_count = F.when(F.col("place") == cutoff, F.col("count")).otherwise(0)
    decrement = F.when(is_total, 0).otherwise(
        F.max(cutoff_count).over(Window.partitionBy())
    )
    decremented = ranked.select("user_id", (F.col("count") - decrement).alias("count"))
    return decremented.filter(F.col("count") > 0)


def heavy_hitter_users(
    summary: DataFrame, capacity: int, min_share: float
) -> DataFrame:
    """Return users who may have at least `min_share` of all payments, with no false negatives."""
    n_total = summary.filter(F.isnull("user_id")).select("count").scalar()
    return (
        summary.filter(F.isnotnull("user_id"))
        .select(
            "user_id",
            F.col("count").alias("estimated_count"),
            n_total.alias("total_count"),
        )
        .filter(
            F.col("estimated_count")
            >= F.col("total_count") * (min_share - 1 / capacity)
        )
    )
