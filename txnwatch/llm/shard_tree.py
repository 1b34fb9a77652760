"""Assign source blocks to equal-sized shards using a tree of multivariate hypergeometric draws.

Each node holds a range of shards and a contiguous run of blocks from each source. The first half
of its shards receives an exactly proportional number of blocks, sampled without replacement across
all sources. The leaves end up with the same source distribution as a global shuffle would produce,
but only counts are moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import let, trunc_div, named_struct

# A node stores its sources in one array, so hash them into buckets (`panel`) of about this size.
_PANEL_SOURCES = 256
_LEVELS_PER_STAGE = 8
# Sample within this many standard deviations of the mean, plus a margin of this many values.
_TAIL_SIGMAS = 10


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement, seeded by `seed`.

    Uses the Gumbel-max trick: a single pass accumulates the ratios of consecutive probabilities
    and keeps the value with the highest log probability plus Gumbel noise. This samples from the
    actual distribution without computing factorials.
    """
    mean = draws * (successes / F.greatest(population, F.lit(1)))
    radius = _TAIL_SIGMAS * (F.sqrt(mean) + 1)
    low = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - radius))
    high = F.least(draws, successes, F.ceil(mean + radius))

    def update_argmax(acc: Column, value: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, value), 12) + 0.5) / 2.0**52
        candidate = named_struct(
            score=acc["log_weight"] - F.log(-F.log(uniform)), value=value
        )
        log_numerator = F.log(successes - value) + F.log(draws - value)
        log_denominator = F.log(value + 1) + F.log(
            population - successes - draws + value + 1
        )
        return named_struct(
            log_weight=acc["log_weight"] + log_numerator - log_denominator,
            best=F.greatest(acc["best"], candidate),
        )

    initial_state = named_struct(
        log_weight=0.0, best=named_struct(score=-math.inf, value=low)
    )
    return F.aggregate(F.sequence(low, high), initial_state, update_argmax)["best"][
        "value"
    ]


def assign_blocks_to_shards(
    quotas_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Split each `source`'s `blocks` into contiguous runs (`shard`, `source`, `first`, `blocks`).

    A source's runs cover its blocks exactly once. Shard sizes differ by at most one block per
    source bucket.
    """
    quotas_df = quotas_df.filter("blocks > 0")
    n_buckets = max(1, math.ceil(quotas_df.count() / _PANEL_SOURCES))
    run = named_struct(
        source=F.col("source"), first=F.lit(0).cast("bigint"), blocks=F.col("blocks")
    )
    nodes_df = quotas_df.groupBy(
        F.pmod(F.xxhash64("source"), n_buckets).alias("panel")
    ).agg(
        F.lit(0).cast("bigint").alias("shard"),
        F.lit(n_shards).cast("bigint").alias("shards"),
        F.sort_array(F.collect_list(run)).alias("runs"),
    )
    children = F.inline_outer(_split_node(seed))
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(min(2**level, 4096), "panel", "shard")
        nodes_df = nodes_df.select("panel", children)
    # Rotate shard ids by a per-bucket offset to spread remainder blocks across shards.
    shard = F.pmod(F.col("shard") + F.pmod(F.xxhash64("panel"), n_shards), n_shards)
    return nodes_df.select(shard.alias("shard"), F.inline("runs"))


def _split_node(seed: int) -> Column:
    """Split a node into two children, dropping empty ones. A leaf becomes its own right child."""
    shard = F.col("shard")
    n_shards = F.col("shards")
    runs = F.col("runs")
    n_left_shards = trunc_div(n_shards, F.lit(2))
    total_blocks = F.aggregate(
        runs, F.lit(0).cast("bigint"), lambda acc, run: acc + run["blocks"]
    )

    def sample_run(acc: Column, run: Column) -> Column:
        run_seed = F.xxhash64(F.lit(seed), shard, n_shards, run["source"])
        return let(
            sample_hypergeometric(
                acc["population"], run["blocks"], acc["draws"], run_seed
            ),
            lambda n_sampled: named_struct(
                population=acc["population"] - run["blocks"],
                draws=acc["draws"] - n_sampled,
                drawn=F.concat(acc["drawn"], F.array(n_sampled)),
            ),
        )

    def build_left_run(run: Column, n_sampled: Column) -> Column:
        return named_struct(source=run["source"], first=run["first"], blocks=n_sampled)

    def build_right_run(run: Column, n_sampled: Column) -> Column:
        first_block = run["first"] + n_sampled
        n_blocks = run["blocks"] - n_sampled
        return named_struct(source=run["source"], first=first_block, blocks=n_blocks)

    def build_children(sampled_counts: Column) -> Column:
        left_runs, right_runs = (
            F.filter(
                F.zip_with(runs, sampled_counts, build_run),
                lambda run: run["blocks"] > 0,
            )
            for build_run in (build_left_run, build_right_run)
        )
        return F.array(
            named_struct(shard=shard, shards=n_left_shards, runs=left_runs),
            named_struct(
                shard=shard + n_left_shards,
                shards=n_shards - n_left_shards,
                runs=right_runs,
            ),
        )

    empty_array = F.array().cast("array<bigint>")
    initial_state = named_struct(
        population=total_blocks,
        draws=trunc_div(total_blocks * n_left_shards, n_shards),
        drawn=empty_array,
    )
    children = let(
        F.aggregate(runs, initial_state, sample_run)["drawn"], build_children
    )
    return F.filter(children, lambda node: F.size(node["runs"]) > 0)
