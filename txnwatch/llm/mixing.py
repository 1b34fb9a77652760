"""Mix data sources by target weight into shuffled shards of equal size.

Each source's documents are sorted in a seeded random order that repeats every epoch. This sequence
is truncated at the source's target size and split into blocks. `shard_tree` distributes the exact
block quotas across shards. Each shard then selects its blocks through a permutation and shuffles
its documents locally. Document text is only moved after shard assignment. Everything runs in
Spark SQL.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.llm.shard_tree import assign_blocks_to_shards
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime.workspace import materialize

# A prime larger than any quota, so multiplying by it permutes block indices modulo the quota.
_STRIDE = 2**61 - 1


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling and sharding settings. `budget` defaults to the total size of the input."""

    budget: float | None = None
    max_epochs: int = 3
    block_size: int = 2**12
    shard_size: int = 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.block_size, self.shard_size) < 1
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "epochs and sizes must be positive, and the budget not negative"
            )


class Mixture:
    """A document mixture defined by a table of `source` and `weight`. Size defaults to word count.

    Each source's sampled size is within half a document of its target, and results are
    deterministic regardless of input partitioning. Null is treated as a regular source. Sources
    without a positive weight are excluded, as are null or empty texts. Documents are never split,
    so a long document may produce an oversized shard. Rows with the same id, source and text are
    all counted and are sampled together. Empty input produces an empty mixture.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        config: MixtureConfig = MixtureConfig(),
        size: Column | None = None,
    ) -> None:
        self._documents, self._recipe = documents, config
        self._lot = F.xxhash64(F.lit(config.seed), "doc_id", "text")
        size = F.greatest(
            word_count() if size is None else size.cast("bigint"), F.lit(0)
        )
        self._sizes = materialize(
            documents.select(
                "doc_id", "source", self._lot.alias("lot"), size.alias("size")
            )
        )
        self.targets = materialize(compute_source_targets(self._sizes, weights, config))

    def rows(self) -> DataFrame:
        """Return one row per sampled document and epoch. `shard` and `position` define the order.

        `epoch`, `shard` and `position` replace input columns of the same name. Others are kept.
        """
        placement_cols = ("epoch", "shard", "position")
        keyed_documents = self._documents.drop(*placement_cols).select(
            "source", self._lot.alias("lot"), F.struct("*").alias("row")
        )
        sharded_documents = lookup_join(
            keyed_documents, self._placements(), ["source", "lot"], "inner"
        )
        return _shuffle_locally(sharded_documents).select("row.*", *placement_cols)

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Includes its `size`, its source's size and `target`, its total sampled size (`taken`) and
        its output locations (`places`).
        """
        placement = F.struct("epoch", "shard", "position")
        placements = (
            _shuffle_locally(self._placements())
            .groupBy("source", "lot")
            .agg(F.sort_array(F.collect_list(placement)).alias("places"))
        )
        document_usage = lookup_join(
            lookup_join(self._sizes, placements, ["source", "lot"]),
            self.targets,
            ["source"],
        )
        placements_or_empty = F.coalesce("places", F.array())
        return document_usage.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(placements_or_empty)).alias("taken"),
            "source",
            placements_or_empty.alias("places"),
        )

    def _placements(self) -> DataFrame:
        """Assign a `shard` to each document (`source`, `lot`) for every `epoch` that samples it."""
        config, num_blocks = self._recipe, F.col("blocks")
        quotas = self.targets.withColumn(
            "blocks", F.ceil(F.col("target") / config.block_size)
        )
        total_blocks = quotas.agg(F.sum(num_blocks)).first()[0] or 0
        num_shards = max(
            1, math.ceil(total_blocks * config.block_size / config.shard_size)
        )
        slot_indices = F.sequence("first", F.col("first") + num_blocks - 1)
        slots = assign_blocks_to_shards(quotas, num_shards, config.seed).select(
            "source", F.explode(slot_indices).alias("turn"), "shard"
        )

        midpoint = F.col("epoch") * F.col("source_size") + F.col("middle")
        block_index = F.floor(midpoint / config.block_size).cast("decimal(18,0)")
        slot_index = F.pmod(
            block_index * _STRIDE + F.xxhash64(F.lit(config.seed), "source"), num_blocks
        )
        samples = (
            _compute_document_midpoints(self._sizes, quotas)
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
            )
            .filter(midpoint < F.col("target"))
            .select("source", "lot", "epoch", slot_index.cast("bigint").alias("turn"))
        )
        # Force a sort-merge join. Spark would otherwise estimate the size of the exploded slots
        # from the small quotas table and broadcast them.
        return lookup_join(
            samples, slots.hint("merge"), ["source", "turn"], "inner"
        ).drop("turn")


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the document count (`documents`), `source_size` and `target` of each `source`.

    The budget is allocated in proportion to weight. Each target is capped at `max_epochs` times the
    source's size and the excess is redistributed (water-filling). Sources reach their caps in order
    of cap / weight, so the final size per unit weight is the maximum that any such prefix of capped
    sources leaves for the rest. Multiple weights for the same source are summed.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_epochs
    weights_by_source = weights.filter((weight > 0) & (weight < math.inf)).groupBy(
        "source"
    )
    source_stats = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weighted_sources = lookup_join(
        source_stats,
        weights_by_source.agg(F.sum(weight.cast("double")).alias("weight")),
        ["source"],
    )

    cap_window = Window.orderBy((cap / weight).desc(), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    uncapped_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    budget = (
        F.sum("source_size").over(full_window)
        if config.budget is None
        else F.lit(config.budget)
    )
    cap_sum = F.sum(F.when(weight > 0, cap))
    size_per_weight = (
        budget - cap_sum.over(full_window) + cap_sum.over(uncapped_window)
    ) / F.sum(weight).over(uncapped_window)
    target = F.when(
        weight > 0, F.least(cap, weight * F.max("level").over(full_window))
    ).otherwise(0.0)
    return weighted_sources.withColumn("level", size_per_weight).select(
        *source_stats.columns, target.alias("target")
    )


def _compute_document_midpoints(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compute each document's midpoint offset (`middle`) in its source, ordered by hash (`lot`).

    A source with n documents is split into sqrt(n) hash ranges, so the prefix sums within and
    across ranges each process at most about sqrt(n) rows per task.
    """
    size = F.col("size")
    num_ranges = F.ceil(F.sqrt("documents"))
    document_sizes = (
        sizes.filter(size > 0).groupBy("source", "lot").agg(F.sum(size).alias("size"))
    )
    with_ranges = lookup_join(document_sizes, quotas, ["source"], "inner").withColumn(
        "range", F.floor(F.col("lot") / 2.0**64 * num_ranges)
    )
    range_offsets = (
        with_ranges.groupBy("source", "range")
        .agg(F.sum(size).alias("size"))
        .withColumn(
            "start",
            F.sum(size).over(Window.partitionBy("source").orderBy("range")) - size,
        )
        .drop("size")
    )
    cumulative_size = F.sum(size).over(
        Window.partitionBy("source", "range").orderBy("lot")
    )
    with_offsets = lookup_join(
        with_ranges.withColumn("reached", cumulative_size),
        range_offsets,
        ["source", "range"],
        "inner",
    )
    return with_offsets.withColumn(
        "middle", F.col("start") + F.col("reached") - size / 2
    )


def _shuffle_locally(sharded_documents: DataFrame) -> DataFrame:
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("lot", "epoch"), "source"
    )
    return sharded_documents.withColumn(
        "position", F.row_number().over(shard_window) - 1
    )
