"""Test mixture targets against reference water-filling, and the shard tree's distribution."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import is_native, with_conflicting_columns
from txnwatch.llm.mixing import Mixture, MixtureConfig
from txnwatch.llm.shard_tree import assign_blocks_to_shards, sample_hypergeometric

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "hot": 1,
    "mid": 2,
    "tiny": 3,
    "small": 1,
    None: 2,
    "blank": 3,
    "unwanted": 0,
}
RECIPE = MixtureConfig(block_size=50, shard_size=1000)


def make_corpus():
    rng = random.Random(0)
    counts = {
        "hot": 600,
        "mid": 200,
        "tiny": 2,
        "small": 50,
        None: 150,
        "unwanted": 9,
        "other": 9,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "word\t" * rng.randint(1, 30), source) for n, source in enumerate(sources)
    ]
    edge_cases = [(5000, None, "blank"), (5001, " ", "hot"), (None, "a b", "mid")]
    return [*rows, rows[0], *edge_cases, (5002, "long " * 400, "hot")]


def make_mixture(spark, rows, config=RECIPE, partitions=2):
    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "lot", "shard", "row"
    )
    weights_df = spark.createDataFrame(WEIGHTS.items(), "source string, weight int")
    return Mixture(input_df.repartition(partitions), weights_df, config)


def expected_source_targets(sizes):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        level = remaining_budget / sum(
            WEIGHTS.get(source, 0) for source in sizes.keys() - capped
        )
        over_cap = {
            source
            for source in sizes
            if level * WEIGHTS.get(source, 0) > 3 * sizes[source]
        }
        if over_cap == capped:
            return {
                name: min(3 * sizes[name], level * WEIGHTS.get(name, 0))
                for name in sizes
            }
        capped = over_cap


def test_samples_follow_hypergeometric_distribution(spark):
    population = 50
    successes = 20
    draws = 15
    trials = 20_000
    arguments = (
        F.lit(value).cast("bigint") for value in (population, successes, draws)
    )
    counts_df = (
        spark.range(trials)
        .groupBy(sample_hypergeometric(*arguments, F.col("id")))
        .count()
    )
    observed = dict(counts_df.collect())
    for value in range(draws + 1):
        n_outcomes = math.comb(successes, value) * math.comb(
            population - successes, draws - value
        )
        expected = trials * n_outcomes / math.comb(population, draws)
        assert abs(observed.get(value, 0) - expected) <= 4 * math.sqrt(expected) + 1


@pytest.mark.parametrize("further_sources, spread", [(0, 1), (300, 2)])
def test_assigns_each_block_once_to_balanced_shards(spark, further_sources, spread):
    quotas = {"a": 4000, "b": 700, None: 1, "none": 0} | {
        str(n): 2 for n in range(further_sources)
    }
    quotas_df = spark.createDataFrame(quotas.items(), "source string, blocks bigint")
    assigned = defaultdict(list)
    shard_sizes = Counter()
    for row in assign_blocks_to_shards(quotas_df, 13, seed=1).collect():
        assigned[row.source] += range(row.first, row.first + row.blocks)
        shard_sizes[row.shard] += row.blocks
        assert row.source != "b" or 25 < row.blocks < 85
    assert all(
        sorted(assigned[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert sorted(shard_sizes) == list(range(13))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= spread


def test_mixture_meets_targets_and_is_deterministic(spark):
    rows = make_corpus()
    sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += (size := len((text or "").split()))
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    usage_df = make_mixture(spark, rows).usage()
    assert is_native(usage_df)
    usage_rows = usage_df.collect()
    targets = expected_source_targets(sizes)
    assert len(usage_rows) == len(rows) and all(
        row.taken <= 3 * row.size for row in usage_rows
    )
    assert targets["small"] == 3 * sizes["small"] and targets["other"] == 0
    for source, target in targets.items():
        source_rows = [row for row in usage_rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_doc_sizes[source] / 2
        )

    mixed = make_mixture(spark, rows[::-1], partitions=5).rows().collect()
    planned = Counter(
        (row.doc_id, *placement[:2]) for row in usage_rows for placement in row.places
    )
    assert Counter((row.doc_id, row.epoch, row.shard) for row in mixed) == planned
    assert {row.lot for row in mixed} == {"extra"}
    shard = [row for row in mixed if row.shard == 3]
    assert [row.position for row in shard] == list(range(len(shard)))
    assert sum(a.source != b.source for a, b in zip(shard, shard[1:])) > len(shard) / 2


def test_oversized_budget_is_capped_at_max_epochs(spark):
    rows = [(1, "a b", "hot"), (2, "c", "mid")]
    usage_rows = (
        make_mixture(spark, rows, MixtureConfig(budget=1000, max_epochs=2))
        .usage()
        .collect()
    )
    assert sorted((row.target, row.taken) for row in usage_rows) == [(2, 2), (4, 4)]


@pytest.mark.parametrize("rows", [[], [(1, None, "hot")]])
def test_empty_or_null_input_returns_no_rows(spark, rows):
    assert make_mixture(spark, rows).rows().collect() == []
