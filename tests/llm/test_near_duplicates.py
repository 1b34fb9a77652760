"""Test SetSketch and near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents,
    random_words,
    reference_components,
    with_conflicting_columns,
)
from txnwatch.llm import setsketch
from txnwatch.llm.arrays import lengths_to_offsets
from txnwatch.llm.components import connected_components
from txnwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from txnwatch.llm.tiles import compare_blocks, assign_blocks, get_pair_indices

NUM_REGISTERS = 336


def build_sketches(*sets):
    return setsketch.sketch(
        np.concatenate(sets), lengths_to_offsets([len(s) for s in sets]), NUM_REGISTERS
    )


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_sketches_are_mergeable_and_batch_independent():
    a = random_hashes(1, 5000)
    b = random_hashes(2, 40)
    single = random_hashes(3, 1)
    sketch_a, sketch_b, sketch_union, sketch_single, sketch_empty = build_sketches(
        a, b, np.concatenate([b, a, b]), single, single[:0]
    )
    assert (setsketch.merge_sketches(sketch_a, sketch_b) == sketch_union).all()
    assert (build_sketches(single)[0] == sketch_single).all() and sketch_single.all()
    assert not sketch_empty.any()


@pytest.mark.parametrize(
    "shared, only_a, only_b", [(400, 50, 50), (80, 0, 20), (100, 100, 200)]
)
def test_jaccard_estimate_is_unbiased_and_prefilter_keeps_matches(
    shared, only_a, only_b
):
    union_size = shared + only_a + only_b
    pools = [random_hashes(seed, union_size) for seed in range(200)]
    a = build_sketches(*(pool[: shared + only_a] for pool in pools))
    b = build_sketches(*(pool[only_a:] for pool in pools))
    sizes = np.full(200, shared + only_a), np.full(200, shared + only_b)
    comparison = setsketch.SketchComparison.of(a, b, *sizes)
    assert comparison.estimate().mean() == pytest.approx(shared / union_size, abs=0.006)
    assert comparison.estimate().std() < 0.025
    assert (comparison.may_reach(0.8, 1e-6) == (shared / union_size >= 0.8)).all()


def test_cross_group_pairs_are_compared_once_in_bounded_tiles(spark):
    members = [(1, i, 0 if i < 60 else i // 3, 1) for i in range(100)]
    members += [(2, i, 0, 1) for i in range(60)] + [(3, 5, 0, 1), (3, 99, 33, 1)]
    blocks = assign_blocks(
        spark.createDataFrame(members, ["bucket", "id", "group", "weight"]), 10
    )

    def emit_pairs(tile):
        ids, (a, b) = tile["id"].to_numpy(), get_pair_indices(tile)
        columns = tile["bucket"].take(a), ids[a], ids[b], np.full(len(a), len(tile))
        return pa.table(list(columns), ["bucket", "a", "b", "size"])

    schema = "bucket bigint, a bigint, b bigint, size bigint"
    pairs = compare_blocks(blocks, spark.range(100), emit_pairs, schema).collect()
    expected = [
        (x[0], x[1], y[1])
        for x, y in combinations(members, 2)
        if x[0] == y[0] and x[2] != y[2]
    ]
    assert sorted((row.bucket, *sorted((row.a, row.b))) for row in pairs) == sorted(
        expected
    )
    assert max(row.size for row in pairs) < 40


def test_connected_components_on_graph_too_large_for_one_task(spark):
    edges = (
        [(i, i + 1) for i in range(-10, 30)]
        + [(500, i) for i in range(100, 130)]
        + [(99, 98)]
    )
    result_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), task_links=12
    )
    assert dict(result_df.collect()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for replacement in random_words(("edit", seed), n_edits):
        words[rng.randrange(len(words))] = replacement
    return words


def make_edge_case_texts():
    original = random_words("a", 120)
    long_doc = random_words("long", 60_000)
    chain_words = random_words("chain", 160)
    variant = apply_random_edits(original, "relative", 14)
    texts = [apply_random_edits(original, seed, seed % 12) for seed in range(90)]
    texts += [apply_random_edits(variant, seed, seed % 4) for seed in range(50)]
    texts += [chain_words[start : start + 100] for start in range(0, 60, 8)]
    texts += [random_words(seed, 1 + seed) for seed in range(40)] + [
        long_doc,
        apply_random_edits(long_doc, 1, 500),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "Word",
        "word\r\n",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 9,
    ]
    # The first two texts share exactly four of five bigrams.
    texts += ["p q r s t", "p q r s t u", "x x", "nul\x00 byte"]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize("size, block_shingles", [(2, 6000), (5, 2**18)])
def test_groups_match_brute_force(spark, size, block_shingles):
    texts = make_edge_case_texts()
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 5 * overlap >= 4 * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    groups = reference_components(sets, edges)
    input_df = make_documents(spark, [*texts.items(), (3, texts[3]), (None, texts[4])])
    result_df = find_near_duplicates(
        with_conflicting_columns(input_df, "id", "kept"),
        SimilarityConfig(size),
        block_shingles,
    )
    expected = [
        (doc_id, len(sets[doc_id]), groups[doc_id], doc_id == groups[doc_id])
        for doc_id in sets
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A b  c"),
        (1, "A b  c"),
        (3, None),
        (4, None),
        (None, "a b c"),
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, rows), "kept", "row", "repeat"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "3",
        "4",
        "None",
    ]


def test_empty_table(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
