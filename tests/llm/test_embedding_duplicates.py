"""Test cross-polytope LSH and embedding deduplication against brute-force cosine similarity."""

import math

import numpy as np

from tests.llm.corpus import reference_components, with_conflicting_columns
from txnwatch.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from txnwatch.llm.embedding_duplicates import find_embedding_duplicates

SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert (hadamard_transform(np.eye(16)) == expected).all()


def test_pairs_at_threshold_collide_and_orthogonal_pairs_rarely_do():
    base, orthogonal = np.random.default_rng(5).normal(size=(2, 600, 100))
    base = l2_normalize(base)
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    lsh = CrossPolytopeLSH(bits=22, cosine=0.9, recall=0.99, probes=6)
    base_keys = lsh.buckets(base)

    def collision_rate(vectors):
        keys = lsh.buckets(vectors)
        return (
            ((base_keys[:, :, :1] == keys) | (keys[:, :, :1] == base_keys))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(0.9 * base + math.sqrt(0.19) * orthogonal) >= 0.97
    assert collision_rate(orthogonal) < 0.01
    assert (lsh.buckets(base[7:8]) == base_keys[7]).all()


def test_link_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(size=64) + stddev * rng.normal(size=(size, 64))
        for size, stddev in [(150, 0.02), (60, 0.33), (20, 0.0), (40, 0.25), (200, 9.0)]
    ]
    vectors = rng.permutation(np.concatenate(clusters)).astype(np.float32)
    is_similar = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.9
    )
    groups = reference_components(range(len(vectors)), np.argwhere(is_similar).tolist())
    input_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = find_embedding_duplicates(input_df, recall=1 - 1e-6, block_vectors=16)
    expected = [(i, is_similar[i].sum() - 1, groups[i], i == groups[i]) for i in groups]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_invalid_and_mismatched_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1.0, 2.0]),
    ]
    rows += [
        (21, [1e30, 2e30]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (24, [0.5] * 700),
    ]
    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "id", "vector", "n_links"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23, 24)]
    expected += [(20, 1, 20, True), (21, 1, 20, False)]
    assert sorted(map(tuple, find_embedding_duplicates(input_df).collect())) == sorted(
        expected
    )


def test_empty_table(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
