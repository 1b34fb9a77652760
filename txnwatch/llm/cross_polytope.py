"""Cross-polytope hashing (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

Each vector is randomly rotated and hashed to the index and sign of its largest-magnitude
coordinate. Several such hashes form the bucket key for one table. Multi-probe lookup also checks
the buckets for the next largest coordinates, which greatly reduces the number of tables needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from txnwatch.llm.arrays import GOLDEN_GAMMA, mix64

# Three rounds of sign flips and Hadamard transforms approximate a random rotation
# once the dimension reaches about _MIN_DIMENSION.
_ROTATION_ROUNDS = 3
_MIN_DIMENSION = 64
_CANDIDATE_VERTICES = 3

_TRIAL_PAIRS = 256
_TRIAL_TABLES = 16
_COORDINATES_PER_BATCH = 2**18


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis.

    The length of that axis must be a power of two.
    """
    half = len(values) // 2
    for _ in range(half.bit_length()):
        result = np.empty_like(values)
        np.add(values[:half], values[half:], out=result[0::2])
        np.subtract(values[:half], values[half:], out=result[1::2])
        values = result
    return values


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with `2 ** bits` buckets per table.

    Uses enough tables to find pairs with similarity `cosine` with probability `recall`.
    """

    bits: int
    cosine: float
    recall: float
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. The first probe is the home bucket.

        A vector's keys are independent of the other vectors in the batch.
        """
        return self.buckets_in(vectors, _estimate_num_tables(self, vectors.shape[1]))

    def buckets_in(self, vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return bucket keys as in `buckets`, for a given number of tables."""
        padded_dim = max(_MIN_DIMENSION, 1 << (vectors.shape[1] - 1).bit_length())
        num_full_hashes, remaining_bits = divmod(self.bits, padded_dim.bit_length())
        # The last hash uses fewer coordinates so that it yields only the remaining bits.
        hash_dims = [padded_dim] * num_full_hashes + [2**remaining_bits // 2] * (
            remaining_bits > 0
        )
        shape = (len(hash_dims), _ROTATION_ROUNDS, padded_dim, num_tables, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        batch_size = max(1, _COORDINATES_PER_BATCH // (padded_dim * num_tables))
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return np.concatenate(
            [self._probe(batch, hash_dims, signs) for batch in batches]
        )

    def _probe(
        self, vectors: np.ndarray, hash_dims: list[int], signs: np.ndarray
    ) -> np.ndarray:
        """Compute probe keys by beam search for the lowest-cost vertex combinations across hashes."""
        (num_vectors, input_dim), (_, _, padded_dim, num_tables, _) = (
            vectors.shape,
            signs.shape,
        )
        padded = np.zeros((padded_dim, 1, num_vectors), np.float32)
        padded[:input_dim, 0] = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).T
        keys = mix64(
            np.arange(num_tables, dtype=np.uint64) + np.uint64(input_dim << 32)
        )[:, None]
        costs = np.zeros((num_vectors, num_tables, 1), np.float32)
        for hash_dim, hash_signs in zip(hash_dims, signs):
            rotated = padded
            for round_signs in hash_signs:
                rotated = hadamard_transform(rotated * round_signs)
            vertices, vertex_costs = _nearest_vertices(
                np.ascontiguousarray(rotated[:hash_dim].T)
            )
            keys = mix64(keys + GOLDEN_GAMMA)[..., None] + vertices[:, :, None]
            costs = (costs[..., None] + vertex_costs[:, :, None]).reshape(
                num_vectors, num_tables, -1
            )
            best_indices = np.argsort(costs, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys.reshape(costs.shape), best_indices, -1)
            costs = np.take_along_axis(costs, best_indices, -1)
        return mix64(keys).view(np.int64)


def first_collision_bucket(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return, for each pair, the smallest home bucket key of either vector that the other probes.

    `a` and `b` are outputs of `buckets`, and every pair must collide in at least one table.
    """
    home_buckets = np.concatenate([a[:, :, 0], b[:, :, 0]], axis=1)
    collisions = np.concatenate(
        [_is_home_bucket_probed(a, b), _is_home_bucket_probed(b, a)], axis=1
    )
    return np.where(collisions, home_buckets, np.iinfo(np.int64).max).min(axis=1)


def _is_home_bucket_probed(
    indexed_buckets: np.ndarray, query_buckets: np.ndarray
) -> np.ndarray:
    return (indexed_buckets[:, :, :1] == query_buckets).any(axis=2)


def _nearest_vertices(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest vertices along the last axis and their squared gaps to the top score."""
    scores = np.concatenate([points, -points], axis=-1)
    vertices, top_scores = [], []
    for _ in range(min(_CANDIDATE_VERTICES, scores.shape[-1])):
        vertices.append(scores.argmax(axis=-1, keepdims=True))
        top_scores.append(np.take_along_axis(scores, vertices[-1], -1))
        np.put_along_axis(scores, vertices[-1], -np.inf, -1)
    gaps = top_scores[0] - np.concatenate(top_scores, axis=-1)
    return np.concatenate(vertices, axis=-1).astype(np.uint64), gaps * gaps


@lru_cache(maxsize=64)
def _estimate_num_tables(hashing: CrossPolytopeLSH, input_dim: int) -> int:
    """Estimate the number of tables needed to reach the target recall.

    The per-table collision probability has no closed form, so it is measured on seeded random pairs.
    """
    first, orthogonal = np.random.default_rng(0).normal(
        size=(2, _TRIAL_PAIRS, max(2, input_dim))
    )
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    orthogonal -= first * (first * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    second = hashing.cosine * first + math.sqrt(1 - hashing.cosine**2) * orthogonal
    a, b = (hashing.buckets_in(vectors, _TRIAL_TABLES) for vectors in (first, second))
    collisions = _is_home_bucket_probed(a, b) | _is_home_bucket_probed(b, a)
    collision_prob = (collisions.sum() + 1) / (collisions.size + 2)
    return math.ceil(math.log1p(-hashing.recall) / math.log1p(-collision_prob))
