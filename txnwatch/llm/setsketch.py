"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Every element of a set has an exponentially distributed arrival time at each register. A register
stores the minimum in one byte, quantised to a power of the base. The probability that two sets
have the same register value is slightly higher than their Jaccard similarity, and the sketch of a
union is the element-wise maximum of the sketches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnwatch.llm.arrays import GOLDEN_GAMMA, offsets_to_parent_indices, mix64
from txnwatch.llm.workers import iter_batch_slices

# With this base and arrival rate, one byte covers cardinalities from one into the millions.
_BASE = 1.1
_RATE = 20.0

_POINTS_PER_BATCH = 2**17
_SEARCH_STEPS = 16


def sketch(hashes: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Build one row of registers per offset-delimited set of 64-bit hashes (zeros if empty)."""
    min_times = np.empty((len(offsets) - 1, n_registers))
    for batch_slice in iter_batch_slices(
        np.diff(offsets) + 4 * n_registers, _POINTS_PER_BATCH
    ):
        bounds = offsets[batch_slice.start : batch_slice.stop + 1]
        min_times[batch_slice] = _min_arrival_times(
            hashes[bounds[0] : bounds[-1]], bounds, n_registers
        )
    return np.clip(np.floor(1 - np.log(min_times) / np.log(_BASE)), 0, 255).astype(
        np.uint8
    )


def _min_arrival_times(
    hashes: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute the minimum arrival time at each register of each set.

    Each element generates points at exponential intervals and assigns them to random registers.
    It stops once its time exceeds the largest register time in its set, so a set needs about
    `size + n_registers * log(n_registers)` points rather than the product of the two terms.
    """
    min_times = np.full((len(offsets) - 1, n_registers), np.inf)
    set_indices = offsets_to_parent_indices(offsets)
    last_times = np.zeros(len(hashes))
    n_points = 0
    while len(hashes):
        point_indices = np.arange(
            n_points, n_points := n_points + 1 + n_points // 2, dtype=np.uint64
        )
        random_bits = mix64(hashes[:, None] + point_indices * GOLDEN_GAMMA)
        intervals = np.log(((random_bits >> 24).astype(np.int64) + 0.5) / 2**40) / (
            -_RATE * n_registers
        )
        times = last_times[:, None] + np.cumsum(intervals, axis=1)
        register_indices = (
            (random_bits & 0xFFFFFF).astype(np.int64) * n_registers
        ) >> 24
        flat_indices = set_indices[:, None] * n_registers + register_indices
        np.minimum.at(min_times.reshape(-1), flat_indices.ravel(), times.ravel())
        is_active = times[:, -1] < min_times.max(axis=1)[set_indices]
        hashes = hashes[is_active]
        set_indices = set_indices[is_active]
        last_times = times[is_active, -1]
    return min_times


def merge_sketches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge sketches row by row to get the sketch of each union."""
    return np.maximum(a, b)


@dataclass(frozen=True)
class SketchComparison:
    """Register counts for estimating the similarity of pairs of non-empty sets of known size."""

    greater: np.ndarray
    less: np.ndarray
    equal: np.ndarray
    # Relative size of the first set: size_a / (size_a + size_b).
    share: np.ndarray

    @classmethod
    def of(
        cls, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> SketchComparison:
        """Compare the registers row by row."""
        greater = np.count_nonzero(a > b, axis=1)
        less = np.count_nonzero(a < b, axis=1)
        return cls(
            greater, less, a.shape[1] - greater - less, size_a / (size_a + size_b)
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of a Jaccard similarity given the three register counts."""
        p_greater = _greater_register_probability(
            self.share - (1 - self.share) * similarity
        )
        p_less = _greater_register_probability(1 - self.share - self.share * similarity)
        unequal_term = self.greater * np.log(p_greater) + self.less * np.log(p_less)
        return unequal_term + self.equal * np.log1p(-p_greater - p_less)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection, as the log-likelihood is concave."""
        min_share = np.minimum(self.share, 1 - self.share)
        low = np.zeros(len(min_share))
        high = min_share / (1 - min_share)
        for _ in range(_SEARCH_STEPS):
            mid, delta = (low + high) / 2, (high - low) / 100
            is_increasing = self.log_likelihood(mid + delta) > self.log_likelihood(
                mid - delta
            )
            low = np.where(is_increasing, mid - delta, low)
            high = np.where(is_increasing, high, mid + delta)
        return (low + high) / 2

    def may_reach(self, threshold: float, max_false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rejects `similarity >= threshold`.

        The probability of wrongly rejecting a pair is at most `max_false_negative_rate`.
        """
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio > np.log(max_false_negative_rate))


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set's register is greater), given the fraction of the union exclusive to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (_BASE - 1) / _BASE
    ) / np.log(_BASE)
