"""Utilities for fitting small classifiers on a bounded sample of rows."""

from __future__ import annotations

import warnings
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame

from txnwatch.functions.hashing import KeyedRandom

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# A fit has converged when the relative loss improvement over _PATIENCE steps is below _TOLERANCE.
_PATIENCE = 50
_TOLERANCE = 1e-4
_MAX_STEPS = 10_000


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by the hash of `key`, keeping all rows if within the limit.

    Rows are downsampled before ranking, so the final task reads about `2 * max_rows` rows
    regardless of the number of partitions.
    """
    rng = KeyedRandom(key, "sample")
    fraction = min(1.0, 2 * max_rows / max(1, df.count()))
    return (
        df.filter(rng.chance("thin", fraction)).orderBy(rng.lot("rank")).limit(max_rows)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Objective,
    initial_weights: np.ndarray,
    lower: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize a loss with a known gradient and return the best weights, bounded below by `lower`.

    Uses resilient propagation (Rprop; Igel and Hüsken, 2000). Its per-weight step sizes suit
    features whose frequencies differ by orders of magnitude.
    """
    weights = best_weights = initial_weights
    step_sizes = np.full(len(initial_weights), 0.1)
    last_direction = np.zeros(len(initial_weights))
    best_losses = [np.inf]
    for _ in range(_MAX_STEPS):
        loss, gradient = objective(weights)
        if loss < best_losses[-1]:
            best_weights = weights
        best_losses.append(min(loss, best_losses[-1]))
        if len(best_losses) > _PATIENCE and best_losses[-_PATIENCE] - best_losses[
            -1
        ] < _TOLERANCE * (1 + loss):
            return best_weights
        direction = np.where((weights <= lower) & (gradient > 0), 0, np.sign(gradient))
        sign_product = direction * last_direction
        step_sizes = np.clip(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1e-6,
            1,
        )
        last_direction = np.where(sign_product < 0, 0, direction)
        weights = np.maximum(lower, weights - last_direction * step_sizes)
    warnings.warn(
        f"the fit did not converge in {_MAX_STEPS} steps", RuntimeWarning, stacklevel=2
    )
    return best_weights
