"""Balanced sampling by the cube method (Deville and Tillé 2004).

Each unit has an inclusion probability and contributes to two balancing totals: words and rows. The flight phase
repeatedly moves the probabilities through the null space of those two constraints until another reaches 0 or 1,
stepping forwards or backwards at random so that each keeps its expected value. The landing phase rounds the few
that remain.
"""

import random
from collections.abc import Sequence

import numpy as np

LANDING_UNITS = 10
TOLERANCE = 1e-9
# In the landing phase, an error of one row costs as much as a word error of this fraction of the mean row length.
ROW_COST = 0.05


def run_flight_phase(
    probs: Sequence[float],
    words: Sequence[int],
    rows: Sequence[int],
    rng: random.Random,
) -> np.ndarray:
    """Resolve all but at most `LANDING_UNITS` probabilities to 0 or 1, preserving expected word and row totals.

    Each step targets the largest undecided unit, so those left for the landing phase are small and add
    little rounding error.
    """
    probs, words, rows = (np.array(values, float) for values in (probs, words, rows))
    undecided = np.argsort(-words, kind="stable")
    while (
        len(undecided := undecided[np.abs(probs[undecided] - 0.5) < 0.5 - TOLERANCE])
        > LANDING_UNITS
    ):
        active_probs = probs[undecided]
        direction = _null_vector(words[undecided], rows[undecided])
        rate_to_one = direction / (1 - active_probs)
        rate_to_zero = -direction / active_probs
        forward_step = 1 / max(rate_to_one.max(), rate_to_zero.max())
        back_step = -1 / min(rate_to_one.min(), rate_to_zero.min())
        probs[undecided] = active_probs + direction * (
            forward_step
            if rng.random() * (forward_step + back_step) < back_step
            else -back_step
        )
    result = np.abs(probs.round())
    result[undecided] = probs[undecided]
    return result


def run_landing_phase(
    probs: np.ndarray, words: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Round the probabilities left by the flight phase, searching exhaustively for the least error in the totals."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    row_cost = ROW_COST * max(1.0, words.sum() / rows.sum())
    costs = (deltas * words[undecided]).sum(axis=1) ** 2 + (
        row_cost * (deltas * rows[undecided]).sum(axis=1)
    ) ** 2
    rounded = probs.copy()
    rounded[undecided] = roundings[costs.argmin()]
    return rounded


def _null_vector(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the direction that preserves both totals and maximises the change in the first unit free to move."""
    rows = rows / np.sqrt((rows * rows).sum())
    orthogonal = words - rows * (words * rows).sum()
    norm = np.sqrt((orthogonal * orthogonal).sum())
    orthogonal = (
        orthogonal / norm if norm > TOLERANCE * words[0] else np.zeros_like(orthogonal)
    )
    pivot = np.argmax(rows * rows + orthogonal * orthogonal < 1 - 1e-6)
    direction = -rows[pivot] * rows - orthogonal[pivot] * orthogonal
    direction[pivot] += 1
    return direction
