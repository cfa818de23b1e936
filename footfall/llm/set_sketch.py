"""SetSketch: a compact, mergeable sketch for cardinality and similarity estimation.

Register ``i`` of a set is ``floor(1 - log_b x)``, clipped to 16 bits, where ``x`` is the minimum
of one exponential hash value per element (Ertl, "SetSketch: filling the gap between MinHash and
HyperLogLog", 2021). Two sets' registers match with probability at least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from footfall.llm.arrays import GOLDEN_RATIO_64, mix64, owners
from footfall.llm.words import HashLists

# With this base, a register covers any cardinality, and unrelated sets match in 1 of 4,000 registers.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")


def sketch_sets(sets: HashLists, num_registers: int) -> np.ndarray:
    """Return one row of registers per set. An empty set's registers are all zero.

    An element's hash values are points of a Poisson process, each assigned to a random register.
    They increase by exponential steps, so an element can stop early once one exceeds all of its
    set's minima. The cost is therefore roughly the set's size, not size times ``num_registers``.
    """
    minima = np.full((len(sets.sizes), num_registers), np.inf)
    seeds, set_idx = sets.hashes, owners(sets.sizes)
    last_points, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        draws = np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64)
        bits = mix64(seeds + GOLDEN_RATIO_64 * (draws[:, None] + 1))
        uniform = ((bits >> 24).view(np.int64) + 0.5) * 2.0**-40
        points = last_points - np.cumsum(np.log(uniform), axis=0) / (
            RATE * num_registers
        )
        register_idx = ((bits & 0xFFFFFF) * num_registers >> 24).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_idx * num_registers + register_idx).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        seeds = seeds[active]
        set_idx = set_idx[active]
        last_points = points[-1][active]
        num_draws += len(draws)
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def estimate_cardinality(registers: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of each sketched set."""
    return (1 - 1 / BASE) / (
        RATE * np.log(BASE) * np.mean(BASE ** (-1.0 * registers), axis=-1)
    )


def log_likelihoods(
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
    similarities: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of each Jaccard similarity (columns) to each other set (rows).

    It is computed from the numbers of greater, smaller and equal registers, given both set sizes.
    """
    num_greater = np.count_nonzero(sketch > other_sketches, axis=1)[:, None]
    num_smaller = np.count_nonzero(sketch < other_sketches, axis=1)[:, None]
    relative_size = (size / (size + other_sizes))[:, None]
    p_greater = _greater_register_probability(
        relative_size - (1 - relative_size) * similarities
    )
    p_smaller = _greater_register_probability(
        1 - relative_size - relative_size * similarities
    )
    num_equal = len(sketch) - num_greater - num_smaller
    return (
        num_greater * np.log(p_greater)
        + num_smaller * np.log(p_smaller)
        + num_equal * np.log1p(-p_greater - p_smaller)
    )


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater than the other set's.

    ``exclusive_fraction`` is the fraction of the union that belongs only to this set.
    """
    return -np.log1p(-np.maximum(exclusive_fraction, 1e-15) * (1 - 1 / BASE)) / np.log(
        BASE
    )
