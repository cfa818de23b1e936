"""Label model that estimates the reliability of weak labelers from their agreement alone.

Labelers are assumed to be conditionally independent, each with its own accuracy when it does not
abstain (Dawid and Skene, 1979; Ratner et al., "Data programming", 2016).
"""

from __future__ import annotations

import numpy as np

from footfall.llm.logistic import sigmoid

# Priors: the fraction of positive candidates, and labeler reliability with its pseudo-count in
# votes. Reliability is clipped so that no labeler is worse than chance, or so reliable that its
# vote alone outweighs any opposing vote.
POSITIVE_PRIOR = 0.15
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
_RELIABILITY_RANGE = (0.55, 0.95)
_MAX_ITERATIONS = 500


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class posterior probability for each row of ``votes`` (1, 0 or -1)."""
    return sigmoid(logit(POSITIVE_PRIOR) + votes @ logit(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit reliabilities by expectation-maximisation, weighting rows of ``votes`` by ``counts``."""
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    totals = counts @ (votes != 0) + PRIOR_VOTES
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, reliabilities)
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        updated = np.clip(
            (correct + PRIOR_VOTES * PRIOR_RELIABILITY) / totals, *_RELIABILITY_RANGE
        )
        if np.abs(updated - reliabilities).max() < 1e-9:
            break
        reliabilities = updated
    return reliabilities


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log odds."""
    return np.log(probability) - np.log1p(-probability)
