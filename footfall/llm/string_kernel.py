"""A string subsequence kernel for words, and an SVM that uses its Nystroem approximation.

The kernel measures the similarity of two words by the character subsequences they share. The
characters need not be adjacent, but each skipped character decays the weight (Lodhi et al., "Text
classification using string kernels", 2002). Start and end markers count as characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    owners,
    slice_by_size,
    concat_ranges,
    run_starts,
)
from footfall.llm.documents import flatten_to_bytes

SUBSEQUENCE_LENGTH = 3
MAX_SKIPS = 2
DECAY = 0.6

_CHARACTER_BATCH_SIZE = 1 << 13
_FEATURE_BITS = 44
_NEWTON_STEPS = 30


def iter_subsequence_features(
    words: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sparse unit vectors: (slice, word indices, subsequence hashes, weights)."""
    all_sizes = pc.utf8_length(words).to_numpy() + 2
    for batch in slice_by_size(all_sizes, _CHARACTER_BATCH_SIZE):
        padded, _ = flatten_to_bytes(
            pc.binary_join_element_wise("^", words[batch], "$", "")
        )
        characters = np.frombuffer(padded.tobytes().decode().encode("utf-32-le"), "<u4")
        characters = mix64(characters.astype(np.uint64))
        sizes = all_sizes[batch]
        word_bits = owners(sizes).view(np.uint64) << _FEATURE_BITS + 4
        remaining = np.repeat(sizes, sizes) - concat_ranges(1, sizes)
        keys = []
        for offsets in combinations(
            range(1, SUBSEQUENCE_LENGTH + MAX_SKIPS), SUBSEQUENCE_LENGTH - 1
        ):
            starts = np.flatnonzero(remaining >= offsets[-1])
            hashes = characters[starts]
            for offset in offsets:
                hashes = hashes * GOLDEN_RATIO_64 + characters[starts + offset]
            n_skips = offsets[-1] + 1 - SUBSEQUENCE_LENGTH
            keys.append(word_bits[starts] | hashes >> 64 - _FEATURE_BITS << 4 | n_skips)
        keys = np.sort(np.concatenate(keys)).view(np.int64)
        group_starts = run_starts(keys >> 4)
        weights = np.add.reduceat((DECAY ** np.arange(16))[keys & 15], group_starts)
        word_idx, features = np.divmod(keys[group_starts] >> 4, 1 << _FEATURE_BITS)
        yield batch, word_idx, features, weights / np.sqrt(
            np.bincount(word_idx, weights**2)
        )[word_idx]


class Landmarks:
    """A small set of reference words. Other words are represented by their similarity to these."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        parts = [
            (batch.start + word_idx, *rest)
            for batch, word_idx, *rest in iter_subsequence_features(words)
        ]
        empty = (np.empty(0, np.int64),) * 3
        word_idx, features, weights = map(np.concatenate, zip(empty, *parts))
        self._feature, unique_features = pd.factorize(features)
        order = np.argsort(self._feature, kind="stable")
        self._feature = self._feature[order]
        self._word = word_idx[order]
        self._weight = weights[order]
        self._features = pd.Index(unique_features)
        self._bounds = sizes_to_offsets(np.bincount(self._feature))

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the normalised kernel matrix of ``words`` (rows) and the landmarks (columns)."""
        matrix = np.zeros((len(words), len(self.words)))
        for batch, word_idx, features, weights in iter_subsequence_features(words):
            feature_idx = self._features.get_indexer(features)
            shared = np.flatnonzero(feature_idx >= 0)
            counts = np.diff(self._bounds)[feature_idx[shared]]
            landmark_pos = concat_ranges(self._bounds[feature_idx[shared]], counts)
            query_pos = np.repeat(shared, counts)
            flat_idx = word_idx[query_pos] * len(self.words) + self._word[landmark_pos]
            np.add.at(
                matrix[batch].ravel(),
                flat_idx,
                weights[query_pos] * self._weight[landmark_pos],
            )
        return matrix

    def weighted_sums(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients``; cost per word is constant in landmark count."""
        contributions = self._weight * coefficients[self._word]
        feature_weights = np.bincount(
            self._feature, contributions, len(self._features) + 1
        )
        sums = np.zeros(len(words))
        for batch, word_idx, features, weights in iter_subsequence_features(words):
            terms = weights * feature_weights[self._features.get_indexer(features)]
            sums[batch] = np.bincount(word_idx, terms, batch.stop - batch.start)
        return sums


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM over words. Its decision function is positive for the target class."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float = -1.0

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision function value for each word."""
        return self.landmarks.weighted_sums(words, self.coefficients) + self.bias


def fit_kernel_machine(
    landmarks: Landmarks,
    words: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> KernelMachine:
    """Minimise the squared hinge loss in the Nystroem feature space using Newton's method.

    The bias is fixed at -1, so a word that resembles no landmark lies on the negative margin.
    """
    eigvals, eigvecs = np.linalg.eigh(landmarks.kernel(landmarks.words))
    whitening = eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])
    features = landmarks.kernel(words) @ whitening

    def compute_loss(coef: np.ndarray) -> float:
        return (
            coef @ coef
            + sample_weights @ np.maximum(1 - labels * (features @ coef - 1), 0) ** 2
        )

    coef = np.zeros(whitening.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (features @ coef - 1) <= 1
        weighted = features[is_support].T * sample_weights[is_support]
        hessian = weighted @ features[is_support] + np.eye(len(coef))
        step = np.linalg.solve(hessian, weighted @ (labels[is_support] + 1)) - coef
        if np.abs(step).max(initial=0) < 1e-6:
            break
        coef = min(
            (coef + step / 2**halvings for halvings in range(6)), key=compute_loss
        )
    return KernelMachine(landmarks, whitening @ coef)
