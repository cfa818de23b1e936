"""In-memory structures of a probabilistic suffix tree: its contexts and one shard of its counts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import GOLDEN_RATIO_64
from footfall.llm.key_tables import KeyIndex, factorize_keys
from footfall.llm.parcels import RecordCodec
from footfall.llm.words import HashLists, hash_whitespace_words

ROOT = 0
# End-of-text token, also used as padding before the start of a text.
END = np.uint64(1)
# Candidate weights for interpolating a context's own counts with its parent's distribution.
INTERPOLATION_WEIGHTS = np.array(
    [0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97]
)
COUNTS_CODEC = RecordCodec(token="u8", node="u4", n="i8")


def tokenize_texts(texts: pa.Array) -> HashLists:
    """Split each text into hashed words and append ``END``."""
    words = hash_whitespace_words(texts)
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    return HashLists(tokens, words.bounds + np.arange(len(words.bounds)))


def extend(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Extend each context hash by one token. Token hashes are already mixed."""
    return contexts * GOLDEN_RATIO_64 + tokens


def iter_preceding_tokens(
    tokens: HashLists, positions: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield the tokens 1, 2, ... ``depth`` steps before each of ``positions``."""
    for _ in range(depth):
        prev_tokens, positions = _step_back(tokens, positions)
        yield prev_tokens


def find_frequent_contexts(
    tokens: HashLists, depth: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(hashes, parents, counts)`` of the frequent contexts of each length up to ``depth``.

    A context is frequent if it occurs more than ``threshold`` times. It is identified by the hash
    of its tokens, which is zero for the empty context. A context is never more frequent than its
    parent, so only frequent contexts are extended.
    """
    positions = np.arange(len(tokens.hashes))
    parent = np.zeros(len(tokens.hashes), np.uint64)
    for _ in range(depth):
        prev_tokens, positions = _step_back(tokens, positions)
        context = extend(parent, prev_tokens)
        hashes, counts = np.unique(context, return_counts=True)
        hashes = hashes[counts > threshold]
        counts = counts[counts > threshold]
        context_ids = KeyIndex(hashes).find(context)
        frequent = np.flatnonzero(context_ids >= 0)
        parents = np.zeros_like(hashes)
        parents[context_ids[frequent]] = parent[frequent]
        yield hashes, parents, counts
        positions = positions[frequent]
        parent = context[frequent]


def _step_back(
    tokens: HashLists, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the preceding tokens and the updated positions, without crossing a text boundary."""
    positions = positions - 1
    prev_tokens = tokens.hashes.take(positions, mode="wrap")
    positions[np.flatnonzero(prev_tokens == END)] += 1
    return prev_tokens, positions


@dataclass(frozen=True)
class ContextTree:
    """Contexts indexed by node id. A node's parent is its context without the oldest token.

    ``totals`` counts the training tokens that follow each context, and ``trust`` is the
    interpolation weight of its own counts. A context with zero weight backs off to its parent.
    """

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    trust: np.ndarray
    distinct_tokens: int
    pseudo_count: float

    @cached_property
    def _numbers(self) -> KeyIndex:
        return KeyIndex(self.hashes)

    def states(
        self, tokens: HashLists, positions: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the node of the longest matching context at ``positions`` (default: all)."""
        positions = np.arange(len(tokens.hashes)) if positions is None else positions
        return self.descend(tokens, positions, self.depths.max())[0]

    def descend(
        self, tokens: HashLists, positions: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state at each position and the hash of the last suffix looked up for it."""
        last_hashes, positions = _step_back(tokens, positions)
        states = np.maximum(self._numbers.find(last_hashes), ROOT)
        active = np.flatnonzero(states != ROOT)
        context = last_hashes[active]
        positions = positions[active]
        for _ in range(depth - 1):
            prev_tokens, positions = _step_back(tokens, positions)
            last_hashes[active] = context = extend(context, prev_tokens)
            nodes = self._numbers.find(context)
            matched = np.flatnonzero(nodes >= 0)
            active = active[matched]
            context = context[matched]
            positions = positions[matched]
            states[active] = nodes[matched]
        return states, last_hashes

    @cached_property
    def retained(self) -> np.ndarray:
        """Each node's longest suffix with a positive weight, or the root if there is none."""
        nodes = np.arange(len(self.hashes))
        for _ in range(self.depths.max()):
            nodes = np.where(self.trust[nodes] > 0, nodes, self.parents[nodes])
        return nodes


class NextTokenCounts:
    """One shard of next-token counts by context. All counts for a token are in the same shard."""

    def __init__(self, tree: ContextTree, counts: Mapping[str, np.ndarray]) -> None:
        """``counts`` holds the count ``n`` per ``token`` and longest matching context ``node``."""
        self._tree, self._size = tree, len(tree.hashes)
        token, self._tokens = factorize_keys(counts["token"])
        node = counts["node"].astype(np.int64)
        n = counts["n"]
        keys = [token * self._size + node]
        key_counts = [n]
        while len(non_root := np.flatnonzero(node != ROOT)):
            token = token[non_root]
            node = tree.parents[node[non_root]]
            n = n[non_root]
            keys.append(token * self._size + node)
            key_counts.append(n)
        key_ids, self._keys = factorize_keys(np.concatenate(keys))
        # Append a sentinel so that failed lookups (index -1) return a count of zero.
        self._counts = np.append(np.bincount(key_ids, np.concatenate(key_counts)), 0.0)

    @classmethod
    def from_parcels(
        cls, tree: ContextTree, packed_counts: pa.Table | pa.RecordBatch
    ) -> NextTokenCounts:
        """Build a shard from counts packed with ``COUNTS_CODEC``."""
        return cls(tree, COUNTS_CODEC.unpack(packed_counts))

    @property
    def tree(self) -> ContextTree:
        """The context tree that the counts refer to."""
        return self._tree

    def holds(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that have counts in this shard."""
        return self._token_index.find(tokens) >= 0

    def predict(self, nodes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return whether each token is known, and its unigram and conditional probabilities."""
        token = self._token_index.find(tokens)
        unigram_probs = self._base[token]
        return (
            token >= 0,
            unigram_probs,
            self._probabilities(nodes, token, unigram_probs, 0),
        )

    def predict_left_out(self, nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the leave-one-out probability of each training token given its context node."""
        return self._left_out(nodes, self._token_index.find(tokens))

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and distinct next-token counts for each node."""
        node = self._keys % self._size
        distinct_counts = np.bincount(node, minlength=self._size)
        return np.bincount(node, self._counts[:-1], self._size), distinct_counts

    def divergences(self, nodes: np.ndarray) -> np.ndarray:
        """Return this shard's contribution to the divergence of ``nodes`` (rows) at each weight.

        The divergence is the log ratio of a context's probabilities to its parent's, summed over
        its next tokens. It uses leave-one-out estimates, since sparse counts would otherwise make
        every context look different from its parent.
        """
        token, node = np.divmod(self._keys, self._size)
        row_ids = KeyIndex(nodes).find(np.arange(self._size))[node]
        selected = np.flatnonzero(row_ids >= 0)
        token, node, counts, row_ids = (
            arr[selected] for arr in (token, node, self._counts, row_ids)
        )
        repeated = np.flatnonzero(counts > 1)
        ratios = np.zeros(len(counts))
        parent_probs = self._left_out(
            self._tree.parents[node[repeated]], token[repeated]
        )
        ratios[repeated] = (
            (counts[repeated] - 1)
            / (self._tree.totals[node[repeated]] - 1)
            / parent_probs
        )
        return compute_gains(row_ids, counts, ratios, len(nodes))

    def _left_out(self, nodes: np.ndarray, token: np.ndarray) -> np.ndarray:
        unigram_probs = self._smoothed(self._count(ROOT, token) - 1, -1)
        return self._probabilities(nodes, token, unigram_probs, 1)

    @cached_property
    def _token_index(self) -> KeyIndex:
        return KeyIndex(self._tokens)

    @cached_property
    def _key_index(self) -> KeyIndex:
        return KeyIndex(self._keys)

    @cached_property
    def _base(self) -> np.ndarray:
        return self._smoothed(
            np.append(self._count(ROOT, np.arange(len(self._tokens))), 0), 0
        )

    def _count(self, node: np.ndarray | int, token: np.ndarray) -> np.ndarray:
        return self._counts[self._key_index.find(token * self._size + node)]

    def _smoothed(self, counts: np.ndarray, total_delta: int) -> np.ndarray:
        tree = self._tree
        denominator = (
            tree.totals[ROOT]
            + total_delta
            + tree.pseudo_count * (tree.distinct_tokens + 1)
        )
        return (counts + tree.pseudo_count) / denominator

    def _probabilities(
        self,
        nodes: np.ndarray,
        token: np.ndarray,
        unigram_probs: np.ndarray,
        num_left_out: int,
    ) -> np.ndarray:
        """Interpolate from each node to the root; each context gets part of the remaining mass."""
        tree = self._tree
        probs = np.zeros(len(nodes))
        remaining_mass = np.ones(len(nodes))
        active = np.arange(len(nodes))
        node = tree.retained[nodes]
        while len(non_root := np.flatnonzero(node != ROOT)):
            active, node = active[non_root], node[non_root]
            rel_freq = (self._count(node, token[active]) - num_left_out) / (
                tree.totals[node] - num_left_out
            )
            mass = remaining_mass[active]
            weight = tree.trust[node]
            probs[active] += mass * weight * rel_freq
            remaining_mass[active] = mass * (1 - weight)
            node = tree.retained[tree.parents[node]]
        return probs + remaining_mass * unigram_probs


def compute_gains(
    row_ids: np.ndarray, counts: np.ndarray, ratios: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute the log-likelihood gain of each context (row) at each interpolation weight.

    ``ratios`` holds each next token's probability under the context relative to its parent.
    """
    penalties = np.outer(
        np.bincount(row_ids, counts * (ratios == 0), num_rows),
        np.log1p(-INTERPOLATION_WEIGHTS),
    )
    nonzero = np.flatnonzero(ratios != 0)
    row_ids, counts, excess = row_ids[nonzero], counts[nonzero], ratios[nonzero] - 1
    gains = (counts * np.log1p(weight * excess) for weight in INTERPOLATION_WEIGHTS)
    return penalties + np.transpose(
        [np.bincount(row_ids, gain, num_rows) for gain in gains]
    )


def count_pairs(tokens: np.ndarray, nodes: np.ndarray) -> dict[str, np.ndarray]:
    """Count each (token, node) pair.

    Equivalent to :func:`sum_pair_counts` with unit counts, but only needs to sort the pairs.
    """
    token_ids, unique_tokens = factorize_keys(tokens)
    pairs, counts = np.unique(token_ids << 32 | nodes, return_counts=True)
    return {
        "token": unique_tokens[pairs >> 32],
        "node": pairs & 0xFFFFFFFF,
        "n": counts,
    }


def sum_pair_counts(
    tokens: np.ndarray, nodes: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum ``counts`` per (token, node) pair. Equal tokens are contiguous in the result."""
    token_ids, unique_tokens = factorize_keys(tokens)
    pair_ids, pairs = factorize_keys(token_ids << 32 | nodes)
    order = np.argsort(pairs)
    pairs = pairs[order]
    sums = np.bincount(pair_ids, counts).astype(np.int64)[order]
    return {"token": unique_tokens[pairs >> 32], "node": pairs & 0xFFFFFFFF, "n": sums}
