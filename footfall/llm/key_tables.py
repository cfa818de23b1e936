"""Vectorised hash tables for factorising and looking up 64-bit keys.

Each key hashes to a single slot. Colliding keys are rehashed with a bijective mixer into a smaller
overflow table, so results are exact. Memory accesses are independent of each other, which is
several times faster than probing key by key once a table no longer fits in the CPU cache.
"""

from __future__ import annotations

import numpy as np

from footfall.llm.arrays import GOLDEN_RATIO_64, mix64

# Tables with up to this many index bits fit in cache, so small key sets can use a low load factor.
_CACHED_BITS = 17


def find_representative_indices(keys: np.ndarray) -> np.ndarray:
    """Map each key to the index of one representative occurrence shared by all its duplicates."""
    keys, bits = keys.view(np.uint64), (len(keys) * 3 // 2).bit_length()
    slots = _hash_to_slots(keys, bits)
    table = np.empty(1 << bits, np.int32)
    table[slots] = np.arange(len(keys), dtype=np.int32)
    indices = table.take(slots).astype(np.int64)
    if len(overflow := np.flatnonzero(keys.take(indices) != keys)):
        indices[overflow] = overflow.take(
            find_representative_indices(mix64(keys.take(overflow)))
        )
    return indices


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (codes, unique keys), where each code is an index into the unique keys."""
    representatives = find_representative_indices(keys)
    unique_indices = np.flatnonzero(representatives == np.arange(len(keys)))
    codes = np.empty(len(keys), np.int32)
    codes[unique_indices] = np.arange(len(unique_indices), dtype=np.int32)
    return codes.take(representatives).astype(np.int64), keys.take(unique_indices)


class KeyIndex:
    """Hash index mapping unique keys to their array positions."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys.view(np.uint64)
        min_bits = len(keys).bit_length()
        self._bits = max(min_bits + 1, min(min_bits + 4, _CACHED_BITS))
        slots = _hash_to_slots(self._keys, self._bits)
        indices = np.arange(len(keys), dtype=np.int32)
        self._table = np.full(1 << self._bits, -1, np.int32)
        self._table[slots] = indices
        overflow = np.flatnonzero(self._table.take(slots) != indices)
        self._displaced = np.append(overflow, -1)
        self._further = KeyIndex(mix64(self._keys[overflow])) if len(overflow) else None

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query key, or -1 if it is not found."""
        if not len(self._keys):
            return np.full(len(queries), -1)
        queries = queries.view(np.uint64)
        entries = self._table.take(_hash_to_slots(queries, self._bits))
        # Indexing with -1 would also be correct, but unpredictable signs cause branch misses.
        collisions = np.flatnonzero(
            (self._keys.take(np.maximum(entries, 0)) != queries) & (entries >= 0)
        )
        indices = entries.astype(np.int64)
        overflow_idx = (
            self._further.find(mix64(queries.take(collisions))) if self._further else -1
        )
        indices[collisions] = self._displaced[overflow_idx]
        return indices


def _hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    slots = keys * GOLDEN_RATIO_64
    slots >>= 64 - bits
    return slots.view(np.int64)
