"""NumPy helpers for ragged arrays: many short lists stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
# Values per block, small enough to stay in the CPU cache between mixing steps.
_CACHE_BLOCK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    return _mix64_in_place(np.array(values, order="C"))


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of uint64 values."""
    return _mix64_in_place(np.asarray(first * GOLDEN_RATIO_64 + second, order="C"))


def buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each uint64 hash to ``[0, num_buckets)``, using multiply-shift to avoid a division."""
    bucket_ids = hashes >> 32
    bucket_ids *= num_buckets
    bucket_ids >>= 32
    return bucket_ids.view(np.int64)


def _mix64_in_place(values: np.ndarray) -> np.ndarray:
    flat = values.reshape(-1)
    for start in range(0, len(flat), _CACHE_BLOCK_SIZE):
        block = flat[start : start + _CACHE_BLOCK_SIZE]
        block ^= block >> 30
        block *= _FIRST
        block ^= block >> 27
        block *= _SECOND
        block ^= block >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert n list sizes to n + 1 boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each list in ``values`` along the first axis; empty lists give ``fill_value``."""
    non_empty = offsets[1:] > offsets[:-1]
    result = np.full((len(non_empty), *values.shape[1:]), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], axis=0)
    return result


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices, each totalling under ``target_size`` excluding its last item."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
