"""Sort fixed-length byte strings and compute their longest common prefix (LCP) array."""

from __future__ import annotations

from itertools import count

import numpy as np

from footfall.llm.arrays import sizes_to_offsets, mix64, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows of a byte matrix, and the sorted rows' LCP array.

    Each segment is partitioned three ways around an eight-byte pivot digit, and only the equal
    partition advances to the next digit (Bentley and Sedgewick, "Fast algorithms for sorting and
    searching strings", 1997). Each iteration is vectorised across all unsorted segments.
    """
    n_rows, width = strings.shape
    max_depth = -(-width // 8)
    padded = np.zeros((n_rows, 8 * max_depth), np.uint8)
    padded[:, :width] = strings
    digits = padded.view(">u8").astype(np.uint64).ravel()

    order = np.arange(n_rows)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    for step in count():
        unsorted = np.flatnonzero((sizes > 1) & (depths < max_depth))
        if not len(unsorted):
            break
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        offsets = sizes_to_offsets(sizes)[:-1]
        rows = order[concat_ranges(starts, sizes)]
        keys = digits[rows * max_depth + np.repeat(depths, sizes)]
        random_ints = mix64((starts + step * n_rows).view(np.uint64)).view(np.int64)
        pivots = np.repeat(keys[offsets + random_ints % sizes], sizes)

        partitions = []
        for mask, depth_increment in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(starts, counts)] = rows[np.flatnonzero(mask)]
            partitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order, _common_prefix_lengths(strings.take(order, axis=0))


def _common_prefix_lengths(sorted_strings: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(sorted_strings), sorted_strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = sorted_strings[1:] != sorted_strings[:-1]
    return mismatches.argmax(axis=1)
