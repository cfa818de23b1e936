"""64-bit SimHash fingerprints and an index for exact search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from footfall.llm.arrays import sizes_to_offsets, concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16
_CANDIDATE_BATCH_SIZE = 1 << 20


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each span of ``hashes`` by a weighted majority vote on each bit.

    Spans may overlap. Prefix sums make the cost of a span independent of its length.
    """
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).view(np.int8)
    votes = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum((2 * bits - 1) * weights.astype(np.int32)[:, None], axis=0, out=votes[1:])
    return np.packbits(votes[ends] - votes[starts] > 0, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, "Fast search in Hamming space", 2012).

    Fingerprints are split into four blocks, each with its own lookup table. Two fingerprints within
    ``radius`` bits differ by at most ``radius // 4`` bits in at least one block, so probing every
    block value within that smaller radius is guaranteed to find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        masks = np.arange(1 << _BLOCK_BITS, dtype=np.int32)
        self._flips = masks[np.bitwise_count(masks) <= radius // _BLOCKS]
        slots = _get_block_slots(fingerprints).ravel()
        self._entries = np.argsort(slots, kind="stable") // _BLOCKS
        self._bounds = sizes_to_offsets(
            np.bincount(slots, minlength=_BLOCKS << _BLOCK_BITS)
        )
        self._filled = np.diff(self._bounds) > 0

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (query index, entry index, Hamming distance) for each pair within the radius."""
        max_per_query = _BLOCKS * max(len(self._flips), len(self._fingerprints))
        batch_size = max(1, _CANDIDATE_BATCH_SIZE // max_per_query)
        for start in range(0, len(queries), batch_size):
            probes = (
                _get_block_slots(queries[start : start + batch_size])[:, :, None]
                ^ self._flips
            ).ravel()
            hits = np.flatnonzero(self._filled.take(probes))
            slot_starts = self._bounds[probes[hits]]
            slot_sizes = self._bounds[probes[hits] + 1] - slot_starts
            query_idx = np.repeat(
                start + hits // (_BLOCKS * len(self._flips)), slot_sizes
            )
            entry_idx = self._entries[concat_ranges(slot_starts, slot_sizes)]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[entry_idx]
            )
            is_match = distances <= self._radius
            yield from sorted(
                set(
                    zip(
                        *(
                            x[is_match].tolist()
                            for x in (query_idx, entry_idx, distances)
                        )
                    )
                )
            )


def _get_block_slots(fingerprints: np.ndarray) -> np.ndarray:
    """Return each block's slot in the four concatenated lookup tables."""
    blocks = np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, _BLOCKS)
    return blocks + (np.arange(_BLOCKS, dtype=np.int32) << _BLOCK_BITS)
