"""Benchmark decontamination using sliding-window SimHash.

For each distinct item length, a window slides over each document with a stride of one word. Window
fingerprints are looked up in an index of item fingerprints, and candidates are verified by the
weighted Jaccard similarity of their shingles. Shingles are weighted by their rarity across items,
so shared templates contribute little. Case and punctuation are ignored. A document shorter than an
item is treated as a single window, so copies missing the item's first or last words are also found.
An item shorter than a shingle becomes one shingle of its own length and matches wherever it
appears in full.

The fraction of a window's weight that occurs in any item of the same size is an upper bound on its
similarity. Windows whose bound is below the threshold are pruned before fingerprinting, which
avoids most of the work without affecting recall.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.llm.arrays import (
    sizes_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    run_starts,
)
from footfall.llm.documents import (
    Batches,
    chunks,
    deduplicate_by_id,
    map_batches,
    select_id_and_text,
)
from footfall.llm.simhash import HammingIndex, compute_simhashes
from footfall.llm.words import (
    SHINGLE_WORDS,
    HashLists,
    hash_casefolded_words,
    build_shingles,
)
from footfall.plans.lineage import materialise

# Weight of a shingle found in at most one item. Divided by sqrt(n) for a shingle found in n items.
_MAX_SHINGLE_WEIGHT = 16
_FINGERPRINT_BATCH_SIZE = 1 << 15
_LEAK_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "distance": pa.int64(),
        "similarity": pa.float64(),
    }
)
_LEAK_SCHEMA = (
    "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, distance bigint,"
    " similarity double"
)


@dataclass(frozen=True)
class LeakSettings:
    """Leak criteria: a Hamming distance within ``radius`` and similarity of at least ``threshold``.

    At a similarity of 0.75, fingerprints differ by 11 bits on average, and by more than 19 bits for
    fewer than one window in 200. An exact match has a distance of 0.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    radius: int = 19
    # Larger benchmarks are broadcast in shards of about this size, with one corpus scan per shard.
    broadcast_shingles: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per ``docs`` row and benchmark item (``item_id``, ``text``) found in it.

    Each row describes the most similar window (the earliest on ties): its zero-based
    ``first_word``, ``n_words``, Hamming ``distance`` and ``similarity``. Null and empty texts never
    match. Items with a null id or no words are skipped, and items are deduplicated by id. Other
    columns are ignored, and the result is empty if either input is. Documents are not shuffled.
    """
    shingles_df = _build_weighted_shingles(benchmark, settings)
    num_shards = shingles_df.count() // settings.broadcast_shingles + 1
    leak_dfs = []
    for shard_id in range(num_shards):
        shard = shingles_df.where(
            f"pmod(xxhash64(item_id), {num_shards}) = {shard_id}"
        ).toArrow()
        widths = shard["width"].to_numpy()
        indexes = [
            _BenchmarkIndex(
                shard.filter(widths == width), replace(settings, shingle_words=width)
            )
            for width in np.unique(widths).tolist()
        ]
        indexes_bc = docs.sparkSession.sparkContext.broadcast(indexes)
        leak_dfs.append(
            map_batches(
                select_id_and_text(docs), partial(_scan, indexes_bc), _LEAK_SCHEMA
            )
        )
    return reduce(DataFrame.union, leak_dfs)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop contaminated documents. Rows sharing an id (even null) are kept or dropped together."""
    leaked_ids = find_leaks(docs, benchmark, settings).select("doc_id").distinct()
    leaked_ids = materialise(leaked_ids, "leaks")
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )


def _build_weighted_shingles(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return one row per ``shingle`` of each item, with its ``width`` in words and ``weight``."""

    def shingle_items(batches: Batches) -> Batches:
        for item_ids, texts in chunks(batches):
            words = hash_casefolded_words(texts)
            widths = np.minimum(words.sizes, settings.shingle_words)
            for width in np.unique(widths[widths > 0]):
                shingles = build_shingles(words, width)
                idx = owners(shingles.sizes)
                cols = {
                    "item_id": item_ids.take(idx),
                    "shingle": shingles.hashes.view(np.int64),
                }
                yield pa.record_batch({**cols, "width": widths[idx]}).filter(
                    widths[idx] == width
                )

    items_df = deduplicate_by_id(benchmark.selectExpr("item_id AS doc_id", "text"))
    shingles_df = map_batches(
        items_df, shingle_items, "item_id bigint, shingle bigint, width bigint"
    )
    weight = f"ceil({_MAX_SHINGLE_WEIGHT} / sqrt(count(DISTINCT item_id)))"
    weights_df = materialise(
        shingles_df.groupBy("shingle").agg(*columns(weight=weight)), "weights"
    )
    return materialise(shingles_df.join(weights_df, "shingle"), "items")


class _BenchmarkIndex:
    """SimHash search index over a subset of benchmark items."""

    def __init__(self, rows: pa.Table, settings: LeakSettings) -> None:
        rows = rows.sort_by("item_id")
        item_ids = rows["item_id"].to_numpy()
        weights = rows["weight"].to_numpy()
        hashes = rows["shingle"].to_numpy().view(np.uint64)
        item_starts = run_starts(item_ids)
        self.settings = settings
        self.ids = item_ids[item_starts]
        codes, unique_hashes = pd.factorize(hashes)
        self._known = pd.Index(unique_hashes)
        self._contents = HashLists(codes, np.append(item_starts, len(codes)))
        self.sizes = self._contents.sizes
        # The extra entry at index -1 is the weight of shingles that are not in the index.
        self._weights = np.full(len(unique_hashes) + 1, _MAX_SHINGLE_WEIGHT)
        self._weights[codes] = weights
        code_size_pairs = np.unique(codes << 32 | np.repeat(self.sizes, self.sizes))
        offsets = np.searchsorted(
            code_size_pairs >> 32, np.arange(len(unique_hashes) + 1)
        )
        self._sizes_using = HashLists(code_size_pairs & 0xFFFFFFFF, offsets)
        fingerprints = _fingerprints(hashes, weights, item_starts, self.sizes)
        self._index = HammingIndex(fingerprints, settings.radius)

    def matches(
        self, shingles: HashLists
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (start, end, item index, distance, similarity) for each verified match."""
        codes = self._known.get_indexer(shingles.hashes)
        weights = self._weights[codes]
        for size, starts, ends in self._promising_windows(shingles, codes, weights):
            fingerprints = _fingerprints(
                shingles.hashes, weights, starts, ends - starts
            )
            for window_idx, item_idx, distance in self._index.search(fingerprints):
                if self.sizes[item_idx] == size:
                    start, end = starts[window_idx], ends[window_idx]
                    similarity = self._similarity(codes[start:end], item_idx)
                    if similarity >= self.settings.threshold:
                        yield start, end, item_idx, distance, similarity

    def _promising_windows(
        self, shingles: HashLists, codes: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (item size, starts, ends) for candidate windows that could reach the threshold."""
        hits = np.flatnonzero(codes >= 0)
        offsets = self._sizes_using.bounds[codes[hits]]
        lengths = self._sizes_using.bounds[codes[hits] + 1] - offsets
        hits = np.repeat(hits, lengths)
        sizes = self._sizes_using.hashes[concat_ranges(offsets, lengths)]
        cum_weights = sizes_to_offsets(weights)
        for size in np.unique(sizes):
            size_hits = hits[sizes == size]
            doc_idx = np.searchsorted(shingles.bounds, size_hits, side="right") - 1
            doc_starts = shingles.bounds[doc_idx]
            doc_ends = shingles.bounds[doc_idx + 1]
            widths = np.minimum(size, doc_ends - doc_starts)
            # Assign each window to its first hit to avoid duplicates.
            after_prev_hit = np.append(0, size_hits[:-1] + 1)
            min_starts = np.maximum.reduce(
                [size_hits - widths + 1, after_prev_hit, doc_starts]
            )
            counts = np.maximum(
                np.minimum(size_hits, doc_ends - widths) + 1 - min_starts, 0
            )
            starts = concat_ranges(min_starts, counts)
            cum_hit_weights = sizes_to_offsets(weights[size_hits])
            ends = starts + np.repeat(widths, counts)
            overlap = (
                cum_hit_weights[np.searchsorted(size_hits, ends)]
                - cum_hit_weights[owners(counts)]
            )
            is_candidate = (
                overlap / (cum_weights[ends] - cum_weights[starts])
                >= self.settings.threshold
            )
            yield size, starts[is_candidate], ends[is_candidate]

    def _similarity(self, window: np.ndarray, item_idx: int) -> float:
        intersection = Counter(window.tolist()) & Counter(
            self._contents[item_idx].tolist()
        )
        intersection_weight = self._weights[list(intersection.elements())].sum()
        total_weight = (
            self._weights[window].sum() + self._weights[self._contents[item_idx]].sum()
        )
        return intersection_weight / (total_weight - intersection_weight)


def _fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash, reading only covered shingles. Window ends must be sorted."""
    simhashes = np.empty(len(starts), np.uint64)
    ends = starts + sizes
    new_shingle_counts = np.minimum(sizes, np.diff(ends, prepend=0))
    for batch in slice_by_size(new_shingle_counts, _FINGERPRINT_BATCH_SIZE):
        counts = np.append(sizes[batch.start], new_shingle_counts[batch][1:])
        idx = concat_ranges(ends[batch] - counts, counts)
        stops = np.cumsum(counts)
        simhashes[batch] = compute_simhashes(
            hashes[idx], weights[idx], stops - sizes[batch], stops
        )
    return simhashes


def _scan(indexes_bc: Broadcast, batches: Batches) -> Batches:
    for doc_ids, texts in chunks(batches):
        words = hash_casefolded_words(texts)
        for index in indexes_bc.value:
            yield _find_closest_windows(index, doc_ids, words)


def _find_closest_windows(
    index: _BenchmarkIndex, doc_ids: pa.Array, words: HashLists
) -> pa.RecordBatch:
    width = index.settings.shingle_words
    shingles, best = build_shingles(words, width), {}
    for start, end, item_idx, distance, similarity in index.matches(shingles):
        doc_idx = np.searchsorted(shingles.bounds, start, side="right") - 1
        if (doc_idx, item_idx) not in best or similarity > best[doc_idx, item_idx][
            "similarity"
        ]:
            best[doc_idx, item_idx] = {
                "doc_id": doc_ids[doc_idx].as_py(),
                "item_id": index.ids[item_idx],
                "first_word": start - shingles.bounds[doc_idx],
                "n_words": end - start + width - 1,
                "distance": distance,
                "similarity": similarity,
            }
    return pa.RecordBatch.from_pylist(list(best.values()), _LEAK_ARROW_SCHEMA)
