"""Exact substring deduplication with a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is a position in it chosen from its
content alone, and adjacent windows usually share an anchor (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Equal windows have their anchors at the same offset, so it is enough to sort
the suffixes that begin at anchors, about one in 39, each with the bytes that its windows cover.

1. Sampled splitters range-partition those suffixes by their leading bytes.
2. Each bucket sorts its suffixes, and the bytes preceding them, by multikey quicksort. The longest
   common prefixes (LCP) of adjacent entries identify equal windows. Matches never rely on a hash.
3. Suffixes that tie with a splitter are spread over the buckets on both sides of it, so frequent
   passages cannot cause skew. Their unmatched windows are then compared across the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    hash_combine,
    sliding_uint64,
    run_starts,
)
from footfall.llm.documents import (
    Batches,
    to_binary_array,
    chunks,
    deduplicate_by_id,
    flatten_to_bytes,
    map_batches,
    text_slices,
)
from footfall.llm.parcels import RecordCodec
from footfall.llm.string_sort import multikey_quicksort
from footfall.plans.lineage import materialise
from footfall.plans.ranking import numbered

Suffixes = dict[str, np.ndarray]

# Caps the collected and broadcast splitters at 48 MB. Beyond this limit, buckets grow instead.
MAX_SPLITTERS = 2_000_000

_SAMPLES_PER_BUCKET = 32
_WINDOW_BATCH_SIZE = 1 << 16
_SUFFIX_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class _WindowGeometry:
    """The byte layout of windows of a given ``size``.

    A suffix is identified by ``doc_id`` and ``position``, and represents the windows that begin
    between ``nearest`` and ``farthest`` bytes before it. ``around`` holds the ``reach`` bytes
    before the position and the ``size`` bytes starting at it, zeroed outside its windows.
    """

    size: int

    @property
    def leading(self) -> int:
        """The number of bytes, starting at an anchor, that all of its windows contain."""
        return max(8, min(24, self.size // 4))

    @property
    def reach(self) -> int:
        return self.size - self.leading

    @property
    def parcels(self) -> RecordCodec:
        offset_dtype = np.min_scalar_type(self.reach)
        context_dtype = (np.uint8, self.reach + self.size)
        return RecordCodec(
            doc_id="i8",
            position="i4",
            nearest=offset_dtype,
            farthest=offset_dtype,
            around=context_dtype,
        )

    def keys(self, contexts: np.ndarray) -> np.ndarray:
        """Return the leading bytes of each suffix as NumPy strings."""
        prefixes = np.ascontiguousarray(contexts[:, self.reach : self.size])
        return prefixes.view(f"S{self.leading}").ravel()

    def suffixes(self, batches: Batches, sample_modulus: int = 1) -> Iterator[Suffixes]:
        """Yield about one in ``sample_modulus`` anchored suffixes, each with a salt in ``lot``."""
        offsets = np.arange(self.reach + 1)[:, None]
        relative_pos = np.arange(-self.reach, self.size)
        start_masks = relative_pos >= -offsets
        end_masks = relative_pos < self.size - offsets
        for doc_ids, texts in chunks(batches):
            data, bounds = flatten_to_bytes(texts)
            padded = np.pad(data, (self.reach, self.size))
            contexts = sliding_window_view(padded, self.reach + self.size)
            for batch_start in range(0, len(data) - self.size + 1, _WINDOW_BATCH_SIZE):
                anchors = self._anchors(
                    data[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.size - 1]
                )
                runs = run_starts(anchors)
                anchor = batch_start + anchors[runs].astype(np.int64)
                doc_idx = np.searchsorted(bounds, anchor, side="right") - 1
                first_start = np.maximum(batch_start + runs, bounds[doc_idx])
                last_start = batch_start + np.append(runs[1:], len(anchors)) - 1
                last_start = np.minimum(last_start, bounds[doc_idx + 1] - self.size)
                doc_id = doc_ids.to_numpy()[doc_idx]
                position = anchor - bounds[doc_idx]
                salt = hash_combine(
                    doc_id.view(np.uint64), position.view(np.uint64)
                ).view(np.int64)
                selected = np.flatnonzero(
                    (first_start <= last_start) & (salt % sample_modulus == 0)
                )
                min_offset = (anchor - last_start)[selected]
                max_offset = (anchor - first_start)[selected]
                yield {
                    "doc_id": doc_id[selected],
                    "position": position[selected],
                    "nearest": min_offset,
                    "farthest": max_offset,
                    "around": contexts[anchor[selected]]
                    * (start_masks[max_offset] & end_masks[min_offset]),
                    "lot": salt[selected],
                }

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor: the leftmost eligible position with the minimum hash."""
        hashes = sliding_uint64(data)[: len(data) - self.leading + 1] * GOLDEN_RATIO_64
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return minima.astype(np.uint32)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, suffixes_per_bucket: int = 150_000
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one.
    Substrings may overlap, never cross documents, and are matched against the original input. The
    result has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive
    ``end``) and the remaining bytes in ``kept``, where a span may have split a character.

    Nothing is removed from null, empty or short texts. Rows without an id are skipped, duplicate
    ids count once, other columns are ignored, and an empty table returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    docs = deduplicate_by_id(docs)
    windows = _WindowGeometry(min_bytes)
    splitters = docs.sparkSession.sparkContext.broadcast(
        _sample_splitters(docs, windows, suffixes_per_bucket)
    )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        return _match_bucket(bucket, windows, splitters.value)

    matched = (
        map_batches(
            docs,
            partial(_partition_suffixes, windows, splitters),
            windows.parcels.schema,
        )
        .groupBy("shard")
        .applyInArrow(
            match_bucket, "doc_id bigint, start bigint, end bigint, unmatched binary"
        )
    )
    matched = materialise(matched, "repeats")
    spans_by_doc = (
        matched.filter("unmatched IS NULL")
        .drop("unmatched")
        .union(
            _match_across_boundaries(matched.filter("unmatched IS NOT NULL"), min_bytes)
        )
        .groupBy("doc_id")
        .agg(*columns(pieces="collect_list(struct(start, end))"))
    )
    schema = (
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>"
    )
    return map_batches(
        docs.join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        f"{schema}, kept binary",
    )


def _sample_splitters(
    docs: DataFrame, windows: _WindowGeometry, suffixes_per_bucket: int
) -> np.ndarray:
    """Return evenly spaced keys from a sorted sample of all suffixes. Keys may repeat."""

    def sample_keys(batches: Batches) -> Batches:
        sample_modulus = max(1, suffixes_per_bucket // _SAMPLES_PER_BUCKET)
        if key_chunks := [
            windows.keys(chunk["around"])
            for chunk in windows.suffixes(batches, sample_modulus)
        ]:
            keys = np.concatenate(key_chunks)
            yield pa.record_batch(
                {"key": to_binary_array(keys, np.arange(len(keys) + 1))}
            )

    samples = materialise(map_batches(docs, sample_keys, "key binary"), "samples")
    stride = max(
        min(_SAMPLES_PER_BUCKET, suffixes_per_bucket),
        -(-samples.count() // MAX_SPLITTERS),
    )
    splitters = (
        numbered(samples, "key")
        .filter(f"row_no % {stride} = 0")
        .select("key")
        .toArrow()
    )
    return np.sort(
        flatten_to_bytes(splitters["key"].combine_chunks())[0].view(
            f"S{windows.leading}"
        )
    )


def _partition_suffixes(
    windows: _WindowGeometry, splitters: Broadcast, batches: Batches
) -> Batches:
    """Range-partition and pack suffixes. Bucket ``n`` lies between splitters ``n - 1`` and ``n``."""

    def pack_buffer(buffer: list[Suffixes]) -> pa.RecordBatch:
        suffixes = {
            name: np.concatenate([chunk[name] for chunk in buffer])
            for name in buffer[0]
        }
        keys = windows.keys(suffixes["around"])
        first_bucket = np.searchsorted(splitters.value, keys, side="left")
        num_buckets = (
            np.searchsorted(splitters.value, keys, side="right") - first_bucket + 1
        )
        return windows.parcels.pack(
            first_bucket + suffixes["lot"] % num_buckets, suffixes
        )

    buffer, num_buffered = [], 0
    for chunk in windows.suffixes(batches):
        buffer.append(chunk)
        num_buffered += len(chunk["lot"])
        if num_buffered >= _SUFFIX_BATCH_SIZE:
            yield pack_buffer(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield pack_buffer(buffer)


def _match_bucket(
    bucket: pa.Table, windows: _WindowGeometry, splitters: np.ndarray
) -> pa.Table:
    """Return one bucket's repeated spans and the text of its ``unmatched`` boundary windows."""
    suffixes, bucket_id = windows.parcels.unpack(bucket), bucket["shard"][0].as_py()
    order, lcp = multikey_quicksort(suffixes["around"][:, windows.reach :])
    boundary_keys = splitters[max(bucket_id - 1, 0) : bucket_id + 1]
    at_boundary = np.isin(windows.keys(suffixes["around"]), boundary_keys)[order]
    matches_previous = lcp >= windows.leading
    is_candidate = (
        matches_previous | np.append(matches_previous[1:], False) | at_boundary
    )
    suffixes = {name: values[order[is_candidate]] for name, values in suffixes.items()}
    doc_id = suffixes["doc_id"]
    position = suffixes["position"].astype(np.int64)
    min_offset = suffixes["nearest"].astype(int)
    max_offset = suffixes["farthest"].astype(int)

    repeated = _flag_repeated_windows(suffixes, lcp[is_candidate], windows)
    matched_idx = np.flatnonzero(repeated.any(axis=0))
    # All windows of a suffix overlap at its anchor, so its repeated windows form a single span.
    spans = {
        "doc_id": doc_id[matched_idx],
        "start": position[matched_idx]
        - windows.reach
        + repeated[::-1, matched_idx].argmax(axis=0),
        "end": position[matched_idx]
        + windows.size
        - repeated[:, matched_idx].argmax(axis=0),
        "unmatched": pa.nulls(len(matched_idx), pa.binary()),
    }
    unmatched_idx = np.flatnonzero(
        at_boundary[is_candidate] & (repeated.sum(axis=0) <= max_offset - min_offset)
    )
    starts = -max_offset[unmatched_idx]
    ends = windows.size - min_offset[unmatched_idx]
    texts = [
        context[windows.reach + start : windows.reach + end].tobytes()
        for context, start, end in zip(suffixes["around"][unmatched_idx], starts, ends)
    ]
    unmatched = {
        "doc_id": doc_id[unmatched_idx],
        "start": position[unmatched_idx] + starts,
        "end": position[unmatched_idx] + ends,
        "unmatched": pa.array(texts, pa.binary()),
    }
    return pa.concat_tables([pa.table(spans), pa.table(unmatched)])


def _flag_repeated_windows(
    suffixes: Suffixes, forward_lcp: np.ndarray, windows: _WindowGeometry
) -> np.ndarray:
    """Return a mask of repeated windows, by offset before the anchor (rows) and suffix (columns).

    The suffixes must be sorted, and ``forward_lcp`` is each one's LCP length with its predecessor.
    Two windows are equal if their suffixes share enough bytes both forward and backward.
    """
    backward_order, backward_lcp = multikey_quicksort(
        suffixes["around"][:, : windows.reach][:, ::-1]
    )
    backward_rank = np.argsort(backward_order)
    corpus_order = np.lexsort((suffixes["position"], suffixes["doc_id"]))
    min_offset = suffixes["nearest"][corpus_order]
    max_offset = suffixes["farthest"][corpus_order]
    repeated = np.zeros((windows.reach + 1, len(forward_lcp)), bool)
    for offset in range(windows.reach + 1):
        suffix_idx = corpus_order[(min_offset <= offset) & (offset <= max_offset)]
        forward_group = np.cumsum(forward_lcp < windows.size - offset)[suffix_idx]
        backward_group = np.cumsum(backward_lcp < offset)[backward_rank[suffix_idx]]
        _, first_idx = np.unique(
            forward_group * (len(forward_lcp) + 1) + backward_group, return_index=True
        )
        repeated[offset, np.delete(suffix_idx, first_idx)] = True
    return repeated


def _match_across_boundaries(unmatched: DataFrame, window_size: int) -> DataFrame:
    """Return the spans of duplicate boundary windows, excluding each first occurrence."""
    location_expr = "named_struct('doc_id', doc_id, 'start', start + shift)"
    windows = unmatched.selectExpr(
        "*", f"explode(sequence(0, length(unmatched) - {window_size})) AS shift"
    ).selectExpr(
        f"substring(unmatched, shift + 1, {window_size}) AS content",
        f"{location_expr} AS place",
    )
    first_occurrences = (
        windows.groupBy("content").agg(*columns(place="min(place)")).select("place.*")
    )
    duplicates = windows.select("place.*").join(
        first_occurrences, ["doc_id", "start"], "left_anti"
    )
    return duplicates.selectExpr("doc_id", "start", f"start + {window_size} AS end")


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            data, bounds = flatten_to_bytes(batch["text"][rows])
            raw_spans = batch["pieces"][rows]
            doc_idx = np.repeat(
                np.arange(len(raw_spans)), raw_spans.value_lengths().fill_null(0)
            )
            starts, ends = (
                endpoint.to_numpy() + bounds[doc_idx]
                for endpoint in raw_spans.flatten().flatten()
            )
            order = np.argsort(starts)
            starts = starts[order]
            ends = np.maximum.accumulate(ends[order])
            is_new_span = np.ones(len(starts), bool)
            is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
            starts, ends, doc_idx = (
                starts[is_new_span],
                ends[np.roll(is_new_span, -1)],
                doc_idx[is_new_span],
            )

            edges = np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
            )
            keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
            span_bounds = np.searchsorted(doc_idx, np.arange(len(bounds))).astype(
                np.int32
            )
            endpoints = [starts - bounds[doc_idx], ends - bounds[doc_idx]]
            spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_bytes": np.diff(bounds),
                    "spans": pa.ListArray.from_arrays(span_bounds, spans),
                    "kept": to_binary_array(
                        data[keep_mask],
                        bounds - sizes_to_offsets(ends - starts)[span_bounds],
                    ),
                }
            )
