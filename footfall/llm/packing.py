"""Build training sequences by power-of-two decomposition.

Each document is split into full-length sequences, and the remainder is split by the binary digits
of its length, longest first. Every piece becomes its own sequence, so none crosses a document
boundary or needs padding. Sequences of equal length form a bucket, from which batches with a fixed
token count are drawn (Pouransari et al., "Dataset decomposition", 2024).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.llm.arrays import sizes_to_offsets, owners
from footfall.llm.documents import (
    Batches,
    to_binary_array,
    deduplicate_by_id,
    map_batches,
)
from footfall.llm.tokenizer import Vocabulary
from footfall.plans.lineage import materialise
from footfall.plans.lookups import join_lookup

MAX_LENGTH = 2048

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary,"
    " part int, place bigint"
)


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = MAX_LENGTH,
    batch_tokens: int = 64 * MAX_LENGTH,
) -> DataFrame:
    """Split documents into sequences, one per row, so that each token is in exactly one.

    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate the sequence in its document, and
    ``ids`` holds its token ids as little-endian uint32. ``sequence_id`` starts at 0 and is ordered
    by descending length, then ``doc_id`` and ``start``. ``batch_no`` numbers the batches within a
    length bucket; all but the last contain ``batch_tokens`` tokens.

    Null or empty text yields one sequence holding the end token. Rows with a null id are skipped,
    document ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1 or max_length & (max_length - 1) or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    sorted_docs = (
        deduplicate_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    split_docs = map_batches(
        sorted_docs, partial(_split_documents, vocabulary, max_length), _PIECES_SCHEMA
    )
    sequences = materialise(split_docs, "pieces")
    partition_offsets = (
        sequences.groupBy("length", "part")
        .agg(*columns(size="count(*)"))
        .selectExpr(
            "length",
            "part",
            "sum(size) OVER (ORDER BY length DESC, part) - size AS in_corpus",
            "sum(size) OVER (PARTITION BY length ORDER BY part) - size AS in_bucket",
        )
    )
    return join_lookup(sequences, partition_offsets, ["length", "part"]).selectExpr(
        "in_corpus + place AS sequence_id",
        f"(in_bucket + place) * length div {batch_tokens} AS batch_no",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    )


def decompose(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lengths into powers of two; return each piece's document index and length, in order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    return owners(counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(doc_lengths)), counts.ravel()
    )


def _split_documents(
    vocabulary: Vocabulary, max_length: int, batches: Batches
) -> Batches:
    """Split one partition's documents into sequences, numbered per length bucket in ``place``."""
    partition_id = TaskContext.get().partitionId()
    bucket_counts = {1 << power: 0 for power in range(max_length.bit_length())}
    for doc_ids, token_ids, doc_offsets in vocabulary.encode(batches):
        doc_lengths = np.diff(doc_offsets)
        doc_index, lengths = decompose(doc_lengths, max_length)
        sequence_offsets = sizes_to_offsets(lengths)
        positions = np.empty(len(lengths), np.int64)
        for length in bucket_counts:
            bucket = np.flatnonzero(lengths == length)
            positions[bucket] = bucket_counts[length] + np.arange(len(bucket))
            bucket_counts[length] += len(bucket)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_index),
                "start": sequence_offsets[:-1] - doc_offsets[doc_index],
                "length": lengths,
                "doc_tokens": doc_lengths[doc_index],
                "ids": to_binary_array(token_ids, sequence_offsets),
                "part": np.full(len(lengths), partition_id, np.int32),
                "place": positions,
            }
        )
