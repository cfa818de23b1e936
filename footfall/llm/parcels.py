"""Pack many small records into a few compressed rows for shuffling.

A packed row holds one task's records for one ``shard``, as a separately compressed NumPy array per
column. Spark shuffles and groups only the packed rows, which avoids per-record overhead.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike

from footfall.llm.arrays import sizes_to_offsets, run_starts
from footfall.llm.documents import flatten_to_bytes


class RecordCodec:
    """Codec for packed records, defined by a name and a NumPy dtype per column."""

    def __init__(self, **dtypes: DTypeLike) -> None:
        self._types = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self.schema = ", ".join(
            ["shard bigint", *(f"{name} binary" for name in dtypes)]
        )

    def pack(
        self, shard_ids: np.ndarray, records: Mapping[str, np.ndarray]
    ) -> pa.RecordBatch:
        """Pack records into one compressed row per non-empty shard, preserving their order."""
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))),
            kind="stable",
        )
        shard_starts = run_starts(shard_ids[order])
        indices_by_shard = [
            order[start:end] for start, end in pairwise([*shard_starts, len(order)])
        ]
        packed = {"shard": pa.array(shard_ids[order[shard_starts]], pa.int64())}
        for name, dtype in self._types.items():
            # A negative level still finds repeats but skips entropy coding, which can't shrink hashes.
            compress = zstandard.ZstdCompressor(
                level=-1 if dtype.base == "u8" else 1
            ).compress
            values = records[name].astype(dtype.base, copy=False)
            frames = [
                compress(values.take(indices, axis=0)) for indices in indices_by_shard
            ]
            packed[name] = pa.array(frames, pa.binary())
        return pa.record_batch(packed)

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
        """Decompress packed rows and concatenate their records into one array per column."""
        table = pa.table(packed)
        return {
            name: np.frombuffer(_decompress(table[name]), dtype)
            for name, dtype in self._types.items()
        }


def _decompress(column: pa.ChunkedArray) -> memoryview:
    """Decompress all frames into one buffer, copying one frame at a time to limit peak memory."""
    frames = []
    for data, offsets in map(flatten_to_bytes, filter(len, column.chunks)):
        frames += (data[start:end] for start, end in pairwise(offsets.tolist()))
    offsets = sizes_to_offsets([*map(zstandard.frame_content_size, frames)]).tolist()
    buffer = np.empty(offsets[-1], np.uint8).data
    decompress = zstandard.ZstdDecompressor().decompress
    for frame, (start, end) in zip(frames, pairwise(offsets)):
        buffer[start:end] = decompress(frame)
    return buffer
