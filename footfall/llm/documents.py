"""Input contract and Arrow batch helpers shared by all document operators.

* Null text is treated as an empty string. Texts are never truncated.
* Empty input produces an empty result with the usual schema.
* Only ``doc_id`` and ``text`` are read, so other columns may have any name. An operator that adds
  a column overwrites any existing column with the same name.
* Row-wise operators return one result per row, regardless of its id.
* Operators that compare documents with each other apply :func:`deduplicate_by_id` first.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from footfall.llm.arrays import slice_by_size
from footfall.runtime import add_library_to_pythonpath

Batches = Iterator[pa.RecordBatch]

# Tasks process about this much text at a time so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the lexicographically greatest text.

    The duplicate check runs eagerly, so texts are shuffled only if there are duplicate ids.
    """
    valid_df = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    if has_duplicate_ids(valid_df):
        return valid_df.groupBy("doc_id").agg(F.max("text").alias("text"))
    return valid_df


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any non-null ``doc_id`` is duplicated. No other column is read."""
    return docs.selectExpr("count(doc_id) > count(DISTINCT doc_id)").first()[0]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    add_library_to_pythonpath(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, treating nulls as empty strings."""
    add_library_to_pythonpath(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = func(texts)
        _release_memory()
        return results

    return arrow_udf(process_batch, return_type)(expr("coalesce(string(text), '')"))


def _release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses its Python workers. Arrow and NumPy have separate allocators, and each would
    otherwise retain its peak allocation from earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield (ids, texts) from the batches in chunks of about ``chunk_bytes`` bytes."""
    for batch in batches:
        for rows in text_slices(batch["text"], chunk_bytes):
            yield batch["doc_id"][rows], batch["text"][rows]


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 offsets."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive ``offsets``."""
    offset_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )
