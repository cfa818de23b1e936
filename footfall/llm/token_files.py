"""Store token ids in compact binary files that can be read with NumPy alone.

Ids are replaced by their frequency rank in the corpus, most frequent first, so that most encode to
one byte with :mod:`footfall.llm.varbytes`. A folder of token files contains:

``ranks.u32``
    The token id for each rank, as little-endian unsigned 32-bit integers.
``shard-<n>.tokens``
    Blocks of documents. Shards, blocks and documents are all in ascending ``doc_id`` order. A block
    consists of a :data:`HEADER_DTYPE` record, one :data:`ENTRY_DTYPE` record per document, and each
    document's control and data bytes.
``manifest``
    A Parquet table with each block's byte offset in its shard and its global token offset. It is
    written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from footfall.functions.sql import columns
from footfall.llm import varbytes
from footfall.llm.arrays import sizes_to_offsets
from footfall.llm.documents import (
    Batches,
    to_binary_array,
    deduplicate_by_id,
    flatten_to_bytes,
    map_batches,
    text_slices,
)
from footfall.llm.tokenizer import Vocabulary
from footfall.plans.lineage import materialise

MAGIC = b"TOK1"
HEADER_DTYPE = np.dtype([("magic", "S4"), ("documents", "<u4"), ("crc32", "<u4")])
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("n_bytes", "<u4")])
TARGET_BLOCK_BYTES = 1 << 20

_BLOCK_INDEX_SCHEMA = "shard int, position bigint, n_bytes bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_shard: int = 1 << 27,
    block_bytes: int = TARGET_BLOCK_BYTES,
) -> None:
    """Tokenize each document once and write its token ids, ending in EOS, to a new ``folder``.

    ``folder`` must be an absolute path or URI that both Spark and ``pyarrow.fs`` can reach from all
    executors. Frequency ties are broken by token id. Null or empty text produces only the EOS
    token, and long text is never split. Rows with a null ``doc_id`` are dropped and the rest are
    deduplicated by ``doc_id``. Empty input produces no shards. Other columns are ignored.
    """
    filesystem, path = fs.FileSystem.from_uri(folder)
    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    id_limit = vocabulary.id_limit()
    id_dtype = np.min_scalar_type(id_limit - 1)
    schema = "doc_id bigint, n_tokens bigint, ids binary"
    tokenize = partial(_tokenize, vocabulary, id_dtype)
    tokenized_df = materialise(
        map_batches(deduplicate_by_id(docs), tokenize, schema), "tokens"
    )

    frequencies = _count_token_frequencies(tokenized_df, id_dtype, id_limit)
    rank_to_id = np.argsort(-frequencies, kind="stable").astype("<u4")
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/ranks.u32") as out:
        out.write(rank_to_id.tobytes())

    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    sorted_df = (
        map_batches(
            tokenized_df, partial(_encode_by_rank, id_to_rank, id_dtype), schema
        )
        .repartitionByRange(
            max(parallelism, int(frequencies.sum()) // tokens_per_shard + 1), "doc_id"
        )
        .sortWithinPartitions("doc_id")
    )
    blocks_df = map_batches(
        sorted_df, partial(_write_shard, folder, block_bytes), _BLOCK_INDEX_SCHEMA
    )
    _with_token_offsets(materialise(blocks_df, "blocks")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). A corrupt block fails the job.
    """
    manifest_df = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    n_partitions = max(spark.sparkContext.defaultParallelism, manifest_df.count() // 64)
    return map_batches(
        manifest_df.repartition(n_partitions, "shard", "position"),
        partial(_read_blocks, folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def decode_block(block: bytes, rank_to_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Validate a block and return its entries and the concatenated token ids of its documents."""
    header = np.frombuffer(block, HEADER_DTYPE, 1)[0]
    body = memoryview(block)[HEADER_DTYPE.itemsize :]
    if header["magic"] != MAGIC or header["crc32"] != zlib.crc32(body):
        raise ValueError("damaged block of token ids")
    entries = np.frombuffer(body, ENTRY_DTYPE, header["documents"])
    offsets = (entries.nbytes + sizes_to_offsets(entries["n_bytes"])).tolist()
    ranks = [
        varbytes.decode(body[start:end], count)
        for start, end, count in zip(offsets, offsets[1:], entries["n_tokens"].tolist())
    ]
    return entries, rank_to_id.take(np.concatenate(ranks))


def _tokenize(vocabulary: Vocabulary, id_dtype: np.dtype, batches: Batches) -> Batches:
    for doc_ids, ids, offsets in vocabulary.encode(batches):
        packed = to_binary_array(ids.astype(id_dtype), offsets)
        yield pa.record_batch(
            {"doc_id": doc_ids, "n_tokens": np.diff(offsets), "ids": packed}
        )


def _count_token_frequencies(
    tokenized_df: DataFrame, id_dtype: np.dtype, id_limit: int
) -> np.ndarray:
    """Count occurrences of each token id. The driver collects at most one row per id."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(id_limit, np.int64)
        for batch in batches:
            for rows in text_slices(batch["ids"]):
                ids = flatten_to_bytes(batch["ids"][rows])[0].view(id_dtype)
                counts += np.bincount(ids, minlength=id_limit)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = map_batches(
        tokenized_df.select("ids"), count_partition, "id bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("id").agg(*columns(n="sum(n)")).toArrow()
    frequencies = np.zeros(id_limit, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _encode_by_rank(
    id_to_rank: np.ndarray, id_dtype: np.dtype, batches: Batches
) -> Batches:
    for batch in batches:
        for rows in text_slices(batch["ids"]):
            encoded = [
                varbytes.encode(id_to_rank.take(np.frombuffer(ids, id_dtype)))
                for ids in batch["ids"][rows].to_pylist()
            ]
            yield batch[rows].set_column(2, "ids", pa.array(encoded, pa.binary()))


def _serialize_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Serialize encoded documents into blocks, yielding each block with its token count."""
    for batch in batches:
        for rows in text_slices(batch["ids"], block_bytes):
            encoded, offsets = flatten_to_bytes(batch["ids"][rows])
            entries = np.empty(len(offsets) - 1, ENTRY_DTYPE)
            entries["doc_id"] = batch["doc_id"][rows].to_numpy()
            entries["n_tokens"] = batch["n_tokens"][rows].to_numpy()
            entries["n_bytes"] = np.diff(offsets)
            body = entries.tobytes() + encoded.tobytes()
            header = np.array((MAGIC, len(entries), zlib.crc32(body)), HEADER_DTYPE)
            yield header.tobytes() + body, int(entries["n_tokens"].sum())


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:07d}.tokens"


def _write_shard(folder: str, block_bytes: int, batches: Batches) -> Batches:
    """Write a partition as a shard. Each task attempt uses its own temp file, moved on success."""
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, path = fs.FileSystem.from_uri(folder)
    shard_id = TaskContext.get().partitionId()
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    block_index = []
    with filesystem.open_output_stream(temp_path) as out:
        for block, n_tokens in _serialize_blocks(
            chain([first_batch], batches), block_bytes
        ):
            block_index.append((out.tell(), len(block), n_tokens))
            out.write(block)
    filesystem.move(temp_path, f"{path}/{_shard_name(shard_id)}")
    index_columns = dict(
        zip(("position", "n_bytes", "n_tokens"), map(list, zip(*block_index)))
    )
    yield pa.record_batch(
        {"shard": np.full(len(block_index), shard_id, np.int32), **index_columns}
    )


def _with_token_offsets(blocks_df: DataFrame) -> DataFrame:
    """Add each block's global token offset: its shard's offset plus its offset within the shard."""
    shard_offsets_df = (
        blocks_df.groupBy("shard")
        .agg(*columns(size="sum(n_tokens)"))
        .selectExpr("shard", "sum(size) OVER (ORDER BY shard) - size AS before")
    )
    local_offset = (
        "sum(n_tokens) OVER (PARTITION BY shard ORDER BY position) - n_tokens"
    )
    joined_df = blocks_df.join(shard_offsets_df, "shard").withColumn(
        "start", expr(f"before + {local_offset}")
    )
    return joined_df.drop("before")


def _read_blocks(folder: str, batches: Batches) -> Batches:
    filesystem, path = fs.FileSystem.from_uri(folder)
    with filesystem.open_input_file(f"{path}/ranks.u32") as ranks_file:
        rank_to_id = np.frombuffer(ranks_file.read(), "<u4")
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(
            f"{path}/{_shard_name(manifest_row['shard'])}"
        ) as shard_file:
            block = shard_file.read_at(
                manifest_row["n_bytes"], manifest_row["position"]
            )
        entries, ids = decode_block(block, rank_to_id)
        offsets = sizes_to_offsets(entries["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"].copy(),
                "start": manifest_row["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
