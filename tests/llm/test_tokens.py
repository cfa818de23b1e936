"""Test token files and sequence packing against full-text tokenization of each document."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import varbytes
from footfall.llm.packing import decompose, pack_sequences
from footfall.llm.token_files import decode_block, read_token_files, write_token_files
from footfall.llm.tokenizer import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, deduplicate_by_id, generate_text

ROWS = [
    (doc_id * 37 % 101, generate_text(doc_id, doc_id * 3)) for doc_id in range(60)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read("word_bpe_49k.json", end_id=2, wordwise=True)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(values):
    encoded = varbytes.encode(np.array(values, np.uint32))
    assert varbytes.decode(encoded, len(values)).tolist() == values


def test_control_bytes_precede_data_bytes():
    encoded = varbytes.encode(np.array([7, 0x0102, 0x030405, 0x06070809, 255]))
    assert encoded.hex(" ") == "e4 00 07 02 01 05 04 03 09 08 07 06 ff 00 00 00"
    with pytest.raises(ValueError):
        varbytes.decode(encoded[:-1], 5)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text() | st.text("aΣ's \ń \x1c1."), min_size=1), st.booleans())
def test_cached_word_encoding_matches_full_text_encoding(
    vocabulary, encode, texts, wordwise
):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    [(_, ids, offsets)] = replace(vocabulary, wordwise=wordwise).encode([batch])
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_token_files_round_trip(spark, tmp_path, vocabulary, encode):
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, ROWS), str(output_dir), vocabulary, 10_000, block_bytes=500
    )
    expected, token_stream = [], []
    for doc_id, text in deduplicate_by_id(ROWS).items():
        expected.append((doc_id, len(token_stream), len(encode(text)), encode(text)))
        token_stream += encode(text)
    rows = sorted(read_token_files(spark, str(output_dir)).collect())
    assert [(*row[:3], decode_token_ids(row)) for row in rows] == expected

    token_counts = Counter(token_stream)
    ranked_ids = np.fromfile(output_dir / "ranks.u32", "<u4")[: len(token_counts)]
    assert ranked_ids.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    shards = sorted(output_dir.glob("shard-*"))
    assert len(shards) > 1
    assert sum(shard.stat().st_size for shard in shards) < 1.5 * len(token_stream)
    # Drop the last byte to simulate a truncated shard.
    with pytest.raises(ValueError, match="damaged"):
        decode_block(shards[0].read_bytes()[:-1], ranked_ids)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), str(output_dir), vocabulary)


def test_lengths_decompose_into_full_sequences_and_powers_of_two():
    doc_indices, lengths = decompose(np.array([1, 8, 7, 21]), 8)
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 3, 3, 3, 3]
    assert lengths.tolist() == [1, 8, 4, 2, 1, 8, 8, 4, 1]


def test_packs_each_token_once_without_crossing_document_boundaries(
    spark, vocabulary, encode
):
    expected = []
    for doc_id, text in deduplicate_by_id(ROWS).items():
        ids, start = encode(text), 0
        while start < len(ids):
            length = min(128, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (-length, doc_id, start, len(ids), ids[start : start + length])
            )
            start += length
    rows = sorted(
        pack_sequences(documents(spark, ROWS), vocabulary, 128, 512).collect()
    )
    actual = [
        (-row.length, row.doc_id, row.start, row.doc_tokens, decode_token_ids(row))
        for row in rows
    ]
    assert actual == sorted(expected)
    assert [row.sequence_id for row in rows] == list(range(len(expected)))
    for length in (8, 128):
        batch_numbers = [row.batch_no for row in rows if row.length == length]
        assert batch_numbers == [i * length // 512 for i in range(len(batch_numbers))]


def test_max_length_must_be_a_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError):
        pack_sequences(
            documents(spark, []), vocabulary, max_length=100, batch_tokens=100
        )


def test_empty_tables(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), vocabulary)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
    assert pack_sequences(documents(spark, []), vocabulary).collect() == []
