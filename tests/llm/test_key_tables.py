"""Test exact key factorization and lookup, and peak memory use when unpacking records."""

import tracemalloc

import numpy as np
import pytest

from footfall.llm.arrays import GOLDEN_RATIO_64, buckets, mix64
from footfall.llm.key_tables import KeyIndex, factorize_keys
from footfall.llm.parcels import RecordCodec

SEQUENTIAL_KEYS = np.arange(5_000, dtype=np.uint64)
KEYS = {
    "none": SEQUENTIAL_KEYS[:0],
    "one": SEQUENTIAL_KEYS[:1],
    "scrambled": mix64(SEQUENTIAL_KEYS),
    "signed": np.arange(-2_500, 2_500) << 32,
    "all in one slot": SEQUENTIAL_KEYS
    * np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64)),
}


@pytest.mark.parametrize("keys", KEYS.values(), ids=KEYS)
def test_factorize_assigns_one_code_per_distinct_key(keys):
    repeated = np.concatenate([keys, keys[::-3], keys[:7]])
    codes, distinct = factorize_keys(repeated)
    assert sorted(distinct) == sorted(keys)
    assert distinct[codes].tolist() == repeated.tolist()


@pytest.mark.parametrize("keys", KEYS.values(), ids=KEYS)
def test_lookup_finds_exactly_the_indexed_keys(keys):
    expected = [-1 if i % 2 else i // 2 for i in range(len(keys))]
    assert KeyIndex(keys[::2]).find(keys).tolist() == expected
    assert KeyIndex(keys[:0]).find(keys).tolist() == [-1] * len(keys)


def test_buckets_are_balanced():
    assert np.bincount(buckets(mix64(SEQUENTIAL_KEYS), 5)) == pytest.approx(
        [1_000] * 5, rel=0.1
    )
    assert buckets(np.array([0, 2**64 - 1], np.uint64), 5).tolist() == [0, 4]


def test_unpack_peak_memory_is_close_to_data_size():
    codec = RecordCodec(words=("u8", (5,)))
    words = mix64(np.arange(500_000, dtype=np.uint64))
    packed = codec.pack(np.arange(100_000) // 1_000, {"words": words.reshape(-1, 5)})
    assert codec.unpack(packed.slice(0, 0))["words"].shape == (0, 5)
    tracemalloc.start()
    try:
        unpacked = codec.unpack(packed)["words"]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(unpacked, words.reshape(-1, 5))
    assert peak < 1.2 * words.nbytes
