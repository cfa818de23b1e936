"""Compute 64-bit hashes of the words and word shingles in a chunk of texts."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    hash_combine,
    mix64,
    sliding_uint64,
    concat_ranges,
)
from footfall.llm.documents import flatten_to_bytes

SHINGLE_WORDS = 5

_LEADING_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 64

# Unicode blocks for scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    range(0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    range(0x1780, 0x1800),  # Khmer
    range(0x2E80, 0x3130),  # Radicals, ideographic symbols, kana, Bopomofo
    range(0x3190, 0xA4D0),  # Han, Yi
    range(0xF900, 0xFB00),  # Compatibility Han
    range(0xFF66, 0xFFA0),  # Half-width kana
    range(0x20000, 0x40000),  # Supplementary Han
)
_WIDE_FORM_RANGES = range(0xFE10, 0xFE70), range(0xFF00, 0xFF66)
_ALONE, _SEPARATOR = 1, 2


@dataclass(frozen=True)
class HashLists:
    """A ragged array of hashes. The list for text ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]


def hash_whitespace_words(texts: pa.Array) -> HashLists:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    padded = pc.binary_join_element_wise(texts, *pa.array(["", " "], texts.type))
    data, offsets = flatten_to_bytes(pc.ascii_lower(padded))
    # Every text now has a trailing space, so word starts and ends alternate.
    boundaries = np.flatnonzero(
        np.diff((data != ord(" ")) & (data - ord("\t") > 4), prepend=False)
    )
    starts = boundaries[::2].copy()
    return _hash_words(data, offsets, starts, boundaries[1::2] - starts)


def hash_casefolded_words(texts: pa.Array) -> HashLists:
    """Case-fold text in any script, split on whitespace and punctuation, and hash each word.

    In scripts without spaces, such as Chinese, Japanese and Thai, each character is a word.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    data = data.copy()
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    lead_pos = np.flatnonzero(data >= 0xC2)
    first_byte = data[lead_pos]
    second_byte = data[lead_pos + 1]
    sharp_s = lead_pos[(first_byte == 0xC3) & (second_byte == 0x9F)]
    latin1_symbols = lead_pos[first_byte == 0xC2]
    general_punctuation = lead_pos[(first_byte == 0xE2) & (second_byte <= 0x81)]
    data[sharp_s[:, None] + np.arange(2)] = ord("s")
    in_word[latin1_symbols[:, None] + np.arange(2)] = False
    in_word[general_punctuation[:, None] + np.arange(3)] = False
    wide_pos = lead_pos[first_byte >= 0xE0]
    sizes = 3 + (data[wide_pos] >= 0xF0)
    char_classes = _build_char_class_table()[_decode_code_points(data, wide_pos)]
    is_separator = char_classes == _SEPARATOR
    is_standalone = char_classes == _ALONE
    in_word[concat_ranges(wide_pos[is_separator], sizes[is_separator])] = False
    return _hash_runs(
        data,
        offsets,
        in_word,
        wide_pos[is_standalone],
        (wide_pos + sizes)[is_standalone],
    )


def build_shingles(words: HashLists, width: int = SHINGLE_WORDS) -> HashLists:
    """Hash each sliding window of ``width`` words. A shorter, non-empty list gives one shingle."""
    word_counts = words.sizes
    shingle_counts = np.where(
        word_counts >= width, word_counts - width + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.repeat(words.bounds[1:], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        positions = starts + i
        hashes = hashes * GOLDEN_RATIO_64 + words.hashes.take(
            positions, mode="clip"
        ) * (positions < ends)
    return HashLists(mix64(hashes), sizes_to_offsets(shingle_counts))


def deduplicate_hashes(hash_lists: HashLists) -> HashLists:
    """Sort and deduplicate each list of hashes."""
    sorted_lists = HashLists(hash_lists.hashes.copy(), hash_lists.bounds)
    non_empty = np.flatnonzero(hash_lists.sizes)
    for text_idx in non_empty:
        sorted_lists[text_idx].sort()
    is_first = np.ones(len(sorted_lists.hashes), bool)
    is_first[1:] = sorted_lists.hashes[1:] != sorted_lists.hashes[:-1]
    is_first[hash_lists.bounds[non_empty]] = True
    return HashLists(
        sorted_lists.hashes[is_first], sizes_to_offsets(is_first)[hash_lists.bounds]
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a code point lookup table of single-character words and separators in unspaced text."""
    char_classes = np.zeros(1 << 21, np.uint8)
    for block in _UNSPACED_SCRIPT_RANGES:
        char_classes[block.start : block.stop] = _ALONE
    for block in (*_UNSPACED_SCRIPT_RANGES, *_WIDE_FORM_RANGES):
        char_classes[
            [code for code in block if unicodedata.category(chr(code))[0] in "PZ"]
        ] = _SEPARATOR
    return char_classes


def _decode_code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the three- or four-byte UTF-8 sequences at ``starts`` into code points."""
    lead, *rest = (
        data.take(starts + i, mode="clip").astype(np.int64) for i in range(4)
    )
    three_byte_value = (lead & 15) << 12 | (rest[0] & 63) << 6 | rest[1] & 63
    return np.where(lead < 0xF0, three_byte_value, three_byte_value << 6 | rest[2] & 63)


def _hash_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    *split_points: np.ndarray,
) -> HashLists:
    """Hash each run of ``in_word`` bytes, breaking runs at text offsets and ``split_points``."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[np.concatenate([offsets, *split_points])] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return _hash_words(data, offsets, starts, lengths)


def _hash_words(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> HashLists:
    """Hash the words given by ``starts`` and ``lengths``, eight bytes at a time."""
    windows = sliding_uint64(data)
    first_block = windows[starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")
    hashes = hash_combine(lengths.view(np.uint64), first_block)
    pending = np.flatnonzero(lengths > 8)
    for bytes_hashed in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - bytes_hashed
        next_block = windows[starts[pending] + bytes_hashed] & _LEADING_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = hash_combine(hashes[pending], next_block)
        pending = pending.compress(remaining > 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return HashLists(hashes, np.searchsorted(starts, offsets))
