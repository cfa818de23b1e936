"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.arrays import sizes_to_offsets, slice_by_size, concat_ranges
from footfall.llm.documents import CHUNK_BYTES, Batches, chunks, text_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_LOOKUP_BYTES = 16 * CHUNK_BYTES
_ENCODE_BYTES = CHUNK_BYTES // 16
_MAX_CACHE_BYTES = 48 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is sent to executors, and the EOS id appended to each document.

    Set ``wordwise`` if the tokenizer drops whitespace and never merges across it. Each worker then
    encodes a word once and caches the result, which produces the same ids much faster.
    """

    definition: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def read(
        cls,
        filename: str,
        end_id: int,
        folder: str | None = None,
        wordwise: bool = False,
    ) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id, wordwise)

    def id_limit(self) -> int:
        """Return the largest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (document ids, concatenated token ids, document offsets) for each chunk."""
        encoder = _get_encoder(self.definition)
        encode = encoder.by_words if self.wordwise else encoder.by_texts
        for doc_ids, texts in chunks(batches, _LOOKUP_BYTES):
            for rows, ids, offsets in encode(texts):
                ids_with_eos = np.insert(ids, offsets[1:], self.end_id)
                yield doc_ids[rows], ids_with_eos, offsets + np.arange(len(offsets))


class _Encoder:
    """A per-worker tokenizer with a size-limited word cache that never evicts entries."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], pa.list_(pa.uint32()))

    def by_texts(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for rows in text_slices(texts, _ENCODE_BYTES):
            strings = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
            yield rows, ids, sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))

    def by_words(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        text_offsets = word_lists.offsets.to_numpy()
        words = word_lists.flatten().dictionary_encode()
        encodings = self._spell(words.dictionary)
        ids = encodings.values.to_numpy()
        id_offsets = encodings.offsets.to_numpy()
        lengths = np.diff(id_offsets)
        word_idx = words.indices.to_numpy()
        for rows in slice_by_size(np.diff(text_offsets), _ENCODE_BYTES):
            offsets = text_offsets[rows.start : rows.stop + 1]
            batch_word_idx = word_idx[offsets[0] : offsets[-1]]
            sizes = lengths[batch_word_idx]
            yield rows, ids[
                concat_ranges(id_offsets[batch_word_idx], sizes)
            ], sizes_to_offsets(sizes)[offsets - offsets[0]]

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct ``words``, encoding only cache misses."""
        positions = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_encodings = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            for _, ids, offsets in self.by_texts(new_words)
        ]
        encodings = pa.concat_arrays([self._spellings, *new_encodings])
        if self._words.nbytes + new_words.nbytes + encodings.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._spellings = (
                pa.concat_arrays([self._words, new_words]),
                encodings,
            )
        return encodings.take(cache_idx)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    # Disable tokenizer parallelism because Spark gives each task one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Encoder(definition)
