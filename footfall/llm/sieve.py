"""Bloom filter pre-filtering of a wide table, to reduce the rows shuffled by a join.

The join keys are inserted into a blocked Bloom filter with 64-bit words as blocks (Putze, Sanders
and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The filter is a DataFrame
with one row per word, so the broadcast size is bounded regardless of the number of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from footfall.functions.sql import columns

# The false positive rate is about 1% with 10 million ids and 30% with 50 million.
BLOOM_FILTER_WORDS = 1 << 21

_BITS_PER_ID = 3


def bloom_prefilter(
    df: DataFrame, ids_df: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows of ``df`` whose ``doc_id`` is in ``ids_df``, plus some false positives.

    Callers must follow this with an exact join. ``df`` is not shuffled, and its columns and
    duplicate rows are preserved. A saturated filter passes every row.
    """

    def build_word_and_mask(alias: str) -> tuple[str, str]:
        id_hash = f"xxhash64(bigint({alias}.doc_id))"
        bits = (
            f"int(shiftright({id_hash}, {58 - 6 * n}) & 63)"
            for n in range(_BITS_PER_ID)
        )
        return f"pmod({id_hash}, {n_words})", " | ".join(
            f"shiftleft(1L, {bit})" for bit in bits
        )

    word, mask = build_word_and_mask("wanted")
    bloom_df = ids_df.alias("wanted").groupBy(*columns(word=word))
    bloom_df = bloom_df.agg(*columns(bits=f"bit_or({mask})")).alias("bloom")
    word, mask = build_word_and_mask("probe")
    might_contain = expr(f"bloom.word = {word} AND (~bloom.bits & ({mask})) = 0")
    return df.alias("probe").join(broadcast(bloom_df), might_contain, "left_semi")
