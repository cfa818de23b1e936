"""Compact one-permutation MinHash fingerprints using only built-in SQL functions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Each empty bin copies the first non-empty bin in its own random
probe order (Shrivastava, "Optimal densification", 2017). Only a few low bits of each bin are
stored, and the similarity estimate corrects for chance collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from footfall.llm.sql_lists import let
from footfall.llm.words import SHINGLE_WORDS


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash layout: ``bins`` values of ``bits`` bits each, packed into an array of bigints."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 64
            or self.bins.bit_count() != 1
        ):
            raise ValueError(
                "bins and bits must be powers of two, from 64 and up to 16"
            )

    def fingerprint(self, text_expr: str) -> Column:
        """Compute the fingerprint of SQL expression ``text_expr``, normalising case and whitespace.

        Text shorter than a shingle is treated as a single shingle. This includes null, empty and
        blank texts, which are similar only to each other.
        """
        words = (
            rf"regexp_extract_all(lower(coalesce(string({text_expr}), '')), r'\S+', 0)"
        )
        min_hashes = let("words", words, self._least_per_bin("words"))
        signature = let("filled", min_hashes, self._densified("filled"))
        return expr(let("dense", signature, self._packed("dense")))

    def likeness(self, left: str, right: str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        diff_bits = " | ".join(
            f"shiftrightunsigned(a ^ b, {shift})" for shift in range(self.bits)
        )
        signed_mask = low_bit_mask - (low_bit_mask >> 63 << 64)
        mismatches = f"zip_with({left}, {right}, (a, b) -> bit_count(({diff_bits}) & {signed_mask}L))"
        mismatch_rate = (
            f"aggregate({mismatches}, 0, (total, n) -> total + n) / {self.bins}"
        )
        return expr(f"greatest(1 - {mismatch_rate} / {1 - 2.0**-self.bits}D, 0D)")

    def _bin(self, hash_expr: str) -> str:
        """Build SQL for a hash's bin index, which is monotonic in the signed hash value."""
        return f"int(shiftright({hash_expr}, {65 - self.bins.bit_length()}) + {self.bins // 2})"

    def _least_per_bin(self, words: str) -> str:
        starts = f"sequence(1, greatest(size({words}) - {self.shingle_words - 1}, 1))"
        shingles = f"transform({starts}, at -> xxhash64(slice({words}, at, {self.shingle_words})))"
        is_first_in_bin = (
            f"at = 0 OR {self._bin('hashed')} <> {self._bin('ordered[at - 1]')}"
        )
        min_hashes = f"filter(ordered, (hashed, at) -> {is_first_in_bin})"
        return let("ordered", f"sort_array({shingles})", min_hashes)

    def _densified(self, min_hashes: str) -> str:
        """Build SQL to fill empty bins. Donor priority and index are packed to get an argmin."""
        priorities = (
            "transform(taken, (donor, at) -> shiftleft(xxhash64(bin, donor), 20) + at)"
        )
        donor = f"int(array_min({priorities}) & {(1 << 20) - 1})"
        source = let(
            "own", "int(array_position(taken, bin))", f"if(own > 0, own - 1, {donor})"
        )
        values = (
            f"transform(sequence(0, {self.bins - 1}), bin -> {min_hashes}[{source}])"
        )
        return let(
            "taken", f"transform({min_hashes}, hashed -> {self._bin('hashed')})", values
        )

    def _packed(self, signature: str) -> str:
        bins_per_word = 64 // self.bits
        merge = f"(word, value) -> shiftleft(word, {self.bits}) | (value & {(1 << self.bits) - 1})"
        packed_word = f"aggregate(slice({signature}, at, {bins_per_word}), 0L, {merge})"
        return (
            f"transform(sequence(1, {self.bins}, {bins_per_word}), at -> {packed_word})"
        )


def fingerprint_documents(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    text_col: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of the full text in ``text_col``, replacing any column named ``output``.

    Identical texts have identical fingerprints, and null is treated as an empty string. No shuffle
    is needed, duplicate rows are preserved, and empty input produces empty output.
    """
    return docs.withColumn(output, scheme.fingerprint(f"`{text_col}`"))
