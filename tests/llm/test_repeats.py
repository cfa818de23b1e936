"""Test repeated substring removal against a brute-force sliding-window reference."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.repeats import remove_repeated_substrings
from footfall.llm.string_sort import multikey_quicksort
from tests.llm.corpus import EDGE_CASE_ROWS, documents, deduplicate_by_id, generate_text


def compute_expected_repeats(rows, size):
    seen = set()
    for doc_id, text in deduplicate_by_id(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removal_mask[start : start + size] = b"x" * size
            seen.add(data[start : start + size])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_rows_with_repeats():
    rng = random.Random(2)
    passage = generate_text("passage", 400)
    texts = [
        f"{generate_text(n, n % 17)} {passage[:300]} {generate_text(-n, n % 13)}"
        for n in range(80)
    ]
    texts += [f"<{passage[500:599]}>", f"({passage[500:600]})", f"[{passage[500:600]}]"]
    # A passage that repeats only across a document boundary, and one repeated within a document.
    texts += [
        passage[700:770],
        passage[770:840],
        passage[700:840],
        passage[900:1030] * 3,
    ]
    texts += ["ab" * 200, "é" * 120, "è" + "é" * 60, "\x00" * 150, "\x00" * 99]
    texts += ["".join(rng.choices("ab", [30, 1], k=500)) for _ in range(10)]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=19, max_size=19), max_size=40
    )
)
def test_multikey_quicksort(strings):
    order, lcp_lengths = multikey_quicksort(
        np.array(strings * 2, np.uint8).reshape(-1, 19)
    )
    expected = sorted(strings * 2)
    assert [(strings * 2)[row] for row in order] == expected
    adjacent_pairs = zip([[], *expected], expected)
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


@pytest.mark.parametrize(
    "size, bucket_suffixes", [(100, 150_000), (100, 64), (20, 2_000)]
)
def test_removed_bytes_match_brute_force(spark, size, bucket_suffixes):
    rows = make_rows_with_repeats()
    actual = remove_repeated_substrings(
        documents(spark, rows[::-1]), size, bucket_suffixes
    ).collect()
    assert sorted(map(tuple, actual)) == list(compute_expected_repeats(rows, size))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_input_and_short_texts(spark, rows):
    actual = remove_repeated_substrings(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == list(compute_expected_repeats(rows, 100))
