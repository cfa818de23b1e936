"""Test MinHash similarity estimates against the exact Jaccard similarity of shingle sets."""

from statistics import mean

import pytest

from footfall.llm.fingerprints import MinHashScheme, fingerprint_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    jaccard,
    generate_text,
    has_python_operator,
    get_shingles,
)


@pytest.mark.parametrize(
    "scheme, tolerance",
    [(MinHashScheme(), 0.2), (MinHashScheme(bins=512, bits=1), 0.4)],
)
@pytest.mark.parametrize("words", [40, 1_000])
def test_similarity_estimate_is_unbiased_with_and_without_empty_bins(
    spark, scheme, tolerance, words
):
    rows = []
    for n in range(60):
        tokens = generate_text(n, 2 * words).split()
        shift = words * (n % 6) // 8
        rows.append(
            (n, " ".join(tokens[:words]), " ".join(tokens[shift : shift + words]))
        )
    pairs = fingerprint_documents(documents(spark, rows, "other"), scheme, output="a")
    pairs = fingerprint_documents(pairs, scheme, "other", "b")
    estimates = dict(pairs.select("doc_id", scheme.likeness("a", "b")).collect())
    errors = [
        estimates[n] - jaccard(get_shingles(left), get_shingles(right))
        for n, left, right in rows
    ]
    assert abs(mean(errors)) < tolerance / 10
    assert max(map(abs, errors)) < tolerance
    assert all(estimates[n] == 1 for n in range(0, 60, 6))


def test_edge_case_rows(spark):
    long_text = dict(EDGE_CASE_ROWS)[9007]
    edited_text = long_text[: len(long_text) // 2] + generate_text("ending", 15_000)
    fingerprinted = fingerprint_documents(
        documents(spark, [*EDGE_CASE_ROWS, (1, edited_text)])
    )
    assert not has_python_operator(fingerprinted)
    rows = fingerprinted.collect()
    actual = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert all(len(fingerprint) == 16 for fingerprint in actual.values())
    assert actual[9001] == actual[9002] == actual[9003] != actual[9004] == actual[9005]
    assert actual[1] != actual[9007]


def test_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_scheme_rejects_unaligned_bit_width():
    with pytest.raises(ValueError):
        MinHashScheme(bits=3)
