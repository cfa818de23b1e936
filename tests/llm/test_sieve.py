"""Test that the Bloom prefilter has no false negatives, even when saturated."""

from collections import Counter

import pytest

from footfall.llm.sieve import BLOOM_FILTER_WORDS, bloom_prefilter
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.mark.parametrize(
    "words, most_others", [(1, 18_000), (400, 400), (BLOOM_FILTER_WORDS, 0)]
)
def test_no_false_negatives_and_bounded_false_positives(spark, words, most_others):
    docs = spark.range(-10_000, 10_000).toDF("doc_id")
    target_ids = docs.filter("doc_id % 10 = 0").selectExpr("int(doc_id) AS doc_id")
    match_counts = Counter(
        row.doc_id % 10 == 0
        for row in bloom_prefilter(docs, target_ids, words).collect()
    )
    assert match_counts[True] == 2_000
    assert match_counts[False] <= most_others


def test_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS).selectExpr("*", "1 AS word", "2 AS bits")
    assert Counter(bloom_prefilter(docs, docs).collect()) == Counter(docs.collect())
    assert bloom_prefilter(docs, documents(spark, [])).collect() == []
    assert bloom_prefilter(documents(spark, []), docs).collect() == []
