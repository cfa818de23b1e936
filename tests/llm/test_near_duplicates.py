"""Test sketches against known similarities, and duplicate groups against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import set_sketch
from footfall.llm.arrays import sizes_to_offsets, mix64
from footfall.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from footfall.llm.words import HashLists, hash_whitespace_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    deduplicate_by_id,
    split_words,
    generate_text,
    get_shingles,
)


def sketches(*sets, registers=2048):
    hashes = mix64(np.concatenate([np.array(values, np.uint64) for values in sets]))
    return set_sketch.sketch_sets(
        HashLists(hashes, sizes_to_offsets([len(values) for values in sets])), registers
    )


def compute_expected_duplicates(rows):
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in deduplicate_by_id(rows).items()
    }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in shingles
    ]


def make_near_duplicate_rows():
    rng = random.Random(1)
    words = [f"w{n}" for n in range(400)]
    texts = [generate_text(n, 60) for n in range(30)] + [generate_text("copy", 25)] * 20
    # Edited copies near the threshold, a chain of overlapping texts, and texts sharing a prefix.
    for _ in range(90):
        edited = generate_text("cloud", 120).split()
        for index in rng.sample(range(0, 120, 10), rng.randint(1, 6)):
            edited[index] = rng.choice(["this", "that"])
        texts.append(" ".join(edited))
    texts += [" ".join(words[shift : shift + 80]) for shift in range(0, 200, 8)]
    texts += [
        generate_text("preamble", 60) + " " + generate_text(n + 100, n)
        for n in range(1, 40)
    ]
    # One pair with a Jaccard similarity of exactly 0.75, and another one shingle short of it.
    texts += [" ".join(words[300:319]), " ".join(words[300:324])]
    texts += [" ".join(words[340:358]), " ".join(words[340:364])]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAbÉé \n\x00 ", max_size=40) | st.text("ab", min_size=60), min_size=1
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashed = hash_whitespace_words(pa.array(texts))
    assert hashed.sizes.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, hashed.hashes)))
        == len(set(words))
        == len(set(hashed.hashes))
    )


def test_merged_sketch_equals_sketch_of_union():
    left, right, union, empty = sketches(range(700), range(699, 702), range(702), [])
    assert (set_sketch.merge(left, right) == union).all()
    assert (set_sketch.merge(left, empty) == left).all()


def test_sketch_estimates_cardinality():
    sizes = [1, 30, 50_000]
    assert set_sketch.estimate_cardinality(
        sketches(*map(range, sizes))
    ) == pytest.approx(sizes, rel=0.08)


@pytest.mark.parametrize(
    "start, end", [(0, 1000), (100, 1200), (600, 1000), (1000, 3000)]
)
def test_likelihood_peaks_at_true_similarity(start, end):
    registers = sketches(range(1000), range(start, end))
    grid = np.linspace(0, 1, 101)
    sizes = np.array([end - start])
    log_likelihoods = set_sketch.log_likelihoods(
        registers[0], 1000, registers[1:], sizes, grid
    )
    assert grid[log_likelihoods.argmax()] == pytest.approx(
        (1000 - start) / end, abs=0.03
    )


@pytest.mark.parametrize("tile_shingles", [6_000, SimilaritySettings.tile_shingles])
def test_groups_match_brute_force(spark, tile_shingles):
    rows = make_near_duplicate_rows()
    groups = find_near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(tile_shingles=tile_shingles)
    )
    assert sorted(map(tuple, groups.collect())) == compute_expected_duplicates(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    texts = deduplicate_by_id(EDGE_CASE_ROWS)
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, *_, is_canonical in compute_expected_duplicates(EDGE_CASE_ROWS)
        if is_canonical
    ]
    assert (
        sorted((row.doc_id, row.text or "") for row in deduplicated.collect())
        == expected
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
