"""Test contamination detection against a brute-force comparison of windows and benchmark items."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm.decontamination import LeakSettings, drop_leaks, find_leaks
from footfall.llm.simhash import HammingIndex
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan, generate_text

TEMPLATE = generate_text("template", 30)
BENCHMARK_ITEMS = {n: generate_text(f"item {n}", 12 + 9 * n) for n in range(10)}
BENCHMARK_ITEMS |= {
    10 + n: f"{TEMPLATE} {generate_text(f'question {n}', 4)}" for n in range(20)
}
BENCHMARK_ITEMS[30] = "Größe und Maß, so heißt es, sind für Öl nicht dasselbe."
BENCHMARK_ITEMS[42] = "one"
EDGE_CASE_ITEMS = [
    (40, None),
    (41, ""),
    (None, generate_text("repeated row", 40)),
    (0, BENCHMARK_ITEMS[0]),
]


def replace_word(text, index):
    words = text.split()
    return " ".join([*words[:index], "changed", *words[index + 1 :]])


ROWS = [
    (1, BENCHMARK_ITEMS[0]),
    (
        2,
        f"{generate_text(2, 50)} “{BENCHMARK_ITEMS[3]}”%%% {generate_text(3, 9)}\n{BENCHMARK_ITEMS[30].upper()} {BENCHMARK_ITEMS[3]}",
    ),
    (3, f"{generate_text(4, 20_000)} {replace_word(BENCHMARK_ITEMS[9], 40)}"),
    (4, replace_word(BENCHMARK_ITEMS[1], 10)),
    (5, f"{TEMPLATE} an altogether different question"),
    (6, " ".join(BENCHMARK_ITEMS[4].split()[:24])),
    (7, " ".join(BENCHMARK_ITEMS[4].split()[24:])),
    (8, BENCHMARK_ITEMS[15]),
    (8, BENCHMARK_ITEMS[15]),
    (9, " ".join(BENCHMARK_ITEMS[7].split()[:-1])),
    (10, " ".join(BENCHMARK_ITEMS[7].split()[4:-4])),
    *EDGE_CASE_ROWS,
]
CONTAMINATED_DOC_IDS = {1, 2, 3, 8, 9, 10, 9004, 9005}


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def compute_expected_contamination():
    def make_shingles(text, width):
        words = re.findall(r"\w+", (text or "").casefold())
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    def sum_weights(bag):
        return sum(
            math.ceil(16 / math.sqrt(item_freq[shingle] or 1))
            for shingle in bag.elements()
        )

    widths = {
        item_id: min(5, len(make_shingles(text, 1)))
        for item_id, text in BENCHMARK_ITEMS.items()
    }
    bags = {
        item_id: Counter(make_shingles(text, widths[item_id]))
        for item_id, text in BENCHMARK_ITEMS.items()
    }
    item_freq = Counter(shingle for bag in bags.values() for shingle in bag)
    for doc_id, text in ROWS:
        shingles_by_width = {
            width: make_shingles(text, width) for width in set(widths.values())
        }
        for item_id, bag in bags.items():
            doc_shingles = shingles_by_width[widths[item_id]]
            window_size = min(bag.total(), len(doc_shingles))
            match_positions = [
                i for i, shingle in enumerate(doc_shingles) if shingle in bag
            ]
            starts = {
                i - offset for i in match_positions for offset in range(window_size)
            }
            windows = {i: Counter(doc_shingles[i : i + window_size]) for i in starts}
            candidates = [
                (sum_weights(window & bag) / sum_weights(window | bag), -i)
                for i, window in windows.items()
                if 0 <= i <= len(doc_shingles) - window_size
            ]
            similarity, neg_start = max(candidates, default=(0, 0))
            if similarity >= 0.75:
                yield doc_id, item_id, -neg_start, window_size + widths[
                    item_id
                ] - 1, similarity


@pytest.mark.parametrize("radius", [0, 3, 10, 19])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 300, np.uint64)
    flips = rng.random((300, 64)) < np.linspace(0, 0.4, 300)[:, None]
    queries = entries ^ np.packbits(flips, axis=1).view(np.uint64).ravel()
    distances = np.bitwise_count(queries[:, None] ^ entries)
    expected = [(*pair, distances[*pair]) for pair in np.argwhere(distances <= radius)]
    assert list(HammingIndex(entries, radius).search(queries)) == expected


@pytest.mark.parametrize(
    "settings", [LeakSettings(), LeakSettings(broadcast_shingles=500)]
)
def test_leaks_match_brute_force(spark, settings):
    items = benchmark(spark, [*BENCHMARK_ITEMS.items(), *EDGE_CASE_ITEMS])
    leaks = find_leaks(documents(spark, ROWS), items, settings).drop("distance")
    actual = sorted(map(tuple, leaks.collect()))
    assert actual == sorted(compute_expected_contamination())
    assert {row[:2] for row in actual} >= {
        (1, 0),
        (2, 3),
        (2, 30),
        (3, 9),
        (8, 15),
        (9, 7),
    }
    assert {row[0] for row in actual} == CONTAMINATED_DOC_IDS
    assert "Exchange" not in get_physical_plan(leaks)


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        "Name the capital",
        "水的沸点是多少，请回答。",
        "𠮷野さんはどこ",
        "น้ำเดือดกี่องศา",
    ]
    rows = [
        (1, "name the CAPITAL"),
        (2, "Now, please: name the capital of Peru."),
        (3, "name the river and the capital"),
        (4, "name the"),
        (5, "第1题：水的沸点是多少？请回答吧"),
        (6, "水的密度是多少"),
        (7, "abc𠮷野さんはどこですか"),
        (8, "ถามน้ำเดือดกี่องศาครับ"),
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, enumerate(items)))
    actual = sorted(row[:4] for row in leaks.collect())
    assert actual == [
        (1, 0, 0, 3),
        (2, 0, 2, 3),
        (5, 1, 3, 10),
        (7, 2, 1, 7),
        (8, 3, 3, 15),
    ]


def test_drop_leaks_preserves_clean_rows(spark):
    docs = documents(spark, ROWS)
    clean_rows = drop_leaks(docs, benchmark(spark, BENCHMARK_ITEMS.items())).collect()
    assert Counter(clean_rows) == Counter(
        row for row in docs.collect() if row.doc_id not in CONTAMINATED_DOC_IDS
    )


def test_empty_input(spark):
    assert find_leaks(documents(spark, ROWS), benchmark(spark, [])).collect() == []
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
        ).collect()
        == []
    )
