"""Tests for follow-up events, per-product carts, co-views and product page values."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from footfall.operators import co_views, journeys
from footfall.operators.co_views import find_co_viewed_products
from footfall.operators.page_value import compute_purchase_reach_probability
from footfall.queries import journeys as queries
from tests.builders import events
from tests.compare import assert_rows_equal


def test_conversion_window_bounds_are_inclusive(spark):
    events_df = events(
        spark,
        tie="P@5 A@5",
        edge="A P@1800",
        over="A P@1800.001",
        before="P A",
        failed="A F X O",
    )
    unconverted_df = journeys.find_unconverted_cart_adds(events_df)
    assert_rows_equal(
        unconverted_df.select("user_id"), [("over",), ("before",), ("failed",)]
    )


def test_one_purchase_recovers_multiple_failed_payments(spark):
    recovery_df = journeys.compute_payment_recovery(
        events(spark, ann="F F@1 F@9 P@1801 F@1801")
    )
    assert_rows_equal(
        recovery_df.select("seq", "recovered", "purchase_seq", "wait_seconds"),
        [
            (0, False, None, None),
            (1, True, 3, 1800.0),
            (2, True, 3, 1792.0),
            (4, False, None, None),
        ],
    )


def test_attribution_includes_earlier_sessions(spark):
    attributed_df = journeys.attribute_purchases(
        events(spark, ann="A:a A:a X:a P:a A O P:a P:b P")
    )
    assert_rows_equal(
        attributed_df.select("seq", "add_seq", "wait_seconds", "same_session"),
        [
            (3, 1, 2.0, True),
            (6, 1, 5.0, False),
            (7, None, None, None),
            (8, None, None, None),
        ],
    )


def test_cart_quantity_is_clamped_at_zero_per_product(spark):
    events_df = events(spark, ann="A:gone P X:a A:a A:b A:b X:c F A:c X:c O A:open")
    abandoned_df = journeys.find_abandoned_cart_products(events_df)
    assert_rows_equal(abandoned_df.select("product", "units"), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("short_session", [1, 4, 12])
def test_co_views_are_exact_beyond_short_session_limit(spark, short_session):
    rng = random.Random(short_session)
    products = rng.sample([f"p{n:02}" for n in range(40)], 40)
    weights = [1 / (n + 1) for n in range(40)]
    sizes = rng.choices([1, 3, 6, 30], k=90)
    baskets = [set(rng.choices(products, weights, k=size)) for size in sizes]
    baskets += [{f"rare{n:02}" for n in range(30)}, {"x", "y", "z"}]
    event_specs = {
        f"user{n}": " ".join(f"V:{p}" for p in basket)
        for n, basket in enumerate(baskets)
    }

    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    neighbours = defaultdict(list)
    for (product, other), session_count in pair_counts.items():
        neighbours[product].append((-session_count, other))
    expected = [
        (product, rank, other, -negated_count)
        for product, candidates in neighbours.items()
        for rank, (negated_count, other) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert_rows_equal(
        find_co_viewed_products(events(spark, **event_specs), 3, short_session, 16),
        expected,
    )


def make_half_catalog_sessions(spark, num_products):
    """Return ten sessions that each view about half the catalog, and the expected top co-views."""
    viewed = np.random.default_rng(num_products).random((10, num_products)) < 0.5
    baskets = enumerate(map(np.flatnonzero, viewed))
    event_specs = {
        f"user{n}": " ".join(f"V:{p:04}" for p in basket) for n, basket in baskets
    }
    pair_counts = (1.0 * viewed.T @ viewed).astype(int) * (
        1 - np.eye(num_products, dtype=int)
    )
    expected = [
        (f"{product:04}", rank, f"{other:04}", int(pair_counts[product, other]))
        for product, ranked in enumerate(
            np.argsort(-pair_counts, axis=1, kind="stable")[:, :5]
        )
        for rank, other in enumerate(ranked, 1)
        if pair_counts[product, other]
    ]
    return events(spark, **event_specs), expected


def test_long_session_tile_output_is_linear_in_catalog_size(spark, monkeypatch):
    tile_dfs = []
    original_tile_counts = co_views._tile_counts

    def spy_tile_counts(*args):
        tile_dfs.append(original_tile_counts(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(co_views, "_tile_counts", spy_tile_counts)
    for num_products in (1_000, 2_000):
        events_df, expected = make_half_catalog_sessions(spark, num_products)
        assert_rows_equal(find_co_viewed_products(events_df), expected)
        assert tile_dfs[-1].count() <= 6 * num_products


def test_co_views_are_exact_when_sessions_exceed_tile_view_limit(spark, monkeypatch):
    monkeypatch.setattr(co_views, "_TILE_VIEWS", 50)
    events_df, expected = make_half_catalog_sessions(spark, 70)
    assert_rows_equal(find_co_viewed_products(events_df, tile_products=32), expected)


def test_page_values_converge_for_long_paths_in_large_catalog(spark):
    rng = random.Random(4)
    buyer_views, non_buyer_views = (
        " ".join(f"V:{prefix}{rng.randrange(3)}" for _ in range(300)) for prefix in "ab"
    )
    other_sessions = " ".join(f"V:other{n} O" for n in range(2_100))
    events_df = events(
        spark,
        buyer=f"{buyer_views} P",
        leaver=f"{non_buyer_views} O",
        others=other_sessions,
    )
    probabilities = dict(
        compute_purchase_reach_probability(events_df)
        .select("product", "probability")
        .collect()
    )
    assert [probabilities.pop(f"a{n}") for n in range(3)] == pytest.approx(
        [1, 1, 1], abs=1e-10
    )
    assert set(probabilities.values()) == {0.0} and len(probabilities) == 2_103


def test_page_values_satisfy_markov_chain_equations(spark, odd_shop):
    paths_by_user = defaultdict(list)
    event_rows = odd_shop.rows["shop_events"]
    valid_rows = [row for row in event_rows if row["ts"] and row["user_id"] is not None]
    for row in sorted(valid_rows, key=lambda row: (row["ts"], row["seq"])):
        if row["event_type"] == "VIEW_PRODUCT" and row["product"] is not None:
            paths_by_user[row["user_id"]].append(row["product"])
        elif row["event_type"] in ("PURCHASE", "LOGOUT"):
            paths_by_user[row["user_id"]].append(row["event_type"] == "PURCHASE")
    successors = defaultdict(list)
    for path in paths_by_user.values():
        for state, next_state in zip(path, [*path[1:], False], strict=True):
            if isinstance(state, str):
                successors[state].append(next_state)

    actual = queries.purchase_reach_probability(spark, odd_shop.folder).collect()
    probabilities = {row.product: row.probability for row in actual} | {
        True: 1.0,
        False: 0.0,
    }
    assert_rows_equal(
        actual,
        [
            (
                product,
                len(states),
                states.count(True),
                sum(map(probabilities.get, states)) / len(states),
            )
            for product, states in successors.items()
        ],
    )


@pytest.mark.parametrize("block_products", [1, 100])
def test_page_values_are_independent_of_block_size(spark, block_products):
    events_df = events(
        spark,
        loop="V:a V:b V:a V:a P" + " V:b O" * 9 + " V:a O" * 8,
        dead_end="V:c V:d V:d",
        buyer="V:e P",
    )
    result_df = compute_purchase_reach_probability(events_df, block_products)
    probabilities = dict(result_df.select("product", "probability").collect())
    assert probabilities == pytest.approx(
        {"a": 10 / 99, "b": 1 / 99, "c": 0, "d": 0, "e": 1}, abs=1e-11
    )
    assert probabilities["c"] == probabilities["d"] == 0.0


def test_crawler_path_does_not_need_one_iteration_per_page(spark):
    pages = [f"V:page{n}" for n in range(500)]
    events_df = events(spark, crawler=" ".join(pages) + " P", visitor="V:page100 O")
    result_df = compute_purchase_reach_probability(events_df, block_products=10)
    expected = [(f"page{n}", 0.5 if n <= 100 else 1.0) for n in range(500)]
    assert_rows_equal(result_df.select("product", "probability"), expected)
