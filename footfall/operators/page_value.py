"""Probability that browsing from a product page ends in a purchase rather than an exit.

Product pages are the states of an absorbing Markov chain. Counting transitions is the expensive
step; the chain itself has one state per product, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.events import IS_LOGOUT, IS_PRODUCT_VIEW, IS_PURCHASE
from footfall.functions.sql import columns, named_struct
from footfall.plans.lineage import materialise
from footfall.plans.linear_systems import BLOCK_STATES, solve_chain
from footfall.plans.timeline import RunningAggregate, Timeline

_TRANSITION_KEYS = ("product", "next_product")


def compute_purchase_reach_probability(
    events: DataFrame, block_products: int = BLOCK_STATES
) -> DataFrame:
    """Return the view count, direct purchases and purchase probability of each viewed product.

    Direct purchases count views immediately followed by a purchase. Each task solves the
    equations for about ``block_products`` products at a time.
    """
    transition_counts = materialise(_count_page_transitions(events), "page-steps")
    page_aggs = columns(
        product_views="sum(views)",
        direct_purchases="sum(if(buys, views, 0))",
        departures="sum(if(next_product <=> product, 0, views))",
    )
    pages = transition_counts.groupBy("product").agg(*page_aggs)
    # Page reloads are self-loops, so dropping them does not change the absorption probabilities.
    edges = transition_counts.filter("next_product <> product").select(
        *_TRANSITION_KEYS, "views"
    )
    purchase_probs, transition_probs = _compress_linear_paths(
        pages.selectExpr("product", "direct_purchases / departures AS bought"),
        edges.join(pages, "product").selectExpr(
            *_TRANSITION_KEYS, "views / departures AS chance"
        ),
    )
    # Each user's last view has no next page, so every walk reaches an absorbing state.
    solution = solve_chain(
        purchase_probs.toDF("state", "value"),
        transition_probs.toDF("state", "next_state", "chance"),
        block_products,
    ).selectExpr("state AS product", "least(greatest(value, 0d), 1d) AS probability")
    return pages.drop("departures").join(solution, "product")


def _count_page_transitions(events: DataFrame) -> DataFrame:
    """Count views by product and next state: another page, a purchase or an exit."""
    is_page_view = f"{IS_PRODUCT_VIEW} AND product IS NOT NULL"
    chain_events = events.filter(f"{is_page_view} OR {IS_PURCHASE} OR {IS_LOGOUT}")
    outcome = named_struct(
        next_product=f"if({IS_PRODUCT_VIEW}, product, NULL)", buys=IS_PURCHASE
    )
    return (
        Timeline.of(chain_events)
        .running(
            chain_events,
            next=RunningAggregate(
                "last", outcome, include_current=False, backwards=True
            ),
        )
        .filter(IS_PRODUCT_VIEW)
        .groupBy("product", "next.next_product", "next.buys")
        .agg(*columns(views="count(*)"))
    )


def _compress_linear_paths(
    purchase_probs: DataFrame, transition_probs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return an equivalent chain whose transitions bypass pages with a single outgoing edge.

    Crawlers produce long paths of such pages, which would take one iteration per page to solve.
    Pointer jumping doubles the distance skipped per iteration, until no more edges exit a path.
    """
    remaining = None
    while True:
        purchase_probs = materialise(purchase_probs, "pages")
        transition_probs = materialise(transition_probs, "moves")
        successor_aggs = columns(
            ways="count(*)", beyond="max(next_product)", onward="max(chance)"
        )
        linear_pages = (
            transition_probs.groupBy("product").agg(*successor_aggs).filter("ways = 1")
        )
        linear_pages = linear_pages.join(purchase_probs, "product").withColumnRenamed(
            "product", "next_product"
        )
        edges = transition_probs.join(
            materialise(linear_pages, "corridors"), "next_product", "left"
        )
        prev_remaining = remaining
        remaining = edges.filter("ways = 1").count()
        if remaining in (0, prev_remaining):
            return purchase_probs, transition_probs
        purchase_probs = (
            edges.selectExpr("product", "chance * bought AS bought")
            .unionByName(purchase_probs)
            .groupBy("product")
            .agg(*columns(bought="sum(bought)"))
        )
        shortcut_edges = edges.groupBy(
            "product", *columns(next_product="coalesce(beyond, next_product)")
        )
        transition_probs = shortcut_edges.agg(
            *columns(chance="sum(chance * coalesce(onward, 1))")
        )
