"""Item-to-item product recommendations based on consecutive interactions.

Two products are neighbours if a user interacts with one directly after the other, so there are no
more pairs than events and none are pruned. A product's score for a user is its highest
interest-weighted similarity to any product in their history. A first pass over the nearest
neighbours sets a score threshold per user, and a second pass evaluates exactly the remaining pairs
that can reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from footfall.functions.events import IS_ADD, IS_PRODUCT_VIEW, IS_PURCHASE
from footfall.functions.sql import columns
from footfall.jobs.reports import report, write_snapshot
from footfall.learning.holdout import HOLDOUT_DAYS, holdout_start
from footfall.operators.metrics import TOP_N
from footfall.plans.lineage import materialise
from footfall.plans.lookups import join_lookup
from footfall.plans.ranking import numbered, get_top_n_per_group
from footfall.plans.sizing import spread, estimate_num_tasks
from footfall.plans.timeline import RunningAggregate, Timeline

# Neighbours per recommendation slot in the first pass. Affects performance, not results.
_FIRST_LOOK = 3
_FALLBACK_BLOCK_SIZE = 1_000
_IS_INTERACTION = (
    f"product IS NOT NULL AND ({IS_PRODUCT_VIEW} OR {IS_ADD} OR {IS_PURCHASE})"
)
_INTERACTION_KEYS = ["user_id", "product"]


def recommend_products(
    events: DataFrame, folder: str, top: int = TOP_N, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Recommend and rank ``top`` products per user that they have not viewed, added or bought.

    The last ``days`` dates are held out from training, and the hit rate on them is written to
    ``hit-rate`` in ``folder``. Lists with too few candidates are padded with popular products.
    """
    cutoff = holdout_start(events, days)
    interactions = events.filter(_IS_INTERACTION)
    train_df = interactions.filter(f"ts < {cutoff}")
    # Weights are integers, so their sums do not depend on summation order.
    weights = train_df.groupBy(*_INTERACTION_KEYS).agg(
        *columns(interest="bigint(100 * log1p(count(*)))")
    )
    history = materialise(weights, "contacts")

    personalized = materialise(
        _recommend_personalized(history, _compute_item_similarities(train_df), top),
        "personal-picks",
    )
    ranked_df = _top_n_per_user(
        personalized.unionByName(
            _recommend_popular_fallback(history, personalized, top)
        ),
        top,
    )
    recommendations = write_snapshot(
        ranked_df.select("user_id", "place", "product"), f"{folder}/recommendations"
    )
    report(
        _compute_hit_rate(
            recommendations, history, interactions.filter(f"ts >= {cutoff}")
        ),
        f"{folder}/hit-rate",
    )
    return recommendations


def _top_n_per_user(candidates: DataFrame, top: int) -> DataFrame:
    return get_top_n_per_group(candidates, ["user_id"], "score DESC, product", top)


def _recommend_personalized(
    history: DataFrame, similarities: DataFrame, top: int
) -> DataFrame:
    """Return the top products from the first pass and the other pairs that reach its threshold."""
    closest = get_top_n_per_group(
        similarities, ["product"], "closeness DESC, neighbour", _FIRST_LOOK * top
    )
    closest = materialise(closest, "closest-links")
    first_pass = materialise(
        _recommend_from_nearest(history, closest, top), "first-look"
    )
    thresholds = first_pass.filter(f"place = {top}").selectExpr(
        "user_id", "score AS bar"
    )
    remaining_pairs = materialise(
        similarities.join(closest, ["product", "neighbour"], "left_anti"), "other-links"
    )
    band_maxima = remaining_pairs.groupBy("product", "band").agg(
        *columns(closest="max(closeness)")
    )
    user_bands = join_lookup(
        history.join(thresholds, "user_id", "left").fillna(0), band_maxima, ["product"]
    )
    second_pass = (
        join_lookup(
            user_bands.filter("interest * closest >= bar"),
            remaining_pairs,
            ["product", "band"],
        )
        .filter("interest * closeness >= bar")
        .groupBy("user_id", *columns(product="neighbour"))
        .agg(*columns(score="max(interest * closeness)"))
        .join(history, _INTERACTION_KEYS, "left_anti")
    )
    candidates = (
        first_pass.drop("place").unionByName(second_pass).groupBy(*_INTERACTION_KEYS)
    )
    return _top_n_per_user(candidates.agg(*columns(score="max(score)")), top).drop(
        "place"
    )


def _recommend_from_nearest(
    history: DataFrame, closest: DataFrame, top: int
) -> DataFrame:
    """Return each user's top unseen products from the nearest-neighbour pairs in ``closest``.

    The history is partitioned by user before the join fans out, so candidates from a broadcast
    join are never shuffled, and a user gets at most one candidate per pair. A self-pair with null
    similarity for each product flags those already in the user's history.
    """
    num_tasks = estimate_num_tasks(history.sparkSession, history.count() * top)
    partitioned_df = (
        spread(history, num_tasks, "user_id")
        if num_tasks
        else history.repartition("user_id")
    )
    self_pairs = closest.filter("place = 1").selectExpr(
        "product", "product AS neighbour", "NULL"
    )
    pairs = closest.select("product", "neighbour", "closeness").union(self_pairs)
    scored_df = (
        join_lookup(partitioned_df, pairs, ["product"])
        .groupBy("user_id", *columns(product="neighbour"))
        .agg(
            *columns(
                score="max(interest * closeness)", is_new="every(closeness IS NOT NULL)"
            )
        )
    )
    return _top_n_per_user(scored_df.filter("is_new").drop("is_new"), top)


def _compute_item_similarities(interactions: DataFrame) -> DataFrame:
    """Compute product similarities from transitions in both directions, bucketed in log2 bands.

    Normalising by the square root of the product's total transitions keeps both very popular
    products and chance co-occurrences from dominating.
    """
    previous_product = RunningAggregate("last", "product", include_current=False)
    transitions = (
        Timeline.of(interactions)
        .running(interactions, before=previous_product)
        .filter("before <> product")
        .selectExpr(
            "stack(2, before, product, product, before) AS (product, neighbour)"
        )
        .groupBy("product", "neighbour")
        .agg(*columns(moves="count(*)"))
    )
    transitions = materialise(transitions, "moves")
    totals = materialise(
        transitions.groupBy("product").agg(*columns(total="sum(moves)")), "totals"
    )
    similarities = transitions.join(totals, "product").selectExpr(
        "product", "neighbour", "ceil(1000000 * moves / sqrt(total)) AS closeness"
    )
    return materialise(
        similarities.selectExpr("*", "int(log2(closeness)) AS band"), "links"
    )


def _recommend_popular_fallback(
    history: DataFrame, personalized: DataFrame, top: int
) -> DataFrame:
    """Return popular products for users with fewer than ``top`` personalized recommendations.

    They score below every personalized recommendation. For a user who has seen n products, the
    ``n + top`` most popular contain enough unseen ones.
    """
    excluded_df = history.selectExpr(*_INTERACTION_KEYS, "0 AS pick").unionByName(
        personalized.selectExpr(*_INTERACTION_KEYS, "1 AS pick")
    )
    fallback_users = (
        excluded_df.groupBy("user_id")
        .agg(*columns(picks="sum(pick)", seen="count_if(pick = 0)"))
        .filter(f"picks < {top}")
    )
    popularity = history.groupBy("product").agg(*columns(users="count(*)"))
    return (
        fallback_users.selectExpr(
            "*", f"explode(sequence(1, seen + {top}, {_FALLBACK_BLOCK_SIZE})) AS run"
        )
        .selectExpr(
            "*", f"least(run + {_FALLBACK_BLOCK_SIZE - 1}, seen + {top}) AS run_end"
        )
        .selectExpr("user_id", "explode(sequence(run, run_end)) AS row_no")
        .join(numbered(popularity, desc("users"), "product"), "row_no")
        .join(excluded_df, _INTERACTION_KEYS, "left_anti")
        .selectExpr(*_INTERACTION_KEYS, "-row_no AS score")
    )


def _compute_hit_rate(
    recommendations: DataFrame, history: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compute the fraction of users who interacted with a recommended product in the holdout.

    Only users who have recommendations and interacted with a previously unseen product count.
    """
    return (
        holdout_df.select(*_INTERACTION_KEYS)
        .distinct()
        .join(history, _INTERACTION_KEYS, "left_anti")
        .join(recommendations, _INTERACTION_KEYS, "left")
        .groupBy("user_id")
        .agg(*columns(hit="count(place) > 0"))
        .join(recommendations.filter("place = 1"), "user_id", "left_semi")
        .selectExpr("count(*) AS users", "avg(int(hit)) AS hit_rate")
    )
