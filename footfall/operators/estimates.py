"""Approximate aggregations using bounded-size sketches, for data too large to count exactly."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from footfall.functions.events import FINITE_ORDER_VALUE
from footfall.functions.sql import columns, string_literal, string_literals
from footfall.functions.times import HOUR, window_start
from footfall.operators.audiences import (
    LABEL_SEPARATOR,
    PREMIUM_ORDER_THRESHOLD,
    DEFAULT_RULES,
    Rule,
)
from footfall.operators.events import product_views, purchases

QUANTILE_LEVELS = (25, 50, 75, 90, 99)
REACH_SKETCH_SCHEMA = "event_date date, audience string, users binary"

# 2^14 registers give a standard error of 0.8%. IDs are hashed because HLL ignores empty strings.
_USER_SKETCH = "hll_sketch_agg(xxhash64(user_id), 14)"
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# A frequent-items sketch with n counters overestimates a count by less than 3.5 / n of the total.
_COUNTERS_PER_SHARE = 20


def estimate_active_users(events: DataFrame) -> DataFrame:
    """Return exact event counts and estimated users per hour, rolled up to day and week."""
    grain_args = (
        "'hour', hour, 'day', date_trunc('day', hour), 'week', date_trunc('week', hour)"
    )
    rollup_aggs = columns(
        total_events="sum(events)",
        active_users="hll_sketch_estimate(hll_union_agg(users))",
    )
    return (
        events.groupBy(*columns(hour=window_start("ts", HOUR)))
        .agg(*columns(events="count(*)", users=_USER_SKETCH))
        .selectExpr(
            "events", "users", f"stack(3, {grain_args}) AS (grain, window_start)"
        )
        .groupBy("grain", "window_start")
        .agg(*rollup_aggs)
    )


def build_reach_sketches(detections: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of detected users for each day and audience."""
    return (
        detections.selectExpr(
            "user_id", "to_date(ts) AS event_date", "explode(labels) AS audience"
        )
        .groupBy("event_date", "audience")
        .agg(*columns(users=_USER_SKETCH))
    )


def estimate_weekly_reach(
    sketches: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Estimate weekly distinct users for every union of audiences by merging daily sketches."""
    labels = [rule.label for rule in rules]
    label_arrays = ", ".join(
        f"array({string_literals(subset)})"
        for size in range(1, len(labels) + 1)
        for subset in combinations(labels, size)
    )
    union_sketch = "hll_union_agg(if(array_contains(chosen, audience), users, NULL))"
    group_keys = columns(
        week_start="trunc(event_date, 'week')",
        audiences=f"array_join(chosen, {string_literal(LABEL_SEPARATOR)})",
    )
    return (
        sketches.selectExpr("*", f"explode(array({label_arrays})) AS chosen")
        .groupBy(*group_keys)
        .agg(*columns(reach=f"hll_sketch_estimate({union_sketch})"))
    )


def estimate_order_value_quantiles(
    events: DataFrame,
    levels: Sequence[int] = QUANTILE_LEVELS,
    premium_threshold: float = PREMIUM_ORDER_THRESHOLD,
) -> DataFrame:
    """Return approximate order value percentiles and exact premium order counts per profile."""
    fractions = ", ".join(f"{level / 100}d" for level in levels)
    aggs = columns(
        orders="count(*)",
        premium_orders=f"count_if(price > {premium_threshold}d)",
        quantiles=f"percentile_approx(price, array({fractions}), {_QUANTILE_ACCURACY})",
    )
    quantile_args = ", ".join(
        f"{level}, quantiles[{i}]" for i, level in enumerate(levels)
    )
    return (
        purchases(events)
        .filter(f"{FINITE_ORDER_VALUE} IS NOT NULL")
        .groupBy("agent_type")
        .agg(*aggs)
        .selectExpr(
            "*", f"stack({len(levels)}, {quantile_args}) AS (level_pct, order_value)"
        )
        .select("agent_type", "level_pct", "orders", "premium_orders", "order_value")
    )


def estimate_top_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the products with at least ``min_share`` of each day's views, using bounded memory.

    Shares are never underestimated, and are overestimated by less than ``min_share / 5``. There
    are therefore no false negatives, and any false positives are close to the threshold.
    """
    num_counters = round(_COUNTERS_PER_SHARE / min_share)
    aggs = columns(
        day_views="count(*)",
        leaders=f"approx_top_k(product, {round(2 / min_share)}, {num_counters})",
    )
    return (
        product_views(events)
        .groupBy(*columns(event_date="to_date(ts)"))
        .agg(*aggs)
        .selectExpr(
            "event_date", "day_views", "inline(leaders) AS (product, estimated_views)"
        )
        .filter(f"estimated_views / day_views >= {min_share}d")
        .select("event_date", "product", "day_views", "estimated_views")
    )
