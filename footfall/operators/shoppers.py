"""Behavioural metrics per user and per shopper profile."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.events import FINITE_ORDER_VALUE, IS_PRODUCT_VIEW
from footfall.functions.numbers import within_bounds
from footfall.functions.sql import columns, string_literal
from footfall.functions.times import DAY, in_hour_range, window_start
from footfall.model import FOCUS_CATEGORY
from footfall.operators.audiences import MIN_CATEGORY_SHARE, FREQUENT_MIN_PURCHASES
from footfall.operators.events import purchases
from footfall.plans.lookups import join_lookup
from footfall.plans.ranking import get_top_n_per_group


def frequent_in_window(
    events: DataFrame,
    window_seconds: int = DAY,
    min_purchases: int = FREQUENT_MIN_PURCHASES,
) -> DataFrame:
    """Return users with at least ``min_purchases`` in a window, and the time they qualified."""
    keys = ["window_start", "user_id"]
    windowed_purchases = purchases(events).selectExpr(
        f"{window_start('ts', window_seconds)} AS window_start", "user_id", "ts"
    )
    qualifying = get_top_n_per_group(
        windowed_purchases, keys, "ts", min_purchases
    ).filter(f"place = {min_purchases}")
    return (
        windowed_purchases.groupBy(*keys)
        .agg(*columns(purchases="count(*)"))
        .join(qualifying.selectExpr(*keys, "ts AS qualified_ts"), keys)
    )


def category_affinity(
    events: DataFrame,
    category: str = FOCUS_CATEGORY,
    min_share: float = MIN_CATEGORY_SHARE,
) -> DataFrame:
    """Return users with at least ``min_share`` of their product page views in ``category``."""
    aggs = columns(
        product_views="count(*)",
        category_views=f"count_if(category = {string_literal(category)})",
    )
    return (
        events.filter(IS_PRODUCT_VIEW)
        .groupBy("user_id")
        .agg(*aggs)
        .selectExpr("*", "category_views / product_views AS category_share")
        .filter(f"category_share >= {min_share}d")
    )


def segment_behaviour(sessions: DataFrame) -> DataFrame:
    """Aggregate closed-session metrics per profile; a null profile forms its own group."""
    aggs = columns(
        sessions="count(*)",
        users="count(DISTINCT user_id)",
        sessions_per_user="count(*) / count(DISTINCT user_id)",
        views_per_session="sum(view_count) / count(*)",
        adds_per_view="try_divide(sum(cart_adds), sum(view_count))",
        buying_share="count_if(purchases > 0) / count(*)",
        min_order="min(min_order)",
        max_order="max(max_order)",
    )
    return sessions.filter("closed").groupBy("agent_type").agg(*aggs)


def profile_conformance(
    events: DataFrame, sessions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count the events, orders and sessions that fall outside each profile's declared bounds."""
    event_values = events.selectExpr(
        "agent_type",
        "user_id",
        "hour(ts) AS hour",
        f"{FINITE_ORDER_VALUE} AS order_value",
    )
    session_values = sessions.filter("closed").select(
        "agent_type", "user_id", "view_count"
    )
    # Seed one placeholder row per profile so that profiles with no activity still appear.
    observations = profiles.select("agent_type")
    for df in (event_values, session_values):
        observations = observations.unionByName(df, allowMissingColumns=True)
    aggs = columns(
        total_events="count(hour)",
        off_hours_events=f"count_if(NOT {in_hour_range('hour', 'active_from', 'active_to')})",
        orders="count(order_value)",
        odd_orders=f"count_if(NOT {within_bounds('order_value', 'min_order', 'max_order')})",
        sessions="count(view_count)",
        odd_sessions=f"count_if(NOT {within_bounds('view_count', 'min_views', 'max_views')})",
    )
    return (
        join_lookup(observations, profiles, ["agent_type"])
        .groupBy("agent_type")
        .agg(*aggs)
    )
