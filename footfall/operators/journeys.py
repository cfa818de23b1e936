"""User journey analysis: funnels, follow-up events and attribution.

Earlier and later events are looked up with running aggregates over each user's timeline,
which avoids self-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.functions.events import (
    CART_DELTA,
    IS_ADD,
    IS_BROWSE,
    IS_FAILED_PAYMENT,
    IS_LOGOUT,
    IS_PAYMENT,
    IS_PURCHASE,
    IS_REMOVE,
)
from footfall.functions.sql import columns
from footfall.functions.times import MINUTE, seconds_between
from footfall.operators.sessions import SESSION_NO
from footfall.plans.timeline import RunningAggregate, Timeline

FOLLOW_UP_SECONDS = 30 * MINUTE


def find_unconverted_cart_adds(
    events: DataFrame,
    horizon_seconds: int = FOLLOW_UP_SECONDS,
    identity: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return cart additions with no purchase by the same user in the next ``horizon_seconds``.

    Both ends of the interval are inclusive. ``identity`` lists tie-breaker columns, so that
    events with the same timestamp can still be split into blocks.
    """
    cart_events = events.filter(f"{IS_ADD} OR {IS_PURCHASE}").selectExpr(
        "*", f"{IS_PURCHASE} AS bought"
    )
    with_next_purchase = Timeline.of(cart_events, ("ts", "bought", *identity)).running(
        cart_events,
        bought_at=RunningAggregate("min", "if(bought, ts, NULL)", backwards=True),
    )
    is_converted = (
        f"coalesce({seconds_between('ts', 'bought_at')} <= {horizon_seconds}, false)"
    )
    return with_next_purchase.filter(f"NOT {is_converted}").select(*events.columns)


def compute_payment_recovery(
    events: DataFrame, horizon_seconds: int = FOLLOW_UP_SECONDS
) -> DataFrame:
    """For each failed payment, report whether and when the user purchased within the horizon."""
    payments = events.filter(IS_PAYMENT)
    next_purchase = RunningAggregate(
        "last", f"if({IS_PURCHASE}, struct(seq, ts), NULL)", backwards=True
    )
    return (
        Timeline.of(payments)
        .running(payments, purchase=next_purchase)
        .filter(IS_FAILED_PAYMENT)
        .selectExpr("*", f"{seconds_between('ts', 'purchase.ts')} AS wait")
        .selectExpr("*", f"coalesce(wait <= {horizon_seconds}, false) AS recovered")
        .selectExpr(
            "seq",
            "user_id",
            "ts",
            "recovered",
            "if(recovered, purchase.seq, NULL) AS purchase_seq",
            "if(recovered, wait, NULL) AS wait_seconds",
        )
    )


def attribute_purchases(events: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's last prior cart add of the product, in any session."""
    cart_events = events.filter(
        f"{IS_ADD} AND product IS NOT NULL OR {IS_PURCHASE} OR {IS_LOGOUT}"
    )
    timeline = Timeline.of(cart_events)
    sessionised = timeline.running(cart_events, session_no=SESSION_NO).filter(
        f"NOT {IS_LOGOUT}"
    )
    last_add = RunningAggregate(
        "last", f"if({IS_ADD}, struct(seq, ts, session_no), NULL)"
    )
    return (
        timeline.running(sessionised, within=["product"], added=last_add)
        .filter(IS_PURCHASE)
        .selectExpr(
            "seq",
            "user_id",
            "ts",
            "product",
            "added.seq AS add_seq",
            f"{seconds_between('added.ts', 'ts')} AS wait_seconds",
            "added.session_no = session_no AS same_session",
        )
    )


def find_abandoned_cart_products(events: DataFrame) -> DataFrame:
    """Return the products and quantities left in the cart at the end of each closed session.

    Only cart changes followed by a logout with no purchase in between are counted. Quantities
    are floored at zero, so the final quantity is the maximum suffix sum of those changes.
    """
    is_cart_change = f"({IS_ADD} OR {IS_REMOVE}) AND product IS NOT NULL"
    is_cart_reset = f"{IS_PURCHASE} OR {IS_LOGOUT}"
    cart_events = events.filter(f"{is_cart_change} OR {is_cart_reset}")
    timeline = Timeline.of(cart_events)
    reset_expr = f"if({is_cart_reset}, struct({IS_LOGOUT} AS logout, ts), NULL)"
    abandoned_changes = timeline.running(
        cart_events,
        session_no=SESSION_NO,
        ending=RunningAggregate("last", reset_expr, backwards=True),
    ).filter(f"{is_cart_change} AND ending.logout")
    item_aggs = columns(
        units="max(to_end)",
        last_added_ts=f"max(if({IS_ADD}, ts, NULL))",
        end_ts="max(ending.ts)",
    )
    item_keys = ["session_no", "product"]
    return (
        timeline.running(
            abandoned_changes,
            within=item_keys,
            to_end=RunningAggregate("sum", CART_DELTA, backwards=True),
        )
        .groupBy("user_id", *item_keys)
        .agg(*item_aggs)
        .filter("units > 0")
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions by start date at each ordered stage: browse, cart, payment, purchase."""
    has_browsed = RunningAggregate(
        "last", f"if({IS_BROWSE} OR {IS_LOGOUT}, {IS_BROWSE}, NULL)"
    )
    sessionised = Timeline.of(events).running(
        events,
        session_no=SESSION_NO,
        event_no=RunningAggregate("sum", "1"),
        has_browsed=has_browsed,
    )
    session_aggs = columns(
        start_date="to_date(min(ts))",
        browsed=f"max({IS_BROWSE})",
        carted_at=f"min(if({IS_ADD} AND has_browsed, event_no, NULL))",
        last_attempt=f"max(if({IS_PAYMENT}, event_no, NULL))",
        last_purchase=f"max(if({IS_PURCHASE}, event_no, NULL))",
    )
    stage_aggs = columns(
        sessions="count(*)",
        browsed="count_if(browsed)",
        carted="count(carted_at)",
        attempted="count_if(last_attempt > carted_at)",
        purchased="count_if(last_purchase > carted_at)",
    )
    sessions = sessionised.groupBy("user_id", "session_no").agg(*session_aggs)
    return sessions.groupBy("start_date").agg(*stage_aggs)


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and mean duration of in-session event type transitions."""
    with_previous = Timeline.of(events).running(
        events,
        from_type=RunningAggregate("last", "event_type", include_current=False),
        from_ts=RunningAggregate("max", "ts", include_current=False),
    )
    aggs = columns(
        transitions="count(*)", mean_seconds=f"avg({seconds_between('from_ts', 'ts')})"
    )
    return (
        with_previous.filter("from_type <> 'LOGOUT'")
        .groupBy("from_type", *columns(to_type="event_type"))
        .agg(*aggs)
        .selectExpr(
            "from_type",
            "to_type",
            "transitions",
            "transitions / sum(transitions) OVER (PARTITION BY from_type) AS probability",
            "mean_seconds",
        )
    )
