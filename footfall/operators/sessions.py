"""Sessionization, cart tracking and per-user state, computed from batch events.

A session is a user's events up to and including a ``LOGOUT``; neither a login nor an inactivity
gap starts a new one. Events after the last logout form an open session.

Cart size increases by one per add, decreases by one per remove (floored at zero), and resets on
purchase. This needs no sequential processing: a cumulative sum floored at zero equals the plain
cumulative sum minus its running minimum (Lindley, "The theory of queues with a single server",
1952).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.functions.events import (
    CART_DELTA,
    FINITE_ORDER_VALUE,
    IS_ADD,
    IS_BROWSE,
    IS_FAILED_PAYMENT,
    IS_LOGOUT,
    IS_PRODUCT_VIEW,
    IS_PURCHASE,
    IS_REMOVE,
    ORDER_VALUE,
    is_browse_in_category,
)
from footfall.functions.sql import columns, named_struct
from footfall.model import FOCUS_CATEGORY, SESSION_COUNTERS
from footfall.plans.sizing import spread
from footfall.plans.timeline import RunningAggregate, Timeline

SESSION_NO = RunningAggregate("sum", f"int({IS_LOGOUT})", include_current=False)
RISK_VIEWS = 5


def _min_cart_sum_expr(reset_count: str, delta: str) -> str:
    """Build a struct whose max has, as ``depth``, the negated minimum cart sum since last reset."""
    return named_struct(emptyings=reset_count, depth=f"greatest({delta}, 0) - cart_sum")


def sessionize(events: DataFrame) -> DataFrame:
    """Add ``session_no``, ``step_no``, ``open_cart`` and ``lifetime_purchases`` to every event."""
    timeline = Timeline.of(events)
    running_totals = timeline.running(
        events,
        chained=True,
        session_no=SESSION_NO,
        event_no=RunningAggregate("sum", "1"),
        lifetime_purchases=RunningAggregate("sum", f"int({IS_PURCHASE})"),
        cart_sum=RunningAggregate("sum", CART_DELTA),
    )
    return timeline.running(
        running_totals,
        last_logout=RunningAggregate(
            "max", f"if({IS_LOGOUT}, event_no, NULL)", include_current=False
        ),
        dip=RunningAggregate(
            "max", _min_cart_sum_expr("session_no + lifetime_purchases", CART_DELTA)
        ),
    ).selectExpr(
        *events.columns,
        "session_no",
        "event_no - coalesce(last_logout, 0) AS step_no",
        "cart_sum + dip.depth AS open_cart",
        "lifetime_purchases",
    )


def session_table(
    events: DataFrame,
    saved: DataFrame | None = None,
    timeline: Timeline | None = None,
    category: str = FOCUS_CATEGORY,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``user_id`` and ``session_no``, with all counters used downstream.

    Catalyst prunes the counters that a caller does not select. ``saved`` is the initial user
    state: it opens each user's first session, even if no event follows. ``timeline`` overrides
    event-time ordering, or reuses already planned blocks. If ``details`` is given, a
    ``last_event`` struct containing those columns replaces ``end_seq``.
    """
    timeline = timeline or Timeline.of(events)
    event_cols = list(
        dict.fromkeys([*timeline.order, "ts", *(details or ["seq"]), "agent_type"])
    )
    deltas = _events_to_deltas(events, event_cols, category)
    if saved is not None:
        deltas = deltas.unionByName(_state_to_deltas(saved), allowMissingColumns=True)
    running_totals = timeline.running(
        deltas,
        ended_so_far=RunningAggregate("sum", "sessions_ended"),
        bought_so_far=RunningAggregate("sum", "bought"),
        cart_sum=RunningAggregate("sum", "cart_step"),
    )
    sessions = _aggregate_sessions(
        running_totals.selectExpr("*", "ended_so_far - int(logout) AS session_no"),
        timeline,
        closed=("max", "logout"),
        resumed=("max", "is_saved"),
        start_ts=("min", "ts"),
        end_ts=("max", "ts"),
        total_events=("count_if", "NOT is_saved"),
        view_count=("sum", "views"),
        category_views=("sum", "category_views"),
        product_views=("sum", "product_views"),
        cart_adds=("sum", "cart_adds"),
        cart_removes=("count_if", "removal"),
        purchases=("count_if", "purchase"),
        failed_payments=("count_if", "failed_payment"),
        first_purchase_ts=("min", "if(purchase, ts, NULL)"),
        min_order=("min", "finite_order_value"),
        max_order=("max", "finite_order_value"),
        max_purchase=("max", "greatest(0d, order_value)"),
        lifetime_purchases=("max", "bought_so_far"),
        dip=("max", _min_cart_sum_expr("bought_so_far", "cart_step")),
        final=("max", f"struct({', '.join(event_cols)}, cart_sum)"),
    )
    return sessions.selectExpr(
        "* EXCEPT (dip, final)",
        "final.cart_sum + dip.depth AS open_cart",
        "final AS last_event" if details else "final.seq AS end_seq",
        "final.agent_type AS agent_type",
    )


def _aggregate_sessions(
    deltas: DataFrame, timeline: Timeline, **aggs: tuple[str, str]
) -> DataFrame:
    """Compute ``aggs`` per session, each given as an (aggregate function, expression) pair.

    A large table that is split into blocks is aggregated in two stages, per block and then per
    session, with the same number of tasks in both.
    """
    session_keys = ("user_id", "session_no")
    delta_aggs, merge_aggs = {}, {}
    for name, (agg_func, expr) in aggs.items():
        delta_aggs[name] = f"{agg_func}({expr})"
        merge_aggs[name] = f"{'sum' if agg_func == 'count_if' else agg_func}({name})"
    if not (timeline.busy_users and timeline.tasks):
        return deltas.groupBy(*session_keys).agg(*columns(**delta_aggs))
    partials = deltas.groupBy(*session_keys, "_block").agg(*columns(**delta_aggs))
    return (
        spread(partials, timeline.tasks, *session_keys)
        .groupBy(*session_keys)
        .agg(*columns(**merge_aggs))
    )


def _events_to_deltas(
    events: DataFrame, event_cols: Sequence[str], category: str
) -> DataFrame:
    """Convert each event to deltas for its session's counters."""
    return events.selectExpr(
        "user_id",
        *event_cols,
        "false AS is_saved",
        f"{IS_LOGOUT} AS logout",
        f"int({IS_LOGOUT}) AS sessions_ended",
        f"int({IS_PRODUCT_VIEW}) AS product_views",
        f"{IS_REMOVE} AS removal",
        f"{IS_PURCHASE} AS purchase",
        f"{IS_FAILED_PAYMENT} AS failed_payment",
        f"int({IS_BROWSE}) AS views",
        f"int({is_browse_in_category(category)}) AS category_views",
        f"int({IS_ADD}) AS cart_adds",
        f"{CART_DELTA} AS cart_step",
        f"int({IS_PURCHASE}) AS bought",
        f"{ORDER_VALUE} AS order_value",
        f"{FINITE_ORDER_VALUE} AS finite_order_value",
    )


def _state_to_deltas(saved: DataFrame) -> DataFrame:
    """Convert saved state to one delta row per user. It has no timestamp, so it sorts first.

    ``session_no`` and ``product_views`` are carried forward if present in the state.
    """
    optional_cols = {
        name: name for name in ("session_no", "product_views") if name in saved.columns
    }
    return clean_state(saved, *optional_cols).selectExpr(
        "user_id",
        f"{optional_cols.get('session_no', 0)} AS sessions_ended",
        f"{optional_cols.get('product_views', 0)} AS product_views",
        "agent_type",
        "true AS is_saved",
        "false AS logout",
        "view_count AS views",
        "category_views",
        "cart_adds",
        "open_cart AS cart_step",
        "lifetime_purchases AS bought",
        "max_purchase AS order_value",
    )


def clean_state(saved: DataFrame, *extra_cols: str) -> DataFrame:
    """Replace negative and NaN values in saved user state with zero; pass ``extra_cols`` through."""
    count_cols = (
        "view_count",
        "category_views",
        "cart_adds",
        "open_cart",
        "lifetime_purchases",
    )
    return saved.selectExpr(
        "user_id",
        *(f"greatest(0L, {name}) AS {name}" for name in count_cols),
        "greatest(0d, nanvl(max_purchase, 0d)) AS max_purchase",
        "agent_type",
        *extra_cols,
    )


def user_state(sessions: DataFrame) -> DataFrame:
    """Return each user's state after their last event, from which a later run can resume.

    ``resumed`` flags users who started from saved state; ``active`` flags users who had events.
    """
    state_fields = ", ".join(
        [*SESSION_COUNTERS, "closed", "lifetime_purchases", "agent_type"]
    )
    aggs = columns(
        newest=f"max_by(struct({state_fields}), session_no)",
        resumed="max(resumed)",
        active="max(total_events > 0)",
    )
    return (
        sessions.groupBy("user_id")
        .agg(*aggs)
        .selectExpr(
            "user_id",
            *(
                f"if(newest.closed, 0, newest.{name}) AS {name}"
                for name in SESSION_COUNTERS
            ),
            "newest.lifetime_purchases",
            "newest.agent_type",
            "resumed",
            "active",
        )
    )


def filter_abandoned_sessions(sessions: DataFrame) -> DataFrame:
    """Return closed sessions with at least one cart add and no purchases."""
    return sessions.filter("closed AND cart_adds > 0 AND purchases = 0")


def open_sessions_at_risk(
    sessions: DataFrame, min_views: int = RISK_VIEWS
) -> DataFrame:
    """Return open sessions with at least ``min_views`` product views and no cart adds."""
    return sessions.filter(
        f"NOT closed AND product_views >= {min_views} AND cart_adds = 0"
    )
