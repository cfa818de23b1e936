"""Reports on audience size, overlap, membership duration and outcomes.

``labelled_sessions`` is the result of :func:`footfall.operators.audiences.label_sessions`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from footfall.functions.sql import columns, string_literal, named_struct
from footfall.functions.times import DAY, seconds_between
from footfall.operators.audiences import DEFAULT_RULES, Rule, label_sessions
from footfall.operators.sessions import session_table
from footfall.plans.lineage import materialise
from footfall.plans.timeline import ARRIVAL_ORDER, RunningAggregate, Timeline

UNLABELLED = "NONE"


def _has_label_expr(rule: Rule) -> str:
    return f"array_contains(labels, {string_literal(rule.label)})"


def audience_sizes(labelled_sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count sessions and distinct users per audience, with its share of all closed sessions.

    If ``by`` is given, counts and shares are computed within each group of those columns.
    """
    # Also count every session under a null audience to get the denominator in the same pass.
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    total_sessions = (
        f"max(if(audience IS NULL, sessions, NULL)) OVER ({partition_clause})"
    )
    distinct_users = "count(DISTINCT if(audience IS NULL, NULL, user_id))"
    return (
        labelled_sessions.selectExpr(
            *by, "user_id", "explode(array_append(labels, NULL)) AS audience"
        )
        .groupBy(*by, "audience")
        .agg(*columns(sessions="count(*)", users=distinct_users))
        .selectExpr("*", f"sessions / {total_sessions} AS session_share")
        .filter("audience IS NOT NULL")
    )


def audience_combinations(labelled_sessions: DataFrame) -> DataFrame:
    """Count sessions and users per exact label set; n rules yield fewer than 2^n sets."""
    return (
        labelled_sessions.filter("size(labels) > 0")
        .groupBy("audiences", *columns(label_count="size(labels)"))
        .agg(*columns(sessions="count(*)", users="count(DISTINCT user_id)"))
        .selectExpr("*", "sessions / sum(sessions) OVER () AS detection_share")
    )


def audience_overlap(
    labelled_sessions: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """For each pair of non-empty audiences, count the users who have belonged to both."""
    membership_aggs = {
        f"in_{i}": f"max({_has_label_expr(rule)})" for i, rule in enumerate(rules)
    }
    pair_structs = ", ".join(
        named_struct(
            audience_a=string_literal(rules[a].label),
            audience_b=string_literal(rules[b].label),
            users_a=f"count_if(in_{a})",
            users_b=f"count_if(in_{b})",
            users_both=f"count_if(in_{a} AND in_{b})",
        )
        for a, b in combinations(range(len(rules)), 2)
    )
    return (
        labelled_sessions.groupBy("user_id")
        .agg(*columns(**membership_aggs))
        .selectExpr(f"array({pair_structs}) AS comparisons")
        .selectExpr("inline(comparisons)")
        .filter("users_a > 0 AND users_b > 0")
        .selectExpr("*", "users_both / (users_a + users_b - users_both) AS jaccard")
    )


def _align_sessions_to_timeline(timeline: Timeline, events: DataFrame) -> DataFrame:
    """Give sessions their last event's ``ts`` and ``seq``, so they split into the same blocks.

    A block-wise pass reads its input twice, so sessions are materialised if there are skewed users.
    """
    sessions = session_table(events, timeline=timeline).selectExpr(
        "*", "end_ts ts", "end_seq seq"
    )
    return materialise(sessions, "sessions") if timeline.busy_users else sessions


def audience_spells(
    events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return each run of a user's consecutive closed sessions that share a label.

    The sessions in a run, and the session that ends it, have the same most recent preceding
    session without the label. That session provides the run's grouping key.
    """
    timeline = Timeline.of(events)
    last_non_member_aggs = {
        f"without_{i}": RunningAggregate(
            "max",
            f"if({_has_label_expr(rule)}, NULL, session_no)",
            include_current=False,
        )
        for i, rule in enumerate(rules)
    }
    audience_structs = ", ".join(
        named_struct(
            audience=string_literal(rule.label),
            member=_has_label_expr(rule),
            first_session_no=f"coalesce(without_{i} + 1, 0)",
        )
        for i, rule in enumerate(rules)
    )
    spell_aggs = columns(
        sessions="count_if(member)",
        entered_ts="min(ts)",
        left_ts="max(if(member, NULL, ts))",
    )
    return (
        timeline.running(
            label_sessions(_align_sessions_to_timeline(timeline, events), rules),
            **last_non_member_aggs,
        )
        .selectExpr("user_id", "session_no", "ts", f"inline(array({audience_structs}))")
        .filter("member OR session_no > first_session_no")
        .groupBy("user_id", "audience", "first_session_no")
        .agg(*spell_aggs)
    )


def audience_outcomes(
    events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, horizon_seconds: int = DAY
) -> DataFrame:
    """Count sessions per audience followed by a return visit or a purchase within the horizon.

    Unlabelled sessions are grouped under ``NONE`` as a baseline for comparison.
    """
    timeline = Timeline.of(events)
    sessions_with_next_ts = timeline.running(
        _align_sessions_to_timeline(timeline, events),
        next_event_ts=RunningAggregate(
            "min", "start_ts", include_current=False, backwards=True
        ),
        next_purchase_ts=RunningAggregate(
            "min", "first_purchase_ts", include_current=False, backwards=True
        ),
    )
    audiences_expr = (
        f"if(size(labels) = 0, array({string_literal(UNLABELLED)}), labels)"
    )
    outcome_aggs = columns(
        sessions="count(*)",
        returned=f"count_if({seconds_between('ts', 'next_event_ts')} <= {horizon_seconds})",
        converted=f"count_if({seconds_between('ts', 'next_purchase_ts')} <= {horizon_seconds})",
    )
    return (
        label_sessions(sessions_with_next_ts, rules)
        .selectExpr("*", f"explode({audiences_expr}) AS audience")
        .groupBy("audience")
        .agg(*outcome_aggs)
        .selectExpr("*", "converted / sessions AS converted_share")
    )


def arrival_order_drift(
    events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the logouts whose labels differ between event-time order and arrival order."""
    event_time_labels = label_sessions(session_table(events), rules).selectExpr(
        "end_seq AS seq", "user_id", "end_ts AS ts", "audiences AS by_event_time"
    )
    arrival_sessions = session_table(
        events, timeline=Timeline.of(events, ARRIVAL_ORDER)
    )
    arrival_labels = label_sessions(arrival_sessions, rules).selectExpr(
        "end_seq seq", "audiences by_arrival"
    )
    return event_time_labels.join(arrival_labels, "seq").filter(
        "by_event_time <> by_arrival"
    )
