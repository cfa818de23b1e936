"""Audience rules and audience detection for closed sessions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.functions.numbers import within_bounds
from footfall.functions.sql import (
    columns,
    evaluate_once,
    string_literal,
    string_literals,
)
from footfall.model import SESSION_COUNTERS
from footfall.operators.sessions import RISK_VIEWS
from footfall.plans.lookups import join_lookup

# Default audience labels and their separator. Downstream consumers depend on these values.
OPEN_CART = "ALTA_INTENCION_COMPRA / ABANDONO_CARRITO"
FREQUENT = "CLIENTE_FRECUENTE"
PREMIUM = "CLIENTE_PREMIUM"
CATEGORY_INTEREST = "INTERESADO_TECNOLOGIA"
AT_RISK = "RIESGO_ABANDONO"
LABEL_SEPARATOR = " | "

# Default rule thresholds.
FREQUENT_MIN_PURCHASES = 3
PREMIUM_ORDER_THRESHOLD = 1500.0
MIN_CATEGORY_SHARE = 0.6

# Session columns that a rules table may reference.
RULE_COUNTERS = (*SESSION_COUNTERS, "purchases", "lifetime_purchases")


@dataclass(frozen=True)
class Rule:
    """An audience label and its SQL predicate over session counters."""

    label: str
    condition: str


def open_cart_rule() -> Rule:
    """Match sessions that added an item and left the cart non-empty."""
    return Rule(OPEN_CART, "cart_adds > 0 AND open_cart > 0")


def frequent_rule(min_purchases: int = FREQUENT_MIN_PURCHASES) -> Rule:
    """Match sessions whose user has at least ``min_purchases`` lifetime purchases so far."""
    return Rule(FREQUENT, f"lifetime_purchases >= {min_purchases}")


def premium_rule(above: float = PREMIUM_ORDER_THRESHOLD) -> Rule:
    """Match sessions with an order value greater than ``above``."""
    return Rule(PREMIUM, f"max_purchase > {above}d")


def category_rule(share: float = MIN_CATEGORY_SHARE) -> Rule:
    """Match sessions with at least ``share`` of their views in the focus category."""
    return Rule(
        CATEGORY_INTEREST, f"try_divide(category_views, view_count) >= {share}d"
    )


def at_risk_rule(min_views: int = RISK_VIEWS) -> Rule:
    """Match sessions with at least ``min_views`` views and no cart additions."""
    return Rule(AT_RISK, f"view_count >= {min_views} AND cart_adds = 0")


DEFAULT_RULES = (
    open_cart_rule(),
    frequent_rule(),
    premium_rule(),
    category_rule(),
    at_risk_rule(),
)


def label_sessions(
    sessions: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return closed sessions with ``labels`` in rule order, also concatenated as ``audiences``."""
    rule_exprs = ", ".join(
        f"if({rule.condition}, {string_literal(rule.label)}, NULL)" for rule in rules
    )
    labels_expr = f"array_compact(cast(array({rule_exprs}) AS array<string>))"
    return evaluate_once(sessions.filter("closed"), labels=labels_expr).selectExpr(
        "*", f"array_join(labels, {string_literal(LABEL_SEPARATOR)}) AS audiences"
    )


def detections(sessions: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return closed sessions that match any rule, with the ``seq`` and ``ts`` of their logout."""
    labelled_sessions = label_sessions(sessions, rules).filter("size(labels) > 0")
    return labelled_sessions.withColumnsRenamed({"end_seq": "seq", "end_ts": "ts"})


def get_current_members(labelled_sessions: DataFrame) -> DataFrame:
    """Return one row per user and audience, based on the user's latest closed session."""
    return (
        labelled_sessions.groupBy("user_id")
        .agg(*columns(newest="max_by(struct(labels, agent_type, end_ts), session_no)"))
        .selectExpr(
            "explode(newest.labels) AS audience",
            "user_id",
            "newest.agent_type",
            "newest.end_ts AS detected_ts",
        )
    )


def classify_with_rules(sessions: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return one row per closed session and custom audience whose conditions are all met.

    ``conditions`` has one row per bound on a counter. It is applied with a join, so it can be any
    size. ``place`` ranks a session's audiences by their lowest ``rule_id``.
    """
    prioritised_conditions = conditions.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY audience) AS needed",
        "min(rule_id) OVER (PARTITION BY audience) AS priority",
    )
    stack_args = ", ".join(
        f"{string_literal(name)}, double({name})" for name in RULE_COUNTERS
    )
    unpivot_expr = f"stack({len(RULE_COUNTERS)}, {stack_args}) AS (counter, value)"
    session_keys = ("user_id", "session_no")
    counter_values = sessions.filter("closed").selectExpr(
        *session_keys, "end_ts", unpivot_expr
    )
    return (
        join_lookup(counter_values, prioritised_conditions, ["counter"])
        .filter(within_bounds("value", "at_least", "at_most"))
        .groupBy(*session_keys, "end_ts", "audience", "priority", "needed")
        .agg(*columns(met="count(*)"))
        .filter("met = needed")
        .selectExpr(
            *session_keys,
            "audience",
            "end_ts",
            "row_number() OVER (PARTITION BY user_id, session_no ORDER BY priority) AS place",
        )
    )


def find_unknown_conditions(conditions: DataFrame) -> DataFrame:
    """Return conditions that reference an unknown session counter and so can never match."""
    return conditions.filter(f"counter NOT IN ({string_literals(RULE_COUNTERS)})")
