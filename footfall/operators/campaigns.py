"""Campaign attribution and performance metrics.

Events have no campaign field. Each is attributed to every campaign active at its timestamp,
once per campaign even if that campaign's periods overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.events import (
    CHECKOUT_COUNTS,
    FINITE_ORDER_VALUE,
    IS_BROWSE,
    IS_CHECKOUT_STEP,
    IS_PRODUCT_VIEW,
)
from footfall.functions.numbers import conversion_pct
from footfall.functions.sql import columns, string_literal
from footfall.functions.times import MICROS_PER_SECOND
from footfall.operators.audience_reports import audience_sizes
from footfall.plans.intervals import merge_intervals, join_spans, label_by_spans

BASELINE = "BASELINE"

_TIME_RANGE_AGGS = {"first_ts": "min(ts)", "last_ts": "max(ts)"}


def with_campaign(df: DataFrame, periods: DataFrame, time_col: str = "ts") -> DataFrame:
    """Join each row to every ``campaign`` active at ``time_col``. Supports batch and streaming."""
    return join_spans(df, time_col, merge_intervals(periods, "campaign"))


def _with_nullable_campaign(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Like :func:`with_campaign`, but keep unmatched events so one scan gives the full time range."""
    return label_by_spans(
        events, "ts", merge_intervals(periods, "campaign"), "campaign"
    )


def _with_run_seconds(campaign_metrics: DataFrame, periods: DataFrame) -> DataFrame:
    """Return every campaign with ``run_seconds``, clipped to [first event, last event + 1 second).

    ``campaign_metrics`` has ``first_ts``, ``last_ts`` and at most one row per campaign (or null).
    """
    campaign_spans = (
        merge_intervals(periods, "campaign")
        .selectExpr("campaign", "struct(span_start, span_end) AS span")
        .unionByName(periods.select("campaign"), allowMissingColumns=True)
        .groupBy("campaign")
        .agg(*columns(spans="collect_list(span)"))
    )
    time_range_cols = columns(
        seen_start="unix_micros(min(first_ts) OVER ())",
        seen_end=f"unix_micros(max(last_ts) OVER ()) + {MICROS_PER_SECOND}",
    )
    overlap = "greatest(least(span.span_end, seen_end) - greatest(span.span_start, seen_start), 0)"
    run_micros = f"if(seen_start IS NULL, 0, aggregate(spans, 0L, (total, span) -> total + {overlap}))"
    return (
        campaign_metrics.join(campaign_spans, "campaign", "full")
        .select("*", *time_range_cols)
        .filter("campaign IS NOT NULL")
        .selectExpr("*", f"{run_micros} / {MICROS_PER_SECOND}d AS run_seconds")
    )


def compare_campaigns(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Report events, users, event rate and conversion for every campaign, even without events."""
    distinct_users = "count(DISTINCT if(campaign IS NULL, NULL, user_id))"
    campaign_metrics = (
        _with_nullable_campaign(events, periods)
        .groupBy("campaign")
        .agg(
            *columns(
                events="count(*)",
                users=distinct_users,
                **CHECKOUT_COUNTS,
                **_TIME_RANGE_AGGS,
            )
        )
    )
    return _with_run_seconds(campaign_metrics, periods).selectExpr(
        "campaign",
        "coalesce(events, 0) AS total_events",
        "coalesce(users, 0) AS active_users",
        "run_seconds",
        "coalesce(try_divide(events, run_seconds), 0d) AS events_per_second",
        f"{conversion_pct()} AS conversion_pct",
    )


def campaign_lift(
    events: DataFrame, periods: DataFrame, plans: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Compare planned and observed lift for each campaign plan, as ratios to the baseline.

    A ratio is null if an input is missing or its denominator is zero.
    """
    category_aggs = columns(
        events="count(*)",
        views=f"count_if({IS_BROWSE})",
        orders=f"count({FINITE_ORDER_VALUE})",
        revenue=f"sum({FINITE_ORDER_VALUE})",
        **CHECKOUT_COUNTS,
        **_TIME_RANGE_AGGS,
    )
    featured_views = "sum(if(array_contains(featured_categories, category), views, 0))"
    campaign_aggs = columns(
        events="sum(events)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        conversion="try_divide(sum(purchases), sum(cart_adds))",
        value="try_divide(sum(revenue), sum(orders))",
        featured_share=f"try_divide({featured_views}, sum(views))",
    )

    def build_lift_expr(metric: str) -> str:
        """Build the ratio of ``metric`` to its baseline value. Assumes one row per campaign."""
        baseline_value = (
            f"max(if(campaign = {string_literal(baseline)}, {metric}, NULL)) OVER ()"
        )
        return f"try_divide({metric}, {baseline_value}) AS {metric}_lift"

    campaign_metrics = (
        _with_nullable_campaign(events, periods)
        .groupBy("campaign", "category")
        .agg(*category_aggs)
        .join(plans.select("campaign", "featured_categories"), "campaign", "left")
        .groupBy("campaign")
        .agg(*campaign_aggs)
    )
    observed_lift = (
        _with_run_seconds(campaign_metrics, periods)
        .selectExpr("*", "try_divide(coalesce(events, 0), run_seconds) AS traffic")
        .selectExpr(
            "campaign",
            *map(build_lift_expr, ("conversion", "traffic", "value")),
            "featured_share",
        )
    )
    return plans.join(observed_lift, "campaign", "left").select(
        "campaign",
        "purchase_factor",
        "conversion_lift",
        "session_factor",
        "traffic_lift",
        "value_factor",
        "value_lift",
        "featured_share",
    )


def campaign_audience_mix(
    labelled_sessions: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute audience sizes for the sessions that ended during each campaign."""
    return audience_sizes(
        with_campaign(labelled_sessions, periods, "end_ts"), by=["campaign"]
    )


def scoreboard(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Report views, checkout counts and conversion per campaign and category (batch or streaming)."""
    return (
        with_campaign(
            events.filter(f"{IS_PRODUCT_VIEW} OR {IS_CHECKOUT_STEP}"), periods
        )
        .groupBy("campaign", "category")
        .agg(*columns(product_views=f"count_if({IS_PRODUCT_VIEW})", **CHECKOUT_COUNTS))
        .selectExpr("*", f"{conversion_pct()} AS conversion_pct")
    )
