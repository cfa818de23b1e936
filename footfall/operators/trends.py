"""Time-series trends for traffic, conversion and active users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.plans.ranking import numbered

MOVING_WINDOWS = 20
_PAGE_ROWS = 50_000


def compute_metric_trends(
    totals: DataFrame, span: int = MOVING_WINDOWS, page_rows: int = _PAGE_ROWS
) -> DataFrame:
    """Compute window-over-window changes and trailing moving averages over ``span`` windows.

    ``totals`` has one row per non-empty window; gaps are not filled. The windows are numbered
    and partitioned into overlapping pages, so no single task sorts the whole series.
    """
    page_rows = max(page_rows, span)
    series = totals.select("window_start", "total_events", "conversion_pct")
    page_ids = f"sequence(row_no div {page_rows}, (row_no + {span}) div {page_rows})"
    window_spec = "PARTITION BY page ORDER BY row_no"
    moving_window_spec = (
        f"{window_spec} ROWS BETWEEN {span - 1} PRECEDING AND CURRENT ROW"
    )
    return (
        numbered(series, "window_start")
        .selectExpr("*", f"explode({page_ids}) AS page")
        .selectExpr(
            "*",
            f"total_events - lag(total_events) OVER ({window_spec}) AS events_change",
            f"conversion_pct - lag(conversion_pct) OVER ({window_spec}) AS conversion_change",
            f"avg(total_events) OVER ({moving_window_spec}) AS events_mean",
            f"avg(conversion_pct) OVER ({moving_window_spec}) AS conversion_mean",
        )
        .filter(f"page = row_no div {page_rows}")
        .drop("row_no", "page")
    )


def compute_rolling_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Count daily active, trailing ``days``-day active, new and lapsed users per active day.

    Each day a user is active is forward-filled until their next active day, so a trailing
    period counts each user once without a distinct count per period.
    """
    over_clause = "OVER (PARTITION BY user_id ORDER BY day)"
    gap_days = f"least(datediff(lead(day) {over_clause}, day), {days + 1})"
    aggs = columns(
        active_users="sum(if(age = 0, users, 0))",
        weekly_users=f"sum(if(age < {days}, users, 0))",
        new_users="sum(if(age = 0, newcomers, 0))",
        lapsed_users=f"sum(if(age = {days}, users, 0))",
    )
    return (
        events.selectExpr("user_id", "to_date(ts) AS day")
        .distinct()
        .selectExpr(
            "day", f"{gap_days} AS pause", f"lag(day) {over_clause} IS NULL AS is_new"
        )
        .groupBy("day", "pause")
        .agg(*columns(users="count(*)", newcomers="count_if(is_new)"))
        .selectExpr("*", "explode(sequence(0, pause - 1)) AS age")
        .groupBy(*columns(event_date="date_add(day, age)"))
        .agg(*aggs)
        .filter("active_users > 0")
    )
