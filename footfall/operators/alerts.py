"""Alerts on low conversion and on failed payments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.functions.events import CHECKOUT_COUNTS, IS_CHECKOUT_STEP
from footfall.functions.numbers import format_plain_double
from footfall.functions.sql import columns, string_literal
from footfall.functions.times import DAY, window_start
from footfall.operators.metrics import WINDOW_SECONDS, compute_window_totals

LOW_CONVERSION = "low_conversion"
PAYMENT_FAILURES = "payment_failures"

# Alert message templates shown on the dashboard.
_LOW_CONVERSION_TEXT = "Conversión baja: %s%% de los carritos terminan en compra."
_PAYMENT_FAILURES_TEXT = "Alta tasa de pagos rechazados: %s fallidos vs %s exitosos."


@dataclass(frozen=True)
class AlertThresholds:
    """Minimum acceptable conversion, and the failed-to-successful payment ratio to alert on."""

    conversion_pct: float = 20.0
    failure_ratio: float = 0.3


DEFAULT_THRESHOLDS = AlertThresholds()


def evaluate_alerts(
    metrics: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per input row and triggered ``alert``. Supports batch and streaming.

    ``metrics`` needs ``conversion_pct``, ``cart_adds``, ``purchases`` and ``failed_payments``.
    """
    is_low_conversion = (
        f"cart_adds > 0 AND conversion_pct < {thresholds.conversion_pct}d"
    )
    is_high_failure_rate = f"failed_payments > 0 AND failed_payments >= {thresholds.failure_ratio}d * purchases"
    alert_exprs = f"if({is_low_conversion}, '{LOW_CONVERSION}', NULL), if({is_high_failure_rate}, '{PAYMENT_FAILURES}', NULL)"
    return metrics.selectExpr("*", f"stack(2, {alert_exprs}) AS alert").filter(
        "alert IS NOT NULL"
    )


def with_messages(alerts: DataFrame) -> DataFrame:
    """Add a human-readable ``message`` column to each alert."""

    def build_message_expr(template: str, *metric_cols: str) -> str:
        format_args = ", ".join(
            format_plain_double(f"double({name})") for name in metric_cols
        )
        return f"format_string({string_literal(template)}, {format_args})"

    conversion_message = build_message_expr(_LOW_CONVERSION_TEXT, "conversion_pct")
    failure_message = build_message_expr(
        _PAYMENT_FAILURES_TEXT, "failed_payments", "purchases"
    )
    return alerts.selectExpr(
        "*",
        f"if(alert = '{LOW_CONVERSION}', {conversion_message}, {failure_message}) AS message",
    )


def compute_window_alerts(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the alerts that each window of historical events would have triggered."""
    alerts = evaluate_alerts(
        compute_window_totals(events.filter(IS_CHECKOUT_STEP), window_seconds),
        thresholds,
    )
    return alerts.select("window_start", "alert", *CHECKOUT_COUNTS, "conversion_pct")


def build_alert_episodes(
    alerts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Merge each alert's consecutive windows into episodes with totals.

    The first pass is partitioned by day. Only episodes that touch midnight, at most two per day,
    are then shuffled to a single task per alert to be merged across days.
    """
    window_interval = f"INTERVAL {window_seconds} SECONDS"
    window_episodes = alerts.selectExpr(
        "alert",
        "window_start AS episode_start",
        f"window_start + {window_interval} AS episode_end",
        "1L AS window_count",
        *CHECKOUT_COUNTS,
    )
    day = window_start("episode_start", DAY)
    is_within_day = f"to_date(episode_start - {window_interval}) = to_date(episode_end)"
    return _merge_adjacent_episodes(
        _merge_adjacent_episodes(window_episodes, day),
        f"if({is_within_day}, {day}, NULL)",
    )


def _merge_adjacent_episodes(episodes: DataFrame, partition_expr: str) -> DataFrame:
    """Merge contiguous episodes that share an alert and a ``partition_expr`` value."""
    over_clause = "OVER (PARTITION BY alert, scope ORDER BY episode_start)"
    sum_aggs = {name: f"sum({name})" for name in ("window_count", *CHECKOUT_COUNTS)}
    return (
        episodes.selectExpr("*", f"{partition_expr} AS scope")
        .selectExpr("*", f"episode_start > lag(episode_end) {over_clause} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) {over_clause} AS run_no")
        .groupBy("alert", "scope", "run_no")
        .agg(
            *columns(
                episode_start="min(episode_start)",
                episode_end="max(episode_end)",
                **sum_aggs,
            )
        )
        .drop("scope", "run_no")
    )
