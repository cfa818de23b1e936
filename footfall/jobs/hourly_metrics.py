"""Publish hourly metrics and restate them for late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.events import CHECKOUT_COUNTS
from footfall.functions.numbers import conversion_pct
from footfall.functions.sql import columns
from footfall.functions.times import HOUR, window_start
from footfall.plans.lookups import join_lookup
from footfall.sources.outputs import UpsertTable

_HOUR_START = window_start("ts", HOUR)
ARRIVED_ON_TIME = f"(arrived_at < {_HOUR_START} + INTERVAL 1 HOUR)"

_SCHEMA = (
    "window_start timestamp, total_events bigint, active_users bigint, conversion_pct double, "
    "first_total bigint, status string"
)


def hourly_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the hourly table. ``first_total`` is the event count before the last restatement."""
    return UpsertTable(spark, path, _SCHEMA, key=["window_start"])


def publish_hours(events: DataFrame, table: UpsertTable, load_no: int) -> None:
    """Publish the initial load. Use :func:`restate_hours` for subsequent loads."""
    if table.loads() and not table.has(load_no):
        raise ValueError(
            "the table has a first load; later ones need the published events too"
        )
    table.write(_aggregate_hourly_metrics(_with_late_flag(events, late=False)), load_no)


def restate_hours(
    published: DataFrame, late: DataFrame, table: UpsertTable, load_no: int
) -> None:
    """Recompute and upsert only the hours that contain ``late`` events.

    Distinct user counts are not additive, so the affected hours are re-aggregated from both the
    ``published`` and the ``late`` events.
    """
    late_events = _with_late_flag(late, late=True)
    affected_hours = late_events.select("window_start").distinct()
    prior_events = join_lookup(
        _with_late_flag(published, late=False),
        affected_hours,
        ["window_start"],
        "left_semi",
    )
    table.write(
        _aggregate_hourly_metrics(prior_events.unionByName(late_events)), load_no
    )


def _with_late_flag(events: DataFrame, late: bool) -> DataFrame:
    return events.selectExpr(
        f"{_HOUR_START} AS window_start", "user_id", "event_type", f"{late} AS late"
    )


def _aggregate_hourly_metrics(events: DataFrame) -> DataFrame:
    aggregations = columns(
        total_events="count(*)",
        active_users="count(DISTINCT user_id)",
        first_total="count_if(NOT late)",
        **CHECKOUT_COUNTS,
    )
    status = "if(first_total = total_events, 'unchanged', if(first_total = 0, 'added', 'restated'))"
    hourly_counts = events.groupBy("window_start").agg(*aggregations)
    return hourly_counts.selectExpr(
        "*", f"{conversion_pct()} AS conversion_pct", f"{status} AS status"
    )
