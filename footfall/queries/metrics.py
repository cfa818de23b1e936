"""Traffic, conversion, rankings and alerts over historical events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import HOUR
from footfall.jobs.hourly_metrics import (
    ARRIVED_ON_TIME,
    hourly_table,
    publish_hours,
    restate_hours,
)
from footfall.operators import alerts, metrics, render, trends
from footfall.operators.audiences import detections
from footfall.operators.sessions import session_table
from footfall.runtime import new_folder
from footfall.sources.tables import Tables


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full metrics record for each 15-second event-time window."""
    return render.render_metrics_table(
        metrics.window_metrics(Tables(spark, data_dir).events())
    )


def metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render historical 15-second metrics as JSON messages to backfill the metrics topic."""
    metrics_df = metrics.window_metrics(Tables(spark, data_dir).events())
    return render.render_metrics_json(metrics_df).select("window_start", "payload")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a text report for each hour of historical events."""
    metrics_df = metrics.window_metrics(Tables(spark, data_dir).events(), HOUR)
    return render.render_metrics_report(metrics_df).selectExpr(
        "window_start", "payload AS report"
    )


def result_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine historical metrics records and detections into one feed of tagged envelopes."""
    events_df = Tables(spark, data_dir).events()
    feed_df = render.build_result_feed(
        render.render_metrics_json(metrics.window_metrics(events_df)),
        render.render_audiences_json(detections(session_table(events_df))),
    )
    return render.with_envelopes(feed_df).select("kind", "envelope")


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly event volume, event rate, active users, checkout counts and conversion."""
    return metrics.compute_window_totals(Tables(spark, data_dir).events(), HOUR)


def traffic_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event volume, event rate and exact active users per minute, hour and day."""
    return metrics.traffic_by_grain(Tables(spark, data_dir).events())


def window_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events by type, views and purchases by product, and purchases by city, per hour."""
    events_df = Tables(spark, data_dir).events()
    return metrics.compute_window_counts(events_df, HOUR, metrics.BREAKDOWNS).drop(
        "window_end"
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five most viewed and five most purchased products."""
    top_products_df = metrics.top_products(Tables(spark, data_dir).events())
    return top_products_df.selectExpr(
        "to_date(window_start) AS event_date", "* EXCEPT (window_start)"
    )


def conversion_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and failed payments by day, category and profile, with all subtotals."""
    return metrics.conversion_drilldown(Tables(spark, data_dir).events())


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the full history in one row: events, users, conversion, best sellers and cities."""
    return metrics.run_summary(Tables(spark, data_dir).events()).selectExpr(
        "total_events",
        "active_users",
        "first_ts",
        "last_ts",
        "conversion_pct",
        f"{render.format_list('top_purchased')} AS top_purchased",
        f"{render.format_list('purchases_by_city')} AS purchases_by_city",
    )


def restate_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly metrics table after merging in late-arriving events."""
    events_df = Tables(spark, data_dir).events()
    on_time_df = events_df.filter(ARRIVED_ON_TIME)
    late_df = events_df.filter(f"NOT {ARRIVED_ON_TIME}")
    table = hourly_table(spark, new_folder(spark, "hourly-metrics"))
    publish_hours(on_time_df, table, load_no=0)
    restate_hours(on_time_df, late_df, table, load_no=1)
    return table.read()


def metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas between consecutive 15-second windows and a 20-window moving average."""
    return trends.compute_metric_trends(
        metrics.compute_window_totals(Tables(spark, data_dir).events())
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and rolling seven-day active users, along with gained and lapsed users."""
    return trends.compute_rolling_active_users(Tables(spark, data_dir).events())


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-second windows in which either alert would have fired."""
    return alerts.compute_window_alerts(Tables(spark, data_dir).events())


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts in consecutive windows into incidents."""
    return alerts.build_alert_episodes(window_alerts(spark, data_dir))
