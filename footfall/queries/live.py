"""Queries that run a streaming job to completion over stored tables and return its output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.reports import report
from footfall.model import AUDIENCE_TOPIC, EVENT_FIELDS, METRICS_TOPIC, POSITION_COLUMNS
from footfall.operators.render import build_result_feed
from footfall.plans.lookups import join_lookup
from footfall.runtime import new_folder
from footfall.sources.tables import Tables
from footfall.streaming import archive, audiences, dashboard, metrics, results
from footfall.streaming.job import StreamJob
from footfall.streaming.replay import replay

_MESSAGE_TABLES = ("user_messages", "payment_messages")
_RESULT_TABLES = ("result_messages",)
_EVENT_TABLES = ("shop_events",)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    input_tables: Sequence[str],
    define_job: Callable[[StreamJob], None],
) -> StreamJob:
    return replay(
        spark,
        Tables(spark, data_dir).source(*input_tables),
        new_folder(spark, "job"),
        define_job,
    )


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records that the main job publishes to the metrics and audience topics."""
    job = _run_replay(spark, data_dir, _MESSAGE_TABLES, dashboard.dashboard)
    return build_result_feed(job.read(METRICS_TOPIC), job.read(AUDIENCE_TOPIC))


def dashboard_metrics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON metrics record per 15-second arrival-time window."""
    return _run_replay(spark, data_dir, _MESSAGE_TABLES, dashboard.metrics_feed).read(
        METRICS_TOPIC
    )


def dashboard_audience_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON record per labelled logout, processing events in arrival order."""
    return _run_replay(spark, data_dir, _MESSAGE_TABLES, dashboard.audience_feed).read(
        AUDIENCE_TOPIC
    )


def console_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console report for each 30-second arrival-time window."""
    job = _run_replay(spark, data_dir, _MESSAGE_TABLES, dashboard.console_metrics)
    return job.read(dashboard.PRINTED).withColumnRenamed("payload", "report")


def console_audiences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console line for each detection."""
    job = _run_replay(spark, data_dir, _MESSAGE_TABLES, dashboard.console_audiences)
    return job.read(dashboard.PRINTED).withColumnRenamed("payload", "line")


def result_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each parseable record from the result topics in a tagged envelope."""
    return _run_replay(spark, data_dir, _RESULT_TABLES, results.relay).read(
        results.FEED
    )


def dashboard_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts triggered by the published metrics records, with their messages."""
    return _run_replay(spark, data_dir, _RESULT_TABLES, results.alerts).read(
        results.ALERTS
    )


def merge_audience_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge published detections into the membership table, deduplicating replayed records."""
    return _run_replay(
        spark, data_dir, _RESULT_TABLES, results.publish_audience_members
    ).read(results.MEMBERS)


def archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both input topics into the event archive and summarise it by day and topic."""
    job = _run_replay(spark, data_dir, _MESSAGE_TABLES, archive.archive)
    return archive.build_daily_summary(job.read(archive.EVENTS))


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's hourly files and return its events with the file count per date."""
    job = _run_replay(spark, data_dir, _MESSAGE_TABLES, archive.archive)
    archive_table = job.outputs[archive.EVENTS]
    report(archive_table.compact(), f"{job.folder.path}/compaction")
    return join_lookup(
        archive_table.read(), archive_table.layout(), ["event_date"]
    ).selectExpr(
        *POSITION_COLUMNS,
        "arrived_at",
        "event_date",
        *EVENT_FIELDS,
        "files AS date_files",
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by dropping resent events."""
    return _run_replay(spark, data_dir, _EVENT_TABLES, archive.drop_resends).read(
        archive.EVENTS
    )


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per 15-second event-time window, after waiting for late events."""
    return _run_replay(spark, data_dir, _EVENT_TABLES, metrics.event_time_metrics).read(
        metrics.METRICS
    )


def stream_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per 15-second processing-time window."""
    return _run_replay(
        spark, data_dir, _MESSAGE_TABLES, metrics.publish_processing_time_metrics
    ).read(metrics.METRICS)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products per one-hour window, sliding every 15 minutes."""
    return _run_replay(
        spark, data_dir, _EVENT_TABLES, metrics.publish_trending_products
    ).read(metrics.TRENDING)


def stream_campaign_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final running totals and conversion per campaign and category."""
    periods_df = Tables(spark, data_dir).read("campaign_periods")
    define_job = partial(metrics.publish_campaign_scoreboard, periods=periods_df)
    return _run_replay(spark, data_dir, _MESSAGE_TABLES, define_job).read(
        metrics.SCOREBOARD
    )


def stream_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming detections, with each user's events reordered by event time."""
    job = _run_replay(spark, data_dir, _EVENT_TABLES, audiences.event_time_audiences)
    return job.read(audiences.DETECTIONS)


def history_then_live_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming detections, with classifier state bootstrapped from historical events."""
    define_job = partial(
        audiences.warm_audiences, history=Tables(spark, data_dir).events()
    )
    return _run_replay(spark, data_dir, _MESSAGE_TABLES, define_job).read(
        audiences.DETECTIONS
    )


def stream_risk_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a warning when an open session reaches five product views without a cart addition."""
    return _run_replay(spark, data_dir, _EVENT_TABLES, audiences.risk_warnings).read(
        audiences.WARNINGS
    )


def stream_high_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart additions in the stream with no purchase in the next 30 minutes."""
    return _run_replay(spark, data_dir, _MESSAGE_TABLES, audiences.cart_reminders).read(
        audiences.REMINDERS
    )
