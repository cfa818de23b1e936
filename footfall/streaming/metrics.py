"""Streaming traffic aggregations: windowed metrics, trending products and campaign totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.sql import columns
from footfall.functions.times import HOUR, MINUTE
from footfall.operators import campaigns
from footfall.operators.events import product_views, filter_valid_events
from footfall.operators.metrics import (
    TOP_N,
    WINDOW_SECONDS,
    build_metric_records,
    window_metrics,
    compute_window_counts,
)
from footfall.operators.render import METRICS_TABLE_SCHEMA, render_metrics_table
from footfall.plans.ranking import get_top_n_per_group
from footfall.sources.sinks import Sink
from footfall.streaming.clock import ARRIVAL_TIME, EVENT_TIME, PROCESSING_TIME, Clock
from footfall.streaming.execution import Transform
from footfall.streaming.intake import (
    get_valid_events,
    build_late_message_router,
    filter_drifted_events,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.journal import ReleasedBatch

METRICS = "metrics"
TRENDING = "trending"
SCOREBOARD = "scoreboard"

_TRENDING_SCHEMA = (
    "window_start timestamp, place int, product string, product_views bigint"
)
_SCOREBOARD_SCHEMA = (
    "campaign string, category string, product_views bigint, cart_adds bigint, purchases bigint, "
    "failed_payments bigint, conversion_pct double"
)


def publish_arrival_windows(
    job: StreamJob, window_seconds: int, sink: Sink, render: Transform
) -> None:
    """Publish metrics for each arrival-time window in the journal once all partitions pass it.

    Messages whose window has already been published go to the ``late`` output instead.
    """
    route_late_messages = build_late_message_router(job)

    def process_batch(batch: ReleasedBatch) -> None:
        metrics_df = window_metrics(
            route_late_messages(batch), window_seconds, time="arrived_at"
        )
        sink.write(render(metrics_df), batch.number)

    job.journal.add_reader(METRICS, ARRIVAL_TIME, process_batch, window_seconds)


def publish_window_metrics(
    job: StreamJob,
    events_df: DataFrame,
    clock: Clock,
    window_seconds: int,
    sink: Sink,
    render: Transform,
) -> None:
    """Publish each window's metrics record once, when the watermark has passed it.

    The state holds one count per window and name. All counts for a window are emitted in the same
    micro-batch, where the batch operator aggregates them into a single record.
    """
    counts_df = compute_window_counts(
        job.clocked(events_df, clock, window_seconds), window_seconds, time=clock.column
    )
    job.publish(
        METRICS,
        counts_df,
        sink,
        lambda batch_df: render(build_metric_records(batch_df)),
    )


def event_time_metrics(
    job: StreamJob, window_seconds: int = WINDOW_SECONDS, clock: Clock = EVENT_TIME
) -> None:
    """Aggregate decoded events by event-time window into the ``metrics`` table."""
    events_df = filter_drifted_events(job, filter_valid_events(job.input), clock)
    sink = job.output(METRICS, METRICS_TABLE_SCHEMA)
    publish_window_metrics(
        job, events_df, clock, window_seconds, sink, render_metrics_table
    )


def publish_processing_time_metrics(
    job: StreamJob, window_seconds: int = WINDOW_SECONDS
) -> None:
    """Aggregate messages by processing-time window into the ``metrics`` table.

    This reflects the job's own throughput: a replayed backlog is counted in the first windows.
    """
    events_df = get_valid_events(job).selectExpr(
        "*", f"now() AS {PROCESSING_TIME.column}"
    )
    sink = job.output(METRICS, METRICS_TABLE_SCHEMA)
    publish_window_metrics(
        job, events_df, PROCESSING_TIME, window_seconds, sink, render_metrics_table
    )


def publish_trending_products(
    job: StreamJob,
    window_seconds: int = HOUR,
    slide_seconds: int = 15 * MINUTE,
    top: int = TOP_N,
    clock: Clock = EVENT_TIME,
) -> None:
    """Read decoded events and append each sliding window's most viewed products to ``trending``."""
    views_df = product_views(
        filter_drifted_events(job, filter_valid_events(job.input), clock)
    )
    window = F.window(
        clock.column, f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    counts_df = (
        job.clocked(views_df, clock, window_seconds)
        .groupBy(window, "product")
        .agg(*columns(product_views="count(*)"))
        .selectExpr("window.start AS window_start", "product", "product_views")
    )

    def rank_products(batch_df: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            batch_df, ["window_start"], "product_views DESC, product", top
        )

    job.publish(
        TRENDING, counts_df, job.output(TRENDING, _TRENDING_SCHEMA), rank_products
    )


def publish_campaign_scoreboard(job: StreamJob, periods: DataFrame) -> None:
    """Read messages and upsert totals per campaign and category into the ``scoreboard`` table.

    There is no watermark, so events are counted no matter how late they arrive.
    """
    totals_df = campaigns.scoreboard(get_valid_events(job), periods)
    sink = job.output(SCOREBOARD, _SCOREBOARD_SCHEMA, key=["campaign", "category"])
    job.publish(SCOREBOARD, totals_df, sink, mode="update")
