"""Streaming jobs that deduplicate and store events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.model import EVENT_FIELDS, EVENT_FIELDS_SCHEMA
from footfall.operators.events import filter_valid_events
from footfall.operators.wire import clear_accepted_payloads, parse_events
from footfall.sources.archive import EventArchive
from footfall.streaming.clock import EVENT_TIME, Clock
from footfall.streaming.intake import QuarantineRouter, filter_drifted_events
from footfall.streaming.job import StreamJob

EVENTS = "events"


def archive(job: StreamJob) -> None:
    """Archive messages to ``events`` and quarantine rejected ones. Late data is never dropped."""
    sink = job.output_to(EVENTS, EventArchive)
    job.publish(
        EVENTS,
        clear_accepted_payloads(parse_events(job.input)),
        QuarantineRouter(job, sink),
    )


def build_daily_summary(archived_events: DataFrame) -> DataFrame:
    """Return event counts, distinct user counts and first/last timestamps per date and topic."""
    aggregations = columns(
        total_events="count(*)",
        active_users="count(DISTINCT user_id)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    return archived_events.groupBy("event_date", "topic").agg(*aggregations)


def drop_resends(job: StreamJob, clock: Clock = EVENT_TIME) -> None:
    """Deduplicate decoded events and append them to ``events``.

    A duplicate matches the original on every producer-supplied field, including the timestamp. It
    can only arrive within the clock's allowed drift, so the watermark can safely evict older state.
    """
    events = filter_drifted_events(job, filter_valid_events(job.input), clock)
    # State keys are compared bitwise, so normalise NaNs and signed zeros.
    deduplicated_events = (
        events.selectExpr(
            *EVENT_FIELDS, "nanvl(price + 0d, double('NaN')) AS price_key"
        )
        .withWatermark(clock.column, f"{job.wait_seconds(clock)} seconds")
        .dropDuplicates(
            [*(name for name in EVENT_FIELDS if name != "price"), "price_key"]
        )
    )
    job.publish(
        EVENTS,
        deduplicated_events,
        job.output(EVENTS, EVENT_FIELDS_SCHEMA),
        holds_rows=False,
    )
