"""Streaming jobs for audience detections, at-risk session warnings and abandoned cart reminders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.functions.events import IS_PURCHASE
from footfall.functions.times import MINUTE
from footfall.model import DETECTION_SCHEMA, POSITION_COLUMNS, POSITION_SCHEMA
from footfall.operators.audiences import DEFAULT_RULES, Rule
from footfall.operators.journeys import FOLLOW_UP_SECONDS, find_unconverted_cart_adds
from footfall.operators.sessions import RISK_VIEWS
from footfall.streaming.clock import EVENT_TIME, Clock
from footfall.streaming.intake import (
    build_late_message_router,
    write_events_to_journal,
    write_messages_to_journal,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.journal import ReleasedBatch
from footfall.streaming.sessions import (
    EVENT_ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    MESSAGE_ARRIVAL_ORDER,
    SessionOrder,
    publish_detections,
    publish_risk_warnings,
)

DETECTIONS = "detections"
WARNINGS = "warnings"
REMINDERS = "reminders"

_LIVE_DETECTION_SCHEMA = "user_id string, session_no bigint, agent_type string, ts timestamp, audiences string"
_WARNING_SCHEMA = (
    "seq bigint, user_id string, session_no bigint, ts timestamp, arrived_at timestamp"
)
_REMINDER_SCHEMA = f"{POSITION_SCHEMA}, user_id string, ts timestamp, product string"


def event_time_audiences(
    job: StreamJob,
    rules: Sequence[Rule] = DEFAULT_RULES,
    order: SessionOrder = EVENT_TIME_ORDER,
) -> None:
    """Reorder each user's decoded events and append audience matches to ``detections``."""
    write_events_to_journal(job, order.clock)
    publish_detections(
        job, order, job.output(DETECTIONS, DETECTION_SCHEMA), rules=rules
    )


def warm_audiences(
    job: StreamJob, history: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> None:
    """Append ``detections`` from messages, bootstrapping each user's state from ``history``.

    The history is read only on the job's first start and produces no detections itself.
    """
    write_messages_to_journal(job)
    sink = job.output(DETECTIONS, _LIVE_DETECTION_SCHEMA)
    publish_detections(job, MESSAGE_ARRIVAL_ORDER, sink, rules=rules, history=history)


def risk_warnings(
    job: StreamJob, views: int = RISK_VIEWS, order: SessionOrder = EVENT_ARRIVAL_ORDER
) -> None:
    """Read decoded events and append ``warnings`` for sessions with views but no cart adds."""
    write_events_to_journal(job, order.clock)
    publish_risk_warnings(job, order, job.output(WARNINGS, _WARNING_SCHEMA), views)


def cart_reminders(
    job: StreamJob,
    horizon_seconds: int = FOLLOW_UP_SECONDS,
    step_seconds: int = 5 * MINUTE,
    clock: Clock = EVENT_TIME,
) -> None:
    """Read messages and append cart adds with no purchase within the horizon to ``reminders``.

    Cart adds are evaluated in windows of ``step_seconds``, once every topic partition has passed
    their horizon, so a lagging payment topic cannot cause false reminders. Messages for a window
    that was already evaluated go to the ``late`` output. A stream-stream join would instead
    advance with the fastest partition and join all of a hot user's adds and purchases in one task.
    """
    write_messages_to_journal(job, clock)
    route_late_messages = build_late_message_router(job)
    sink = job.output(REMINDERS, _REMINDER_SCHEMA)

    def process_batch(batch: ReleasedBatch) -> None:
        events = route_late_messages(batch)
        if batch.upcoming is not None:
            events = events.unionByName(batch.upcoming.filter(IS_PURCHASE))
        unconverted_adds = find_unconverted_cart_adds(
            events, horizon_seconds, identity=POSITION_COLUMNS
        )
        sink.write(
            unconverted_adds.select(*POSITION_COLUMNS, "user_id", "ts", "product"),
            batch.number,
        )

    job.journal.add_reader(
        REMINDERS, clock, process_batch, step_seconds, horizon_seconds
    )
