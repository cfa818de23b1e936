"""Streaming sessionization built on the batch operators.

Each release from a :class:`footfall.streaming.journal.Journal` is sessionized with window
functions, starting from the stored state of only the users it contains. Skewed users are split
into blocks, as in batch. A release reads the state table only before updating it, so retries are
idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from footfall.functions.events import IS_ADD, IS_LOGOUT, IS_PRODUCT_VIEW
from footfall.functions.sql import columns
from footfall.model import POSITION_COLUMNS, SESSION_COUNTERS, USER_STATE_SCHEMA
from footfall.operators.audiences import DEFAULT_RULES, Rule, label_sessions
from footfall.operators.sessions import (
    RISK_VIEWS,
    clean_state,
    session_table,
    user_state,
)
from footfall.plans.timeline import RunningAggregate, Timeline
from footfall.runtime import run_concurrently
from footfall.sources.outputs import AppendTable, UpsertTable
from footfall.sources.sinks import Sink
from footfall.streaming.clock import ARRIVAL_TIME, EVENT_TIME, Clock
from footfall.streaming.execution import Transform
from footfall.streaming.job import StreamJob
from footfall.streaming.journal import ReleasedBatch

# Counters that persist across releases and are therefore available to streaming rules.
LIVE_COUNTERS = (*SESSION_COUNTERS, "product_views", "lifetime_purchases")

_STATE_SCHEMA = f"{USER_STATE_SCHEMA}, session_no bigint, product_views bigint"
_RISK_STATE_SCHEMA = (
    "user_id string, session_no bigint, product_views bigint, cart_adds bigint"
)


@dataclass(frozen=True)
class SessionOrder:
    """Sort order for a user's events: the clock column, then the tiebreakers in ``ties``."""

    clock: Clock
    ties: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns to sort by."""
        return (self.clock.column, *self.ties)


MESSAGE_ARRIVAL_ORDER = SessionOrder(ARRIVAL_TIME, POSITION_COLUMNS)
EVENT_ARRIVAL_ORDER = SessionOrder(ARRIVAL_TIME, ("seq",))
EVENT_TIME_ORDER = SessionOrder(EVENT_TIME, ("seq",))


def publish_detections(
    job: StreamJob,
    order: SessionOrder,
    sink: Sink,
    render: Transform | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> None:
    """Publish one row per logout in the job's journal whose session matches an audience rule.

    Each row has ``user_id``, ``session_no`` and ``audiences``, plus the logout's ``seq``,
    ``agent_type``, ``ts`` and ``stamp`` if the journal has those columns. Late events are assigned
    to the user's current session. The events in ``history`` bootstrap the user state and are read
    only on the job's first start.
    """
    empty_events_df = job.journal.table.read_loads([])
    detail_columns = [
        name
        for name in ("seq", "agent_type", "ts", "stamp")
        if name in empty_events_df.columns
    ]
    state_table = UpsertTable(
        job.spark, (job.folder / "user-state").path, _STATE_SCHEMA, ["user_id"]
    )
    if history is not None and not state_table.has(-1):
        initial_state_df = clean_state(user_state(session_table(history)))
        state_table.write(
            initial_state_df.selectExpr("*", "0L AS session_no", "0L AS product_views"),
            -1,
        )

    def sessionize(events_df: DataFrame, timeline: Timeline) -> DataFrame:
        sessions_df = session_table(
            events_df, state_table.read(events_df), timeline, details=detail_columns
        )
        last_event_columns = (f"last_event.{name}" for name in detail_columns)
        return sessions_df.select(
            "user_id", "session_no", "closed", *LIVE_COUNTERS, *last_event_columns
        )

    def detect_audiences(sessions_df: DataFrame) -> DataFrame:
        detections_df = label_sessions(sessions_df, rules).filter("size(labels) > 0")
        detections_df = detections_df.select(
            "user_id", "session_no", *detail_columns, "audiences"
        )
        return render(detections_df) if render else detections_df

    schema = sessionize(empty_events_df, Timeline(order.columns)).schema.toDDL()
    session_updates = AppendTable(job.spark, (job.folder / "sessions").path, schema)
    # Resolve the rules now so that an invalid one fails fast instead of at the first logout.
    detect_audiences(session_updates.read_loads([]))

    def process_batch(batch: ReleasedBatch) -> None:
        if not session_updates.has(batch.number):
            timeline = Timeline.of(batch.rows, order.columns)
            session_updates.write(sessionize(batch.rows, timeline), batch.number)
        sessions_df = session_updates.read_loads([batch.number])
        write_detections = partial(
            sink.write, detect_audiences(sessions_df), batch.number
        )
        update_state = partial(
            state_table.write, _get_next_session_state(sessions_df), batch.number
        )
        run_concurrently(job.spark, [write_detections, update_state])

    job.journal.add_reader("audiences", order.clock, process_batch)


def publish_risk_warnings(
    job: StreamJob, order: SessionOrder, sink: Sink, view_threshold: int = RISK_VIEWS
) -> None:
    """Publish the product view at which a session reaches ``view_threshold`` with no cart adds."""
    state_table = UpsertTable(
        job.spark, (job.folder / "risk-state").path, _RISK_STATE_SCHEMA, ["user_id"]
    )

    def process_batch(batch: ReleasedBatch) -> None:
        if state_table.has(batch.number):
            return
        events_df = batch.rows.filter(f"{IS_PRODUCT_VIEW} OR {IS_ADD} OR {IS_LOGOUT}")
        counts_df = _add_running_session_counts(
            events_df, state_table.read(events_df), order
        )
        at_risk_df = counts_df.filter(
            f"{IS_PRODUCT_VIEW} AND product_views = {view_threshold} AND cart_adds = 0"
        )
        warnings_df = at_risk_df.select(
            "seq", "user_id", "session_no", "ts", "arrived_at"
        )
        sink.write(warnings_df, batch.number)
        latest_state_agg = columns(
            newest="max(struct(session_no, product_views, cart_adds))"
        )
        next_state_df = (
            counts_df.groupBy("user_id")
            .agg(*latest_state_agg)
            .select("user_id", "newest.*")
        )
        state_table.write(next_state_df, batch.number)

    job.journal.add_reader("warnings", order.clock, process_batch)


def _get_next_session_state(sessions_df: DataFrame) -> DataFrame:
    """Return each user's latest session if it is open, otherwise a new empty session."""
    reset_counters = [name for name in LIVE_COUNTERS if name != "lifetime_purchases"]
    return (
        sessions_df.groupBy("user_id")
        .agg(*columns(newest="max_by(struct(*), session_no)"))
        .select("newest.*")
        .selectExpr(
            "user_id",
            "session_no + int(closed) AS session_no",
            *(f"if(closed, 0, {name}) AS {name}" for name in reset_counters),
            "lifetime_purchases",
            "agent_type",
        )
    )


def _add_running_session_counts(
    events_df: DataFrame, state_df: DataFrame, order: SessionOrder
) -> DataFrame:
    """Add ``session_no`` and running view and cart add counts. Here a logout starts a session."""
    increments_df = events_df.selectExpr(
        "*",
        f"bigint({IS_LOGOUT}) AS logouts",
        f"bigint({IS_PRODUCT_VIEW}) AS views",
        f"bigint({IS_ADD}) AS adds",
    ).unionByName(
        state_df.toDF("user_id", "logouts", "views", "adds"), allowMissingColumns=True
    )
    timeline = Timeline.of(events_df, order.columns)
    return timeline.running(
        timeline.running(increments_df, session_no=RunningAggregate("sum", "logouts")),
        within=["session_no"],
        product_views=RunningAggregate("sum", "views"),
        cart_adds=RunningAggregate("sum", "adds"),
    )
