"""Ingestion stage of a streaming job: validate input and route rejected, late and drifted rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.model import REJECT_SCHEMA
from footfall.operators import wire
from footfall.operators.events import filter_valid_events
from footfall.sources.sinks import TransformSink, Sink
from footfall.streaming.clock import ARRIVAL_TIME, Clock
from footfall.streaming.execution import Transform
from footfall.streaming.job import StreamJob
from footfall.streaming.journal import COUNTED, ReleasedBatch

LATE = "late"
QUARANTINE = "quarantine"
DRIFTED = "set-aside"


class QuarantineRouter:
    """A sink that routes rejected messages to ``quarantine`` and valid ones to ``sink``.

    This lets a stateless job write both outputs from a single read of its input.
    """

    def __init__(
        self, job: StreamJob, sink: Sink, transform: Transform | None = None
    ) -> None:
        self._quarantine = job.output(QUARANTINE, REJECT_SCHEMA)
        self._sink = sink
        self._prepare = transform

    def write(self, df: DataFrame, load_no: int) -> None:
        """Split a micro-batch into rejected and valid rows and write each to its sink."""
        rejected_df = wire.rejected(df)
        valid_df = df.filter("reject_reason IS NULL")
        if not rejected_df.isEmpty():
            self._quarantine.write(rejected_df, load_no)
        self._sink.write(
            self._prepare(valid_df) if self._prepare else valid_df, load_no
        )


def quarantine_rejects(job: StreamJob, validated_df: DataFrame) -> None:
    """Add a query that writes messages with a ``reject_reason`` to ``quarantine``."""
    job.publish(
        QUARANTINE, wire.rejected(validated_df), job.output(QUARANTINE, REJECT_SCHEMA)
    )


def get_valid_events(job: StreamJob) -> DataFrame:
    """Parse the job's input and return the valid events. Rejected messages never fail the job."""
    return wire.get_accepted_events(wire.parse_events(job.input))


def write_messages_to_journal(job: StreamJob, clock: Clock = ARRIVAL_TIME) -> None:
    """Parse each message once into the job's journal and route rejects to ``quarantine``.

    Events that exceed the allowed clock drift go to the ``set-aside`` output.
    """
    quarantine_sink = TransformSink(
        job.output(QUARANTINE, REJECT_SCHEMA), wire.rejected
    )
    parsed_df = wire.clear_accepted_payloads(wire.parse_events(job.input))
    release_filter = "reject_reason IS NULL"
    side_outputs = {"reject_reason IS NOT NULL": quarantine_sink}
    if clock.drift_seconds:
        drift_sink = job.output(
            DRIFTED, wire.get_accepted_events(parsed_df).schema.toDDL()
        )
        side_outputs[f"{release_filter} AND NOT {clock.is_timely}"] = TransformSink(
            drift_sink, wire.get_accepted_events
        )
        release_filter = f"{release_filter} AND {clock.is_timely}"
    job.keep_journal(parsed_df, release_filter, side_outputs)


def build_late_message_router(job: StreamJob) -> Callable[[ReleasedBatch], DataFrame]:
    """Build a function that writes a batch's late messages to ``late`` and returns the rest."""
    empty_events_df = wire.get_accepted_events(job.journal.table.read_loads([])).drop(
        "load", COUNTED
    )
    late_sink = job.output(LATE, empty_events_df.schema.toDDL())

    def route_late_messages(batch: ReleasedBatch) -> DataFrame:
        if batch.may_have_late_rows:
            late_sink.write(
                wire.get_accepted_events(batch.rows.filter("late")).drop("late"),
                batch.number,
            )
        return batch.rows.filter("NOT late").drop("late")

    return route_late_messages


def write_events_to_journal(job: StreamJob, clock: Clock) -> None:
    """Write valid events to the journal, routing those over the drift limit to ``set-aside``."""
    events_df = filter_valid_events(job.input)
    side_outputs = {}
    if clock.drift_seconds:
        side_outputs[f"NOT {clock.is_timely}"] = job.output(
            DRIFTED, events_df.schema.toDDL()
        )
    job.keep_journal(events_df, clock.is_timely, side_outputs)


def filter_drifted_events(
    job: StreamJob, events_df: DataFrame, clock: Clock
) -> DataFrame:
    """Return events within the allowed clock drift and route the rest to ``set-aside``."""
    sink = job.output(DRIFTED, events_df.schema.toDDL())
    job.publish(DRIFTED, events_df.filter(f"NOT {clock.is_timely}"), sink)
    return events_df.filter(clock.is_timely)
