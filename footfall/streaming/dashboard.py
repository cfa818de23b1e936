"""Streaming jobs that turn raw event topics into the shop's dashboard feeds.

Messages are processed in arrival order across all topic partitions, so a replay produces the same
output as the live run. No message is dropped. A message from a partition that was idle for longer
than the source's ``idle_seconds`` is assigned to its user's current session, and is routed to the
``late`` output if its window has already been published.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from footfall.model import AUDIENCE_TOPIC, METRICS_TOPIC
from footfall.operators import render
from footfall.operators.audiences import DEFAULT_RULES, Rule
from footfall.operators.metrics import WINDOW_SECONDS
from footfall.sources.sinks import Sink, TeeSink
from footfall.streaming.intake import write_messages_to_journal
from footfall.streaming.job import StreamJob
from footfall.streaming.metrics import publish_arrival_windows
from footfall.streaming.sessions import MESSAGE_ARRIVAL_ORDER, publish_detections

CONSOLE_WINDOW_SECONDS = 30
PRINTED = "printed"

# Line prefixes used when the two feeds are echoed to the console.
_METRICS_TAG = "METRICAS"
_AUDIENCE_TAG = "AUDIENCIA"

_WINDOW_PAYLOAD_SCHEMA = "window_start timestamp, payload string"
_SESSION_PAYLOAD_SCHEMA = "user_id string, session_no bigint, payload string"


def dashboard(
    job: StreamJob,
    window_seconds: int = WINDOW_SECONDS,
    rules: Sequence[Rule] = DEFAULT_RULES,
    echo: bool = True,
) -> None:
    """Main job: publish to ``metrics-output`` and ``audience-output``, and quarantine rejects."""
    write_messages_to_journal(job)
    _publish_metrics_feed(job, window_seconds, echo)
    _publish_audience_feed(job, rules, echo)


def metrics_feed(job: StreamJob, window_seconds: int = WINDOW_SECONDS) -> None:
    """Publish only the metrics feed: one JSON record per window to ``metrics-output``."""
    write_messages_to_journal(job)
    _publish_metrics_feed(job, window_seconds, echo=False)


def audience_feed(job: StreamJob, rules: Sequence[Rule] = DEFAULT_RULES) -> None:
    """Publish only the audience feed: one JSON record per detection to ``audience-output``."""
    write_messages_to_journal(job)
    _publish_audience_feed(job, rules, echo=False)


def console_metrics(
    job: StreamJob, window_seconds: int = CONSOLE_WINDOW_SECONDS
) -> None:
    """Print a text report for each window and write a copy to the ``printed`` output."""
    write_messages_to_journal(job)
    sink = TeeSink(job.output(PRINTED, _WINDOW_PAYLOAD_SCHEMA), job.console(PRINTED))
    publish_arrival_windows(job, window_seconds, sink, render.render_metrics_report)


def console_audiences(job: StreamJob, rules: Sequence[Rule] = DEFAULT_RULES) -> None:
    """Print a line for each detection and write a copy to the ``printed`` output."""
    write_messages_to_journal(job)
    sink = TeeSink(job.output(PRINTED, _SESSION_PAYLOAD_SCHEMA), job.console(PRINTED))
    publish_detections(job, MESSAGE_ARRIVAL_ORDER, sink, render.audience_lines, rules)


def _build_sink_with_echo(
    job: StreamJob, output_name: str, schema: str, tag: str, echo: bool
) -> Sink:
    sink = job.output(output_name, schema)
    return TeeSink(sink, job.console(output_name, tag)) if echo else sink


def _publish_metrics_feed(job: StreamJob, window_seconds: int, echo: bool) -> None:
    sink = _build_sink_with_echo(
        job, METRICS_TOPIC, _WINDOW_PAYLOAD_SCHEMA, _METRICS_TAG, echo
    )
    publish_arrival_windows(job, window_seconds, sink, render.render_metrics_json)


def _publish_audience_feed(job: StreamJob, rules: Sequence[Rule], echo: bool) -> None:
    sink = _build_sink_with_echo(
        job, AUDIENCE_TOPIC, _SESSION_PAYLOAD_SCHEMA, _AUDIENCE_TAG, echo
    )
    render_json = partial(render.render_audiences_json, stamp="stamp")
    publish_detections(job, MESSAGE_ARRIVAL_ORDER, sink, render_json, rules)
