"""``footfall live``: start a streaming job, or resume it from its checkpoint."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from footfall.catalog import get_doc_summary
from footfall.model import (
    AUDIENCE_TOPIC,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    METRICS_TOPIC,
    PAYMENT_TOPIC,
    USER_TOPIC,
)
from footfall.operators.events import filter_valid_events
from footfall.sources.sinks import KafkaSink
from footfall.sources.streams import FolderSource, KafkaSource, ReadOptions, Source
from footfall.sources.tables import read_table
from footfall.streaming import archive, audiences, dashboard, metrics, results
from footfall.streaming.job import StreamJob


@dataclass(frozen=True)
class _InputSpec:
    """A job's input schema and, for message inputs, its Kafka topics and starting offsets."""

    schema: str
    topics: tuple[str, ...] = ()
    starting_offsets: str = "earliest"


_MESSAGES_INPUT = _InputSpec(MESSAGE_SCHEMA, (USER_TOPIC, PAYMENT_TOPIC))
_RESULTS_INPUT = _InputSpec(
    MESSAGE_SCHEMA, (METRICS_TOPIC, AUDIENCE_TOPIC), starting_offsets="latest"
)
_EVENTS_INPUT = _InputSpec(EVENT_SCHEMA)

# Job name -> (definition function, input spec, parameters exposed as CLI options).
_JOBS: dict[str, tuple[Callable[..., None], _InputSpec, tuple[str, ...]]] = {
    "dashboard": (dashboard.dashboard, _MESSAGES_INPUT, ("window_seconds", "echo")),
    "metrics-feed": (dashboard.metrics_feed, _MESSAGES_INPUT, ("window_seconds",)),
    "audience-feed": (dashboard.audience_feed, _MESSAGES_INPUT, ()),
    "console-metrics": (
        dashboard.console_metrics,
        _MESSAGES_INPUT,
        ("window_seconds",),
    ),
    "console-audiences": (dashboard.console_audiences, _MESSAGES_INPUT, ()),
    "clock-metrics": (
        metrics.publish_processing_time_metrics,
        _MESSAGES_INPUT,
        ("window_seconds",),
    ),
    "scoreboard": (metrics.publish_campaign_scoreboard, _MESSAGES_INPUT, ("periods",)),
    "warm-audiences": (audiences.warm_audiences, _MESSAGES_INPUT, ("history",)),
    "cart-reminders": (audiences.cart_reminders, _MESSAGES_INPUT, ("horizon_seconds",)),
    "archive": (archive.archive, _MESSAGES_INPUT, ()),
    "relay": (results.relay, _RESULTS_INPUT, ("metrics_topic",)),
    "alerts": (results.alerts, _RESULTS_INPUT, ("metrics_topic",)),
    "members": (results.publish_audience_members, _RESULTS_INPUT, ("audience_topic",)),
    "event-time-metrics": (
        metrics.event_time_metrics,
        _EVENTS_INPUT,
        ("window_seconds",),
    ),
    "event-time-audiences": (audiences.event_time_audiences, _EVENTS_INPUT, ()),
    "trending": (metrics.publish_trending_products, _EVENTS_INPUT, ("window_seconds",)),
    "risk-warnings": (audiences.risk_warnings, _EVENTS_INPUT, ()),
    "drop-resends": (archive.drop_resends, _EVENTS_INPUT, ()),
}
_PARAMETERS = {
    "window_seconds": {"type": int, "help": "the length of a window"},
    "echo": {
        "action": BooleanOptionalAction,
        "help": "print what is published (the default)",
    },
    "horizon_seconds": {
        "type": int,
        "help": "how long an addition may wait for a purchase",
    },
    "metrics_topic": {"help": "the name of the metrics topic"},
    "audience_topic": {"help": "the name of the audience topic"},
    "periods": {"required": True, "help": "the Parquet table of campaign periods"},
    "history": {"required": True, "help": "the Parquet table of earlier events"},
}
_MODES = {
    "follow": StreamJob.run,
    "catch-up": StreamJob.catch_up,
    "finish": StreamJob.finish,
}


def configure(parser: ArgumentParser) -> None:
    """Register a subcommand for each streaming job."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, (define_job, input_spec, parameters) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=get_doc_summary(define_job),
            description=get_doc_summary(define_job),
        )
        job_parser.set_defaults(action=_run, kafka=None, publish=[], kafka_option=[])
        job_parser.add_argument(
            "--folder", required=True, help="for position, state and output tables"
        )
        job_parser.add_argument(
            "--mode", choices=_MODES, default="follow", help="when to stop"
        )
        job_parser.add_argument(
            "--batch-limit", type=int, help="files or records per micro-batch"
        )
        job_parser.add_argument(
            "--disorder-seconds",
            type=int,
            default=ReadOptions.disorder_seconds,
            help="how far rows may stray from their order of arrival",
        )
        job_parser.add_argument(
            "--delivery-seconds",
            type=int,
            help="how long a row may take to become readable; lets idle windows close",
        )
        job_parser.add_argument(
            "--idle-seconds",
            type=int,
            default=ReadOptions.idle_seconds,
            help="how long a row waits for silent partitions once the job has caught up",
        )
        job_parser.add_argument(
            "--partitions", type=int, help="how many partitions to wait for"
        )
        job_parser.add_argument(
            "--console-files",
            action="store_true",
            help="let the executors write any console lines to the job's folder; for large runs",
        )
        source_group = job_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--input", nargs="+", help="Parquet files or folders to read"
        )
        if input_spec.topics:
            source_group.add_argument(
                "--kafka", metavar="SERVERS", help="Kafka brokers to read"
            )
            job_parser.add_argument("--topics", nargs="+", default=input_spec.topics)
            job_parser.add_argument(
                "--starting-offsets", default=input_spec.starting_offsets
            )
            job_parser.add_argument(
                "--group", default=name, help="the consumer group's prefix"
            )
            job_parser.add_argument(
                "--kafka-option",
                nargs=2,
                action="append",
                metavar=("NAME", "VALUE"),
                help="a further option of the connector, for reading and publishing",
            )
            job_parser.add_argument(
                "--publish",
                nargs=2,
                action="append",
                metavar=("OUTPUT", "TOPIC"),
                help="send an output to a topic of the same brokers instead of a table",
            )
        for parameter in parameters:
            job_parser.add_argument(
                f"--{parameter.replace('_', '-')}", **_PARAMETERS[parameter]
            )


def _source(input_spec: _InputSpec, args: Namespace) -> Source:
    read_options = ReadOptions(
        **{field.name: getattr(args, field.name) for field in fields(ReadOptions)}
    )
    if args.kafka:
        topics = tuple(args.topics)
        kafka_options = dict(args.kafka_option)
        return KafkaSource(
            args.kafka,
            topics,
            args.starting_offsets,
            read_options,
            args.group,
            kafka_options,
        )
    if args.publish:
        raise SystemExit("--publish needs --kafka")
    return FolderSource(tuple(args.input), input_spec.schema, read_options)


def _run(spark: SparkSession, args: Namespace) -> None:
    define_job, input_spec, parameters = _JOBS[args.name]
    job_kwargs = {
        name: value for name in parameters if (value := getattr(args, name)) is not None
    }
    if "periods" in job_kwargs:
        job_kwargs["periods"] = read_table(spark, "campaign_periods", args.periods)
    if "history" in job_kwargs:
        job_kwargs["history"] = filter_valid_events(
            read_table(spark, "shop_events", args.history)
        )
    kafka_options = dict(args.kafka_option)
    sinks = {
        name: KafkaSink(args.kafka, topic, kafka_options)
        for name, topic in args.publish
    }
    job = StreamJob(
        spark, _source(input_spec, args), args.folder, sinks, args.console_files
    )
    define_job(job, **job_kwargs)
    _MODES[args.mode](job)
