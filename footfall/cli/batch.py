"""``footfall batch``: jobs that run once per load. Table writes are idempotent per load."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import get_doc_summary
from footfall.jobs import audience_lists, hourly_metrics, messages, user_state
from footfall.jobs.reports import report
from footfall.learning import (
    forecast,
    lookalikes,
    profiles,
    propensity,
    recommendations,
    segments,
)
from footfall.operators.events import filter_valid_events
from footfall.sources.archive import MAX_ROWS_PER_FILE, EventArchive
from footfall.sources.sinks import KafkaSink
from footfall.sources.tables import read_table
from footfall.streaming.archive import EVENTS

_MODELS = {
    "profiles": profiles.predict_profile,
    "propensity": propensity.purchase_propensity,
    "lookalikes": lookalikes.lookalike_audience,
    "segments": segments.behaviour_clusters,
    "recommendations": recommendations.recommend_products,
    "forecast": forecast.forecast_traffic,
}


def configure(parser: ArgumentParser) -> None:
    """Register a subcommand for each batch job."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")

    def add_job(
        name: str, action: Callable[..., None], requires_load: bool = True
    ) -> ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=get_doc_summary(action), description=get_doc_summary(action)
        )
        job_parser.add_argument(
            "--input", nargs="+", required=True, help="Parquet files or folders"
        )
        job_parser.add_argument(
            "--folder", required=True, help="where the job keeps its tables"
        )
        if requires_load:
            job_parser.add_argument(
                "--load", type=int, required=True, help="a growing number"
            )
        job_parser.set_defaults(action=action)
        return job_parser

    add_job("parse", _run_parse).add_argument(
        "--strict", action="store_true", help="fail on a reject"
    )
    add_job("replay", _run_replay).add_argument(
        "--kafka", metavar="SERVERS", help="send to Kafka instead"
    )
    add_job("decode-results", _run_decode_results)
    add_job("classify", _run_classify).add_argument(
        "--saved-state", help="user state to import as load 0"
    )
    hourly_parser = add_job("hourly-metrics", _run_hourly_metrics)
    hourly_parser.add_argument(
        "--published", nargs="+", help="the events of all earlier loads"
    )
    add_job("export-lists", _run_export_lists, requires_load=False)
    add_job("learn", _run_model, requires_load=False).add_argument(
        "--model", choices=_MODELS, required=True
    )

    compact_parser = subparsers.add_parser(
        "compact-archive", help=get_doc_summary(_run_compact_archive)
    )
    compact_parser.add_argument(
        "--folder", required=True, help="the folder of the live archive job"
    )
    compact_parser.add_argument(
        "--file-rows",
        type=int,
        default=MAX_ROWS_PER_FILE,
        help="the most rows per file",
    )
    compact_parser.set_defaults(action=_run_compact_archive)


def _events(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return filter_valid_events(read_table(spark, "shop_events", *paths))


def _run_parse(spark: SparkSession, args: Namespace) -> None:
    """Decode raw event messages and quarantine rejected records."""
    raw_messages = read_table(spark, "user_messages", *args.input)
    table = messages.parsed_messages_table(spark, args.folder)
    messages.load_messages(raw_messages, table, args.load, args.strict)


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Encode stored events and route them to the two input topics."""
    events = read_table(spark, "shop_events", *args.input)
    table = messages.topics_table(spark, args.folder)
    sink = KafkaSink(args.kafka) if args.kafka else table
    messages.replay_events(events, sink, args.load)


def _run_decode_results(spark: SparkSession, args: Namespace) -> None:
    """Decode published metrics and detections into typed tables."""
    result_messages = read_table(spark, "result_messages", *args.input)
    messages.ResultTables(spark, args.folder).write(result_messages, args.load)


def _run_classify(spark: SparkSession, args: Namespace) -> None:
    """Detect audiences in a load of events and update the user state."""
    if args.saved_state:
        saved_state = read_table(spark, "saved_user_state", args.saved_state)
        user_state.import_state(
            saved_state, user_state.state_table(spark, f"{args.folder}/state")
        )
    user_state.classify_load(_events(spark, args.input), args.folder, args.load)


def _run_hourly_metrics(spark: SparkSession, args: Namespace) -> None:
    """Publish hourly metrics for a load of events, restating previously published hours."""
    table = hourly_metrics.hourly_table(spark, args.folder)
    events = _events(spark, args.input)
    if args.published:
        hourly_metrics.restate_hours(
            _events(spark, args.published), events, table, args.load
        )
    else:
        hourly_metrics.publish_hours(events, table, args.load)


def _run_export_lists(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the audience member lists from the full event history."""
    audience_lists.export_lists(_events(spark, args.input), args.folder)


def _run_compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Compact the event archive's small files and report file counts per date, before and after."""
    archive = EventArchive(spark, f"{args.folder}/{EVENTS}")
    report(archive.compact(args.file_rows), f"{args.folder}/compaction")


def _run_model(spark: SparkSession, args: Namespace) -> None:
    """Train or apply a model on historical events and write its results and evaluation metrics."""
    _MODELS[args.model](_events(spark, args.input), args.folder)
