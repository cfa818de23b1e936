"""Load stored messages into typed tables, and replay stored events as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.model import (
    AUDIENCE_TOPIC,
    EVENT_FIELDS_SCHEMA,
    METRICS_TOPIC,
    POSITION_SCHEMA,
    REJECT_SCHEMA,
)
from footfall.operators import results, wire
from footfall.operators.render import METRIC_LISTS
from footfall.sources.outputs import AppendTable
from footfall.sources.sinks import Sink

_METRICS_SCHEMA = (
    f"{POSITION_SCHEMA}, stamp string, total_events bigint, events_per_second double, "
    "active_users bigint, conversion_pct double, cart_adds bigint, purchases bigint, "
    "failed_payments bigint, "
) + ", ".join(f"{name} array<struct<name: string, n: bigint>>" for name in METRIC_LISTS)
_DETECTIONS_SCHEMA = f"{POSITION_SCHEMA}, stamp string, user_id string, agent_type string, audiences string"


def parsed_messages_table(spark: SparkSession, path: str) -> AppendTable:
    """Parsed messages. A load has the folders ``outcome=accepted`` and ``outcome=quarantined``."""
    schema = f"{REJECT_SCHEMA}, {EVENT_FIELDS_SCHEMA}, outcome string"
    return AppendTable(spark, path, schema, partition_by=["outcome"])


def load_messages(
    messages: DataFrame, table: AppendTable, load_no: int, strict: bool = False
) -> None:
    """Parse messages into a :func:`parsed_messages_table` in a single pass.

    Rejects keep their raw payload. With ``strict``, a reject fails the load and nothing is written.
    """
    parsed = wire.clear_accepted_payloads(wire.parse_events(messages, strict))
    outcome = "if(reject_reason IS NULL, 'accepted', 'quarantined') AS outcome"
    table.write(parsed.selectExpr("*", outcome), load_no)


def topics_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the replayed events table, a file-based Kafka substitute partitioned by topic."""
    return AppendTable(
        spark, path, "seq bigint, topic string, payload string", ["topic"]
    )


def replay_events(events: DataFrame, sink: Sink, load_no: int) -> None:
    """Encode stored events and route each one to its topic."""
    sink.write(wire.encode_events(events), load_no)


class ResultTables:
    """Typed tables for the two result topics, plus a quarantine table for malformed messages."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.metrics = AppendTable(spark, f"{folder}/metrics", _METRICS_SCHEMA)
        self.detections = AppendTable(spark, f"{folder}/detections", _DETECTIONS_SCHEMA)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", REJECT_SCHEMA)

    def write(self, messages: DataFrame, load_no: int) -> None:
        """Decode and write one load, deduplicating redelivered messages within it."""
        result_messages = messages.filter(
            f"topic IN ('{METRICS_TOPIC}', '{AUDIENCE_TOPIC}')"
        )
        self.metrics.write(results.decode_metrics(result_messages).distinct(), load_no)
        self.detections.write(
            results.decode_detections(result_messages).distinct(), load_no
        )
        self.quarantine.write(
            wire.rejected(results.validate_json_objects(result_messages)).distinct(),
            load_no,
        )

    def read(self) -> DataFrame:
        """Return the union of scalar metrics and detections, with nulls for missing columns."""
        scalar_metrics = self.metrics.read().drop(*METRIC_LISTS)
        return scalar_metrics.unionByName(
            self.detections.read(), allowMissingColumns=True
        )
