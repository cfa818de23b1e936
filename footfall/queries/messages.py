"""Queries over the stored messages of the input and result topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.messages import ResultTables, load_messages, parsed_messages_table
from footfall.model import EVENT_FIELDS, POSITION_COLUMNS
from footfall.operators import audits, results, wire
from footfall.runtime import new_folder
from footfall.sources.tables import Tables


def _load_messages_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    source = Tables(spark, data_dir).source("user_messages", "payment_messages")
    return source.spread(merge_events(spark, data_dir))


def merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw messages from both input topics."""
    tables = Tables(spark, data_dir)
    return wire.merge_messages(
        tables.read("user_messages"), tables.read("payment_messages")
    )


def parse_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse each input message into a typed event, or quarantine it with a reject reason."""
    table = parsed_messages_table(spark, new_folder(spark, "parsed"))
    load_messages(
        _load_messages_for_parsing(spark, data_dir), table, load_no=0, strict=strict
    )
    return table.read().select(*POSITION_COLUMNS, "reject_reason", *EVENT_FIELDS)


def ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and misrouted messages per input topic and day."""
    return audits.ingest_quality(
        wire.parse_events(_load_messages_for_parsing(spark, data_dir))
    )


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every partition of all four topics for lost and redelivered messages."""
    input_df = merge_events(spark, data_dir).drop("in_payment_feed")
    return audits.offset_audit(
        input_df.unionByName(Tables(spark, data_dir).read("result_messages"))
    )


def decode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode published metrics records and detections into typed tables and read them back."""
    tables = Tables(spark, data_dir)
    result_tables = ResultTables(spark, new_folder(spark, "results"))
    published_df = tables.source("result_messages").spread(
        tables.read("result_messages")
    )
    result_tables.write(published_df, load_no=0)
    return result_tables.read()


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's current panels from the latest published metrics record."""
    return results.get_latest_metrics(Tables(spark, data_dir).read("result_messages"))


def recent_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 latest published detections for the dashboard's live list."""
    return results.recent_audiences(Tables(spark, data_dir).read("result_messages"))
