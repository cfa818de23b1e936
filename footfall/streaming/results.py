"""Streaming jobs that consume the metrics and audience result topics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.model import AUDIENCE_TOPIC, METRICS_TOPIC, POSITION_SCHEMA
from footfall.operators import results
from footfall.operators.alerts import (
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    evaluate_alerts,
    with_messages,
)
from footfall.operators.render import with_envelopes
from footfall.streaming.intake import QuarantineRouter, quarantine_rejects
from footfall.streaming.job import StreamJob

FEED = "feed"
ALERTS = "alerts"
MEMBERS = "members"

_FEED_SCHEMA = f"{POSITION_SCHEMA}, kind string, envelope string"
_ALERT_SCHEMA = "partition_no bigint, offset_no bigint, arrived_at timestamp, alert string, message string"
_MEMBER_SCHEMA = "user_id string, audience string, first_seen timestamp, last_seen timestamp, detections bigint"


def relay(job: StreamJob, metrics_topic: str = METRICS_TOPIC) -> None:
    """Forward every valid JSON record to ``feed``, in an envelope that identifies its kind."""

    def wrap_in_envelopes(valid_df: DataFrame) -> DataFrame:
        wrapped_df = with_envelopes(valid_df, metrics_topic)
        return wrapped_df.selectExpr("* EXCEPT (payload)", "envelope AS payload")

    sink = QuarantineRouter(job, job.output(FEED, _FEED_SCHEMA), wrap_in_envelopes)
    job.publish(FEED, results.validate_json(job.input), sink)


def alerts(
    job: StreamJob,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    metrics_topic: str = METRICS_TOPIC,
) -> None:
    """Evaluate each published metrics record independently and append any alerts to ``alerts``."""
    alerts_df = with_messages(
        evaluate_alerts(
            results.extract_alert_metrics(job.input, metrics_topic), thresholds
        )
    )
    output_df = alerts_df.selectExpr("*", "message AS payload")
    job.publish(ALERTS, output_df, job.output(ALERTS, _ALERT_SCHEMA))


def publish_audience_members(
    job: StreamJob, audience_topic: str = AUDIENCE_TOPIC
) -> None:
    """Upsert first seen, last seen and detection count per user and audience into ``members``.

    A publisher that restarts from scratch resends detections of any age at new offsets, so they
    are deduplicated by user, audience and timestamp, using state that never expires.
    """
    validated_df = results.validate_memberships(job.input, audience_topic)
    quarantine_rejects(job, validated_df)
    members_df = (
        validated_df.filter("reject_reason IS NULL")
        .selectExpr("user_id", "explode(labels) AS audience", "ts")
        .dropDuplicates()
        .groupBy("user_id", "audience")
        .agg(*columns(first_seen="min(ts)", last_seen="max(ts)", detections="count(*)"))
    )
    sink = job.output(MEMBERS, _MEMBER_SCHEMA, key=["user_id", "audience"])
    job.publish(MEMBERS, members_df, sink, mode="update")
