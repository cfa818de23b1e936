"""Define the shop's three long-running jobs as consumer groups and summarize their activity."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.sql import columns, string_literal
from footfall.model import AUDIENCE_TOPIC, METRICS_TOPIC
from footfall.sources.sinks import Sink
from footfall.sources.streams import Source
from footfall.streaming import dashboard
from footfall.streaming.intake import QUARANTINE
from footfall.streaming.job import StreamJob

# Job definitions, keyed by their consumer group name on the broker.
CONSUMER_GROUPS = {
    "dashboard": dashboard.dashboard,
    "metricas": dashboard.console_metrics,
    "clasificador": dashboard.console_audiences,
}

# Per group: the output to read and the SQL that extracts a payload's event count or labels.
_EVENT_COUNT_SOURCES = {
    "dashboard": (METRICS_TOPIC, "get_json_object(payload, '$.eventosTotales')"),
    "metricas": (
        dashboard.PRINTED,
        "regexp_extract(payload, 'Eventos totales: ([0-9]+)')",
    ),
}
_LABEL_SOURCES = {
    "dashboard": (AUDIENCE_TOPIC, "get_json_object(payload, '$.audiencias')"),
    "clasificador": (dashboard.PRINTED, "substring_index(payload, ' -> ', -1)"),
}
_SUMMARY_COLUMNS = (
    "messages",
    "rejected",
    "windows",
    "counted_events",
    "detections",
    "labels",
)


def create_consumer_group_jobs(
    spark: SparkSession,
    source_factory: Callable[[str], Source],
    folder: str,
    sinks: Mapping[str, Mapping[str, Sink]] | None = None,
) -> dict[str, StreamJob]:
    """Create one job per consumer group, each with its own source, ``sinks`` and checkpoints.

    Start them together with :func:`footfall.streaming.job.follow`.
    """
    jobs = {}
    for name, configure_job in CONSUMER_GROUPS.items():
        jobs[name] = StreamJob(
            spark, source_factory(name), f"{folder}/{name}", (sinks or {}).get(name)
        )
        configure_job(jobs[name])
    return jobs


def summarize_consumer_groups(jobs: Mapping[str, StreamJob]) -> DataFrame:
    """Count the records each group has read, rejected and published, using its own tables.

    A count is null if the group does not publish that record type.
    """
    summary_dfs = []
    for name, job in jobs.items():
        count_dfs = [
            job.journal.table.read().selectExpr("count(*) AS messages"),
            job.read(QUARANTINE).selectExpr("count(*) AS rejected"),
        ]
        if name in _EVENT_COUNT_SOURCES:
            output, event_count_expr = _EVENT_COUNT_SOURCES[name]
            total_expr = (
                f"coalesce(sum(bigint({event_count_expr})), 0) AS counted_events"
            )
            count_dfs.append(
                job.read(output).selectExpr("count(*) AS windows", total_expr)
            )
        if name in _LABEL_SOURCES:
            output, labels_expr = _LABEL_SOURCES[name]
            total_expr = (
                f"coalesce(sum(regexp_count({labels_expr}, '[|]') + 1), 0) AS labels"
            )
            count_dfs.append(
                job.read(output).selectExpr("count(*) AS detections", total_expr)
            )
        summary_dfs += [
            df.selectExpr("*", f"{string_literal(name)} AS consumer_group")
            for df in count_dfs
        ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summary_dfs
    )
    return combined_df.groupBy("consumer_group").agg(
        *columns(**{c: f"max({c})" for c in _SUMMARY_COLUMNS})
    )
