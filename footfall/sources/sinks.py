"""Output sinks for jobs. Every table in :mod:`footfall.sources.outputs` is also a sink."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from footfall.functions.sql import string_literal
from footfall.sources.folders import Folder


class Sink(Protocol):
    """A destination for numbered batches. The last batch may be replayed after a failure."""

    def write(self, rows: DataFrame, load_no: int) -> None:
        """Write one batch."""


@dataclass(frozen=True)
class KafkaSink:
    """Sends each row's ``payload`` to Kafka as an unkeyed record, with at-least-once delivery.

    If there is no ``payload`` column, rows are serialised as JSON objects. If ``topic`` is unset,
    each row is routed by its ``topic`` column. ``settings`` holds additional connector options.
    """

    servers: str
    topic: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Return the Kafka connector options."""
        return {"kafka.bootstrap.servers": self.servers, **self.settings}

    def records(self, rows: DataFrame) -> DataFrame:
        """Convert ``rows`` to the schema that Spark's Kafka connector expects."""
        topic_expr = string_literal(self.topic) if self.topic else "topic"
        value_expr = "payload" if "payload" in rows.columns else "to_json(struct(*))"
        return rows.selectExpr(f"{topic_expr} AS topic", f"{value_expr} AS value")

    def write(self, rows: DataFrame, load_no: int) -> None:
        """Send one batch to Kafka."""
        self.records(rows).write.format("kafka").options(**self.options()).save()


@dataclass(frozen=True)
class ConsoleSink:
    """Prints each row's ``payload``, prefixed with ``tag> `` if a tag is set.

    Output goes to the driver's stdout. Rows are fetched one size-bounded partition at a time,
    so a batch of any size can be printed in full.
    """

    tag: str = ""

    def write(self, rows: DataFrame, load_no: int) -> None:
        """Print one batch."""
        prefix = f"{self.tag}> " if self.tag else ""
        for row in rows.select("payload").hint("rebalance").toLocalIterator():
            # Use one write per record so that concurrent jobs do not interleave within a line.
            sys.stdout.write(f"{prefix}{row.payload}\n")
        sys.stdout.flush()


@dataclass(frozen=True)
class TextFileSink:
    """Writes :class:`ConsoleSink` lines to text files on the executors, one directory per batch."""

    folder: Folder
    tag: str = ""

    def write(self, rows: DataFrame, load_no: int) -> None:
        """Write one batch, unless it has already been committed."""
        load_dir = self.folder / f"load={load_no}"
        if load_dir.exists():
            return
        prefix = string_literal(f"{self.tag}> " if self.tag else "")
        staging_dir = self.folder.staging()
        rows.selectExpr(f"concat({prefix}, coalesce(payload, 'None'))").write.text(
            staging_dir.path
        )
        staging_dir.publish_as(load_dir)


@dataclass(frozen=True)
class TransformSink:
    """Applies ``prepare`` to each batch before writing it to ``sink``."""

    sink: Sink
    prepare: Callable[[DataFrame], DataFrame]

    def write(self, rows: DataFrame, load_no: int) -> None:
        """Transform one batch and write it to the wrapped sink."""
        self.sink.write(self.prepare(rows), load_no)


class TeeSink:
    """Fans each batch out to multiple sinks, caching it to avoid recomputation."""

    def __init__(self, *sinks: Sink) -> None:
        self._sinks = sinks

    def write(self, rows: DataFrame, load_no: int) -> None:
        """Write one batch to each sink in order."""
        rows = rows.coalesce(
            rows.sparkSession.sparkContext.defaultParallelism
        ).persist()
        try:
            for sink in self._sinks:
                sink.write(rows, load_no)
        finally:
            rows.unpersist()
