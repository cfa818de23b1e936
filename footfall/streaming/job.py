"""A streaming job: one source, the queries that read it, and their output sinks."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.sql import columns
from footfall.runtime import use_utc
from footfall.sources.folders import Folder
from footfall.sources.outputs import AppendTable, UpsertTable
from footfall.sources.sinks import ConsoleSink, TextFileSink, Sink
from footfall.sources.streams import Source
from footfall.streaming.clock import Clock
from footfall.streaming.execution import (
    QuerySpec,
    RunningQueries,
    Transform,
    write_micro_batch,
)
from footfall.streaming.journal import Journal


class StreamJob:
    """Streaming queries over one source that start, stop and resume together.

    ``folder`` stores the checkpoints, state and output tables, and must be on storage shared by
    all executors. ``sinks`` overrides the sinks of named outputs, for example to write to Kafka.
    The number of state partitions is fixed on the first start: the session's
    ``spark.sql.shuffle.partitions`` if set, otherwise the number of cores. With
    ``console_files``, executors write console output under ``console`` and nothing is printed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        sinks: Mapping[str, Sink] | None = None,
        console_files: bool = False,
    ) -> None:
        use_utc(spark)
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.input = source.stream(spark)
        self.outputs: dict[str, Sink] = {}
        self.journal: Journal | None = None
        self._journalled: DataFrame | None = None
        self._source = source
        self._console_files = console_files
        self._unclaimed_sinks = dict(sinks or {})
        self._end_marks: Folder | None = None
        self._branches: list[QuerySpec] = []

    def output(self, name: str, schema: str, key: list[str] | None = None) -> Sink:
        """Register and return the sink for ``name``, defaulting to a table in the job's folder."""
        table_factory = partial(UpsertTable, key=key) if key else AppendTable
        return self.output_to(name, partial(table_factory, schema=schema))

    def output_to(
        self, name: str, table_factory: Callable[[SparkSession, str], Sink]
    ) -> Sink:
        """Like :meth:`output`, but create the default table with ``table_factory(spark, path)``."""
        custom_sink = self._unclaimed_sinks.pop(name, None)
        return self.outputs.setdefault(
            name, custom_sink or table_factory(self.spark, (self.folder / name).path)
        )

    def console(self, name: str, tag: str = "") -> Sink:
        """Return the sink for the named output's console lines."""
        if self._console_files:
            return TextFileSink(self.folder / f"console/{name}", tag)
        return ConsoleSink(tag)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of an output table."""
        return self.outputs[name].read()

    def keep_journal(
        self, df: DataFrame, release_filter: str, side_outputs: dict[str, Sink]
    ) -> None:
        """Store ``df`` in the job's ``journal``, which releases its rows in arrival order."""
        folder = self.folder / "journal"
        schema = df.schema.toDDL()
        self.journal = Journal(
            self.spark, self._source, folder, schema, release_filter, side_outputs
        )
        self._journalled = df

    def wait_seconds(self, clock: Clock) -> int:
        """Return the watermark delay, allowing for out-of-order arrival and clock drift.

        Drift counts twice because a row from a fast clock may precede one from a slow clock.
        """
        return 2 * clock.drift_seconds + self._source.pace.disorder_seconds

    def clocked(
        self, df: DataFrame, clock: Clock, max_window_seconds: int
    ) -> DataFrame:
        """Add a watermark on ``clock`` that can advance even while the source is idle.

        ``max_window_seconds`` is the length of the longest window that depends on this watermark.
        """
        markers_df = self._marks(clock, max_window_seconds).selectExpr(
            "*", "true AS _is_mark"
        )
        # ``observe`` blocks predicate pushdown, so markers are dropped only after the watermark.
        return (
            df.unionByName(markers_df, allowMissingColumns=True)
            .withWatermark(clock.column, f"{self.wait_seconds(clock)} seconds")
            .observe("intake", *columns(events="count_if(_is_mark IS NULL)"))
            .filter("_is_mark IS NULL")
            .drop("_is_mark")
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        sink: Sink,
        batch_transform: Transform | None = None,
        mode: str = "append",
        holds_rows: bool = True,
    ) -> None:
        """Add a query that writes ``df`` to ``sink``, checkpointed under ``name``.

        ``batch_transform`` runs on each micro-batch, for operations unsupported on streams.
        ``holds_rows`` means rows may be buffered until the watermark passes them. If false, Spark
        need not run a batch on each watermark advance, and evicts old state with the next input.
        """
        checkpoint = self.folder / f"checkpoints/{name}"
        write_batch = partial(write_micro_batch, sink, batch_transform)
        self._branches.append(
            QuerySpec(checkpoint, df, write_batch, mode, holds_rows=holds_rows)
        )

    def run(self, interval_seconds: int = 5) -> None:
        """Run continuously until a query fails or all queries are stopped."""
        with follow(self, interval_seconds=interval_seconds) as queries:
            queries.wait()

    def catch_up(self) -> None:
        """Process all available input and stop. Open windows carry over to the next run."""
        start_time = time.monotonic()
        self._drain()
        if self.journal:
            self.journal.on_quiet(seconds_ago=time.monotonic() - start_time)

    def finish(self) -> None:
        """Process all available input, mark it complete and flush all pending results.

        Later input can still be processed if it falls after the windows closed here.
        """
        self._require_an_end()
        if self._end_marks is not None:
            if self._source.pace.batch_limit:
                self._drain()
            last_arrival_df = self._source.last_arrival(self.spark).filter(
                "arrived_at IS NOT NULL"
            )
            last_arrival_df.write.parquet(self._end_marks.path, mode="append")
        self._drain()
        if self.journal:
            self.journal.release_all()

    def prepare(self, interval_seconds: int | None) -> list[QuerySpec]:
        """Prepare the job's queries for this trigger interval, or for a bounded run if ``None``."""
        if self._unclaimed_sinks:
            unknown = ", ".join(self._unclaimed_sinks)
            known = ", ".join(self.outputs)
            raise ValueError(
                f"the job has no output {unknown}; its outputs are {known}"
            )
        if self.journal is None:
            return self._branches
        is_unbounded = interval_seconds is not None
        self.journal.resume(is_unbounded)
        on_idle = (
            partial(self.journal.on_quiet, interval_seconds) if is_unbounded else None
        )
        checkpoint = self.folder / "checkpoints/journal"
        journal_query = QuerySpec(
            checkpoint, self._journalled, self.journal.write, on_quiet=on_idle
        )
        return [*self._branches, journal_query]

    def _marks(self, clock: Clock, max_window_seconds: int) -> DataFrame:
        """Build a stream of end markers and optional heartbeats that advance the watermark."""
        self._end_marks = (self.folder / "end-marks").create()
        end_times_df = self.spark.readStream.schema("arrived_at timestamp").parquet(
            self._end_marks.path
        )
        advance_seconds = (
            clock.drift_seconds + max_window_seconds + self.wait_seconds(clock) + 1
        )
        markers_df = end_times_df.selectExpr(
            f"{clock.follows} + INTERVAL {advance_seconds} SECONDS AS {clock.column}"
        )
        delivery_seconds = self._source.pace.delivery_seconds
        if delivery_seconds is None:
            return markers_df
        heartbeats_df = (
            self.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        return markers_df.union(
            heartbeats_df.selectExpr(f"timestamp - INTERVAL {delivery_seconds} SECONDS")
        )

    def _require_an_end(self) -> None:
        if self._source.pace.delivery_seconds is not None:
            raise ValueError("a job that follows the wall clock has no end; use run()")

    def _drain(self) -> None:
        self._require_an_end()
        with RunningQueries(self.prepare(None), {"availableNow": True}) as queries:
            queries.wait()


def follow(*jobs: StreamJob, interval_seconds: int = 5) -> RunningQueries:
    """Return a context manager that runs the jobs over their backlog and then over live input."""
    query_specs = [spec for job in jobs for spec in job.prepare(interval_seconds)]
    return RunningQueries(
        query_specs, {"processingTime": f"{interval_seconds} seconds"}
    )
