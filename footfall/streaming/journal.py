"""Merge a source's partitions into a single arrival order without dropping rows.

Spark's watermark tracks the fastest partition and drops rows that fall behind it. A journal tracks
the slowest. Each micro-batch is decoded once and stored as a load of a typed table. Whenever the
frontier (the low watermark from :mod:`footfall.streaming.progress`) advances, the rows before it
are *released* to the journal's readers, which are ordinary batch operators. A row that arrives
after its time range was released is included in the next release, flagged as ``late``.
"""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from footfall.functions.sql import columns
from footfall.functions.times import MICROS_PER_SECOND
from footfall.runtime import run_concurrently
from footfall.sources.folders import Folder
from footfall.sources.outputs import AppendTable
from footfall.sources.sinks import Sink
from footfall.sources.streams import Source
from footfall.streaming.clock import Clock
from footfall.streaming.progress import NEVER, StoredBatch, JournalProgress

# Loads are partitioned by this flag so that readers and side outputs scan only their own rows.
COUNTED = "counted"


@dataclass(frozen=True)
class ReleasedBatch:
    """Rows released to a reader. After a failure, the same ``number`` replays the same rows.

    A reader with lookahead also receives the ``upcoming`` rows, which belong to later releases.
    """

    number: int
    rows: DataFrame
    may_have_late_rows: bool
    upcoming: DataFrame | None


@dataclass(frozen=True)
class _JournalReader:
    clock: Clock
    step: int
    foresight: int
    take: Callable[[ReleasedBatch], None]

    @property
    def drift(self) -> int:
        return self.clock.drift_seconds * MICROS_PER_SECOND

    def is_before(self, micros: int) -> str:
        """Build a predicate on the raw clock column so that Parquet can skip files and pages."""
        return f"({self.clock.column} < timestamp_micros({int(micros)}))"

    def mark(self, frontier: float, newest: int) -> int:
        """Return the reader's watermark: the end of the last complete window.

        It is capped at the end of the window containing the newest row, allowing for drift.
        """
        complete_until = frontier - self.drift - self.foresight
        watermark = max(min(complete_until, newest + self.drift + self.step), NEVER)
        return watermark - watermark % self.step


class Journal:
    """A durable buffer between a job's single streaming query and its batch readers.

    Rows matching ``release_filter`` are released to the readers. ``side_outputs`` maps SQL
    predicates to sinks, which receive the matching remaining rows as soon as they are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: Folder,
        schema: str,
        release_filter: str,
        side_outputs: dict[str, Sink],
    ) -> None:
        self.table = _open_table(spark, (folder / "rows").path, schema)
        self._source = source
        self._counts = release_filter
        self._diversions = side_outputs
        self._is_counted = COUNTED if COUNTED in self.table.columns else release_filter
        self._records = folder / "progress"
        self._readers: dict[str, _JournalReader] = {}
        self._turn = threading.Lock()
        self._following = False
        self._load_progress()

    def add_reader(
        self,
        name: str,
        clock: Clock,
        process_batch: Callable[[ReleasedBatch], None],
        window_seconds: int = 0,
        lookahead_seconds: int = 0,
    ) -> None:
        """Register ``process_batch`` to receive rows in ``clock`` order, in whole windows.

        Each row is buffered until the following ``lookahead_seconds`` are also complete.
        """
        step = window_seconds * MICROS_PER_SECOND or 1
        lookahead = lookahead_seconds * MICROS_PER_SECOND
        self._readers[name] = _JournalReader(clock, step, lookahead, process_batch)

    def resume(self, is_unbounded: bool) -> None:
        """Retry any interrupted release. ``is_unbounded`` means the job runs indefinitely."""
        self._following = is_unbounded
        self._load_progress()
        if self.progress.next_marks is not None:
            self._deliver()

    def write(self, rows: DataFrame, load_no: int) -> None:
        """Store one micro-batch and release the rows whose time range is complete.

        A bounded run releases one batch behind, so its last batch and final flush share a release.
        """
        read_at = _now()
        with self._turn:
            if load_no <= self.progress.last_load:
                return
            if not self._following:
                self._release(self._frontier(None))
            batch_rows = self._note(self._store(rows, load_no), load_no, read_at)
            if self._following:
                self._release(self._frontier_after(batch_rows, read_at))

    def on_quiet(self, seconds_ago: float = 0) -> None:
        """Release rows past the idle timeout, given that the source was drained ``seconds_ago``."""
        with self._turn:
            self._release(self._frontier(_now() - int(seconds_ago * MICROS_PER_SECOND)))

    def release_all(self) -> None:
        """Treat the input so far as complete and release all buffered rows."""
        with self._turn:
            self._release(math.inf)

    @cached_property
    def _expected_partitions(self) -> int:
        return self._source.pace.partitions or self._source.partitions(self.table.spark)

    def _frontier(self, drained_at: int | None) -> float:
        return self.progress.frontier(
            self._source.pace, self._expected_partitions, drained_at
        )

    def _frontier_after(self, batch_rows: int, read_at: int) -> float:
        """Return the frontier after a batch that may have drained the source.

        Checking for that can require a full row count, so it is done only if it affects the result.
        """
        spark = self.table.spark
        total_rows = self.progress.rows
        current_frontier = self._frontier(None)
        drained_frontier = self._frontier(read_at)
        if drained_frontier > current_frontier and self._source.is_drained(
            spark, batch_rows, total_rows
        ):
            return drained_frontier
        return current_frontier

    def _store(self, rows: DataFrame, load_no: int) -> list[Row]:
        """Store a load and return its statistics per source partition.

        Single-partition statistics are observed during the write. Multiple partitions need a scan.
        """
        partition_expr = self._source.partition_name
        stat_columns = columns(
            rows="count(*)",
            earliest="unix_micros(min(arrived_at))",
            latest="unix_micros(max(arrived_at))",
            diverted=f"array({', '.join(f'count_if({condition})' for condition in self._diversions)})",
        )
        if not self.table.has(load_no):
            is_single = f"min({partition_expr}) <=> max({partition_expr}) AND count({partition_expr}) = count(*)"
            observation = Observation()
            partition_columns = columns(
                name=f"min({partition_expr})", is_single=is_single
            )
            flagged_df = rows.selectExpr("*", f"({self._counts}) IS TRUE AS {COUNTED}")
            self.table.write(
                flagged_df.observe(observation, *partition_columns, *stat_columns),
                load_no,
            )
            load_stats = Row(**observation.get)
            if load_stats.is_single:
                return [load_stats]
        stored_df = self.table.read_loads([load_no])
        return (
            stored_df.groupBy(*columns(name=partition_expr))
            .agg(*stat_columns)
            .collect()
        )

    def _note(self, partition_stats: list[Row], load_no: int, read_at: int) -> int:
        """Write a stored load's side outputs, record its progress and return its row count."""
        stored_df = self.table.read_loads([load_no])
        excluded_df = stored_df.filter(f"({self._is_counted}) IS NOT TRUE").drop(
            "load", COUNTED
        )
        for index, (condition, sink) in enumerate(self._diversions.items()):
            if any(partition.diverted[index] for partition in partition_stats):
                sink.write(excluded_df.filter(condition), load_no)
        row_count = sum(partition.rows for partition in partition_stats)
        if row_count:
            latest_arrivals = {
                partition.name: partition.latest for partition in partition_stats
            }
            load = StoredBatch(
                load_no,
                min(p.earliest for p in partition_stats),
                max(latest_arrivals.values()),
                read_at,
            )
            self._record(
                self.progress.with_load(load, row_count, latest_arrivals.items())
            )
        return row_count

    def _release(self, frontier: float) -> None:
        progress = self.progress
        if not progress.waiting:
            return
        latest_arrival = max(progress.partitions.values())
        watermarks = {
            name: max(
                reader.mark(frontier, latest_arrival), progress.marks.get(name, NEVER)
            )
            for name, reader in self._readers.items()
        }
        if any(
            self._loads_due(name, watermark) for name, watermark in watermarks.items()
        ):
            self._record(replace(progress, next_marks=watermarks))
            self._deliver()

    def _loads_due(self, name: str, watermark: int) -> list[StoredBatch]:
        """Return loads that may contain rows before ``watermark`` not yet sent to the reader."""
        drift = self._readers[name].drift
        prev_watermark = self.progress.marks.get(name, NEVER)

        def is_due(load: StoredBatch) -> bool:
            is_new = load.number > self.progress.released_load
            has_pending_rows = (
                watermark > prev_watermark and load.latest + drift >= prev_watermark
            )
            return load.earliest - drift < watermark and (is_new or has_pending_rows)

        return list(filter(is_due, self.progress.waiting))

    def _deliver(self) -> None:
        progress = self.progress
        watermarks = self.progress.next_marks
        run_concurrently(
            self.table.spark,
            [partial(self._serve, *entry) for entry in watermarks.items()],
        )
        released_until = min(
            watermarks[name] - reader.drift for name, reader in self._readers.items()
        )
        self._record(
            replace(
                progress,
                waiting=tuple(
                    load for load in progress.waiting if load.latest >= released_until
                ),
                releases=progress.releases + 1,
                released_load=progress.last_load,
                marks=watermarks,
                next_marks=None,
            )
        )

    def _serve(self, name: str, watermark: int) -> None:
        if not (loads := self._loads_due(name, watermark)):
            return
        reader = self._readers[name]
        prev_watermark = self.progress.marks.get(name, NEVER)
        may_have_late_rows = bool(self._loads_due(name, prev_watermark))
        earliest = min(load.earliest for load in loads) - reader.drift
        late_cutoff = max(prev_watermark, earliest)
        released_df = (
            self._rows_between(
                earliest if may_have_late_rows else late_cutoff,
                watermark,
                reader,
                loads,
            )
            .selectExpr("*", f"{reader.is_before(late_cutoff)} AS late")
            .filter(f"NOT late OR load > {self.progress.released_load}")
            .drop("load")
        )
        lookahead_df = self._upcoming(watermark, reader) if reader.foresight else None
        reader.take(
            ReleasedBatch(
                self.progress.releases, released_df, may_have_late_rows, lookahead_df
            )
        )

    def _upcoming(self, watermark: int, reader: _JournalReader) -> DataFrame:
        end = watermark + reader.foresight
        loads = [
            load for load in self.progress.waiting if load.earliest - reader.drift < end
        ]
        return self._rows_between(watermark, end, reader, loads).drop("load")

    def _rows_between(
        self, start: int, end: int, reader: _JournalReader, loads: list[StoredBatch]
    ) -> DataFrame:
        stored_df = self.table.read_loads([load.number for load in loads])
        accepted_df = stored_df.filter(self._is_counted).drop(COUNTED)
        return accepted_df.filter(
            f"NOT {reader.is_before(start)} AND {reader.is_before(end)}"
        )

    def _load_progress(self) -> None:
        self.progress, self._record_no = JournalProgress(), 0
        for name in self._records.names("record-")[-1:]:
            self.progress = JournalProgress.from_json(
                (self._records / name).read_text()
            )
            self._record_no = int(name.removeprefix("record-")) + 1

    def _record(self, progress: JournalProgress) -> None:
        staging_file = self._records.staging()
        staging_file.write_text(progress.to_json())
        staging_file.publish_as(self._records / f"record-{self._record_no:012d}")
        self.progress, self._record_no = progress, self._record_no + 1


def _open_table(spark: SparkSession, path: str, schema: str) -> AppendTable:
    """Open the journal table, keeping any existing flat layout as Spark cannot read mixed ones."""
    flat_table = AppendTable(spark, path, schema)
    if any(
        flat_table.load_folder(load_no).names("part-")
        for load_no in flat_table.loads()[:1]
    ):
        return flat_table
    return AppendTable(
        spark, path, f"{schema}, {COUNTED} boolean", partition_by=[COUNTED]
    )


def _now() -> int:
    return time.time_ns() // 1000
