"""Configure, start and monitor a job's streaming queries."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.runtime import temporary_settings
from footfall.sources.folders import Folder
from footfall.sources.outputs import AppendTable
from footfall.sources.sinks import Sink

Transform = Callable[[DataFrame], DataFrame]
Trigger = Mapping[str, str | bool]

_LOG = logging.getLogger(__name__)
_POLL_SECONDS = 0.2
# A query copies the session config on startup, so queries sharing a session start one at a time.
_START_LOCK = threading.Lock()

# Defaults for configs not set on the session. RocksDB keeps state on disk, so it can exceed memory.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# On a local file system, the default checkpoint file manager spawns several processes per commit.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_SKIP_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class QuerySpec:
    """Defines a streaming query that passes each micro-batch of ``rows`` to ``deliver``.

    ``on_quiet`` is called repeatedly while the query is idle. ``holds_rows`` means the query
    buffers rows until the watermark advances; if false, no-data micro-batches are skipped.
    """

    checkpoint: Folder
    rows: DataFrame
    deliver: Callable[[DataFrame, int], None]
    mode: str = "append"
    on_quiet: Callable[[], None] | None = None
    holds_rows: bool = True

    def start(self, trigger: Trigger) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode(self.mode).foreachBatch(self.deliver)
        writer = writer.option("checkpointLocation", self.checkpoint.path).trigger(
            **trigger
        )
        with _START_LOCK, temporary_settings(spark, self._open_settings(spark)):
            return writer.start()

    def _open_settings(self, spark: SparkSession) -> dict[str, str]:
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        checkpoint_conf = (
            _MOUNTED_DISK_DEFAULTS if self.checkpoint.is_on_mounted_disk() else {}
        )
        batch_conf = {} if self.holds_rows else _SKIP_NO_DATA_BATCHES
        defaults = (_DEFAULTS | shuffle_conf | checkpoint_conf | batch_conf).items()
        return {
            key: value for key, value in defaults if spark.conf.get(key, None) is None
        }


def write_micro_batch(
    sink: Sink, transform: Transform | None, batch: DataFrame, batch_id: int
) -> None:
    """Write a non-empty micro-batch to ``sink``, applying ``transform`` first if given."""
    if transform is None and isinstance(sink, AppendTable) and not sink.has(batch_id):
        # Writing a new load scans the whole batch once, so no cache or count is needed.
        sink.write(batch, batch_id, skip_empty=True)
        return
    # The count evaluates every state partition exactly once, regardless of what the sink reads.
    batch.persist()
    try:
        if batch.count():
            sink.write(transform(batch) if transform else batch, batch_id)
    finally:
        batch.unpersist()


class RunningQueries:
    """Context manager that runs streaming queries concurrently and stops them all on exit."""

    def __init__(self, specs: Sequence[QuerySpec], trigger: Trigger) -> None:
        self._branches, self._trigger = specs, trigger
        self._active: dict[StreamingQuery, QuerySpec] = {}
        self._reported: dict[StreamingQuery, int] = {}
        self._stopping = ExitStack()

    def __enter__(self) -> RunningQueries:
        with ExitStack() as stack:
            for spec in self._branches:
                query = spec.start(self._trigger)
                stack.callback(query.stop)
                self._active[query] = spec
            self._stopping = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._stopping.close()

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Poll the queries until all terminate or ``until`` returns true. Failures propagate."""
        while self._active and not until():
            for query, spec in list(self._active.items()):
                if query.awaitTermination(_POLL_SECONDS):
                    del self._active[query]
                elif spec.on_quiet and _is_idle(query):
                    spec.on_quiet()
                if not spec.on_quiet:
                    self._report_losses(query)

    def _report_losses(self, query: StreamingQuery) -> None:
        """Log the number of late rows dropped by the watermark."""
        last_reported_id = self._reported.get(query, -1)
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= last_reported_id:
            return
        for progress in query.recentProgress:
            dropped_rows = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped_rows and progress.batchId > last_reported_id:
                _LOG.error(
                    "batch %d lost %d rows that came out of order",
                    progress.batchId,
                    dropped_rows,
                )
            if progress.numInputRows:
                self._reported[query] = progress.batchId


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
