"""Streaming sources. Each source partition delivers rows in ``arrived_at`` order."""

from __future__ import annotations

import os.path
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from footfall.model import MESSAGE_SCHEMA
from footfall.sources.folders import Folder

_BYTES_FOR_A_CORE = 2 * 2**20
_PARTITION_NAME = "concat(topic, '/', partition_no)"
_GLOB_METACHARACTERS = re.compile(r"[\\{}\[\]*?,]")


@dataclass(frozen=True)
class ReadOptions:
    """Rate limit, ordering and timeout options for a streaming source.

    ``batch_limit`` caps the files or records per micro-batch; if unset, a batch reads all
    available input. ``disorder_seconds`` is the out-of-order tolerance on arrival time.

    A job with a journal waits for its slowest partition and, if ``partitions`` is set, for that
    many to appear. Once it has caught up, idle partitions delay a row by at most ``idle_seconds``.

    In a job that uses Spark's watermark, a window closes only when a later row arrives.
    ``delivery_seconds`` declares the maximum delay between a row's arrival and its availability to
    the job, so windows can also close on wall-clock time. A job that was started with this option
    requires it on every restart.
    """

    batch_limit: int | None = None
    disorder_seconds: int = 5
    delivery_seconds: int | None = None
    idle_seconds: int = 15
    partitions: int | None = None

    def __post_init__(self) -> None:
        if self.disorder_seconds < 1:
            raise ValueError(
                "rows of one instant can be in two batches; allow a second or more"
            )
        if self.batch_limit and self.delivery_seconds is not None:
            raise ValueError(
                "with a batch limit, a backlog would fall behind the wall clock"
            )


class Source(Protocol):
    """The input source of a streaming job."""

    @property
    def pace(self) -> ReadOptions:
        """The source's read options."""

    @property
    def partition_name(self) -> str:
        """A SQL expression that identifies a row's source partition."""

    def partitions(self, spark: SparkSession) -> int:
        """Return the number of partitions known to have rows to deliver."""

    def is_drained(self, spark: SparkSession, batch_rows: int, total_rows: int) -> bool:
        """Return whether the backlog is drained, given the batch and cumulative row counts."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the source as a streaming DataFrame."""

    def last_arrival(self, spark: SparkSession) -> DataFrame:
        """Return one row with an upper bound on ``arrived_at`` for all rows delivered so far."""


@dataclass(frozen=True)
class FolderSource:
    """A source that reads Parquet files or landing directories in place of Kafka topics.

    With a batch limit, Spark reads the oldest files across all paths first, so set one only if
    each partition's files were written in arrival order. ``in_order`` declares that this also
    holds across partitions, so they are treated as a single partition.
    """

    paths: tuple[str, ...]
    schema: str = MESSAGE_SCHEMA
    pace: ReadOptions = ReadOptions()
    in_order: bool = False

    @property
    def partition_name(self) -> str:
        """A SQL expression for a message's topic partition. Decoded events share one partition."""
        return _PARTITION_NAME if self._is_partitioned else "''"

    def partitions(self, spark: SparkSession) -> int:
        """Count the source partitions in the existing files, counting each empty path as one."""
        if not self._is_partitioned:
            return 1
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        count_expr = f"count(DISTINCT {_PARTITION_NAME})"
        return sum(
            reader.parquet(path).selectExpr(count_expr).first()[0] or 1
            for path in self.paths
        )

    def is_drained(self, spark: SparkSession, batch_rows: int, total_rows: int) -> bool:
        """Return whether batches are unlimited or all files over ``idle_seconds`` old were read."""
        if not self.pace.batch_limit:
            return True
        cutoff_expr = f"now() - INTERVAL {self.pace.idle_seconds} SECONDS"
        rows_before_cutoff = self.read(spark).filter(
            f"_metadata.file_modification_time < {cutoff_expr}"
        )
        return total_rows >= rows_before_cutoff.count()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all paths as a single streaming DataFrame."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.pace.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.pace.batch_limit)
        rows = reader.parquet(self._pattern(spark))
        return rows if self.in_order else self.spread(rows)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of all paths as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(
            *self.paths, recursiveFileLookup=True
        )

    def last_arrival(self, spark: SparkSession) -> DataFrame:
        """Return the maximum ``arrived_at`` in the files."""
        return self.read(spark).selectExpr("max(arrived_at) AS arrived_at")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition messages across all cores if the input is too small to keep them busy.

        JSON compresses so well that even a small file can be expensive to parse. Large inputs
        already produce enough tasks and are not shuffled.
        """
        spark = rows.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        path_sizes = (Folder(spark, path).size() for path in self.paths)
        if (
            "payload" in rows.columns
            and sum(path_sizes) < parallelism * _BYTES_FOR_A_CORE
        ):
            return rows.repartition(parallelism)
        return rows

    @property
    def _is_partitioned(self) -> bool:
        return self.schema == MESSAGE_SCHEMA and not self.in_order

    def _pattern(self, spark: SparkSession) -> str:
        """Return the paths as a single directory or glob pattern, as a file stream requires."""
        if len(self.paths) == 1 and not Folder(spark, self.paths[0]).is_file():
            return self.paths[0]
        prefix_len = os.path.commonprefix(self.paths).rfind("/") + 1
        escaped_suffixes = (
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", path[prefix_len:])
            for path in self.paths
        )
        return f"{self.paths[0][:prefix_len]}{{{','.join(escaped_suffixes)}}}"


@dataclass(frozen=True)
class KafkaSource:
    """A source that reads Kafka topics through Spark's Kafka connector.

    The topics should use ``LogAppendTime``, so that a record's timestamp is its arrival time.
    ``starting_offsets`` applies only to a job's first start; restarts resume from the checkpoint.
    ``group`` is the consumer group id prefix, and ``settings`` holds additional connector
    options, such as those for authentication.
    """

    servers: str
    topics: tuple[str, ...]
    starting_offsets: str = "earliest"
    pace: ReadOptions = ReadOptions()
    group: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    partition_name = _PARTITION_NAME

    def partitions(self, spark: SparkSession) -> int:
        """Return 0: each batch reads every partition that has data, so none needs to be awaited."""
        return 0

    def is_drained(self, spark: SparkSession, batch_rows: int, total_rows: int) -> bool:
        """Return whether the batch was well below the connector's approximate limit, if any."""
        return not self.pace.batch_limit or 2 * batch_rows < self.pace.batch_limit

    def options(self) -> dict[str, str]:
        """Return the Kafka connector options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting_offsets,
        }
        if self.pace.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.pace.batch_limit)
        if self.group:
            options["groupIdPrefix"] = self.group
        return options | dict(self.settings)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all topics as a single streaming DataFrame of messages."""
        # ``minPartitions`` lets the connector split a hot topic partition across several tasks.
        options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism)
        } | self.options()
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def last_arrival(self, spark: SparkSession) -> DataFrame:
        """Return the current timestamp as ``arrived_at``."""
        return spark.sql("SELECT current_timestamp() AS arrived_at")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.selectExpr(
        "topic",
        "bigint(partition) AS partition_no",
        "offset AS offset_no",
        "timestamp AS arrived_at",
        "cast(value AS string) AS payload",
    )
