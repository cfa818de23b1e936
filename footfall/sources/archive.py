"""Deduplicated, date-partitioned archive of accepted messages, with compaction."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.sql import columns
from footfall.model import (
    EVENT_FIELDS,
    EVENT_FIELDS_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from footfall.plans.lineage import materialise
from footfall.plans.lookups import join_lookup
from footfall.plans.ranking import numbered
from footfall.sources.folders import Folder

MAX_ROWS_PER_FILE = 1_000_000

_COLUMNS = (*POSITION_COLUMNS, "arrived_at", *EVENT_FIELDS)
_SCHEMA = (
    f"{POSITION_SCHEMA}, arrived_at timestamp, {EVENT_FIELDS_SCHEMA}, event_date date"
)
_DATE_PARTITION_PREFIX = "event_date="
_REPLACES_MARKER = "_replaces"


class EventArchive:
    """Stores accepted messages in atomically published ``event_date=<date>/part=<name>`` folders.

    Each batch is deduplicated against the archived rows in the same date partitions and arrival
    time range. No streaming state grows with the archive, and a message is stored only once,
    however late it is redelivered and even if the job has lost its checkpoint.

    Each load adds one part per event date and arrival hour. A compacted part lists the parts it
    supersedes in a ``_replaces`` marker file, and :meth:`read` skips those parts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._own_parts: dict[tuple[str, str], Folder] = {}

    def read(self) -> DataFrame:
        """Return all archived events."""
        return self._scan(self._folder.names(_DATE_PARTITION_PREFIX)).drop("file")

    def write(self, rows: DataFrame, load_no: int) -> None:
        """Append the distinct ``rows`` that are not already archived."""
        events = rows.selectExpr(*_COLUMNS, "to_date(ts) AS event_date")
        part_expr = f"concat(date_format(arrived_at, 'yyyyMMddHH'), '-{uuid.uuid4().hex}') AS part"
        new_events = self._without_stored(events).distinct().selectExpr("*", part_expr)
        staging_dir = self._folder.staging()
        partition_cols = ["event_date", "part"]
        new_events.hint("rebalance", *partition_cols).write.parquet(
            staging_dir.path, partitionBy=partition_cols
        )
        for date_dir in staging_dir.names(_DATE_PARTITION_PREFIX):
            for part in (staging_dir / date_dir).names("part="):
                self._publish(staging_dir / f"{date_dir}/{part}", date_dir, part)

    def layout(self) -> DataFrame:
        """Return the file count, event count and maximum rows per file for each ``event_date``."""
        rows_per_file = (
            self._scan(self._folder.names(_DATE_PARTITION_PREFIX))
            .groupBy("event_date", "file")
            .count()
        )
        aggregations = columns(
            files="count(*)", events="sum(count)", largest="max(count)"
        )
        return rows_per_file.groupBy("event_date").agg(*aggregations)

    def compact(self, file_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
        """Compact each date into the fewest files of at most ``file_rows`` rows, sorted by arrival.

        Partitions that already meet this target are skipped. The rest are each replaced
        atomically, so an interruption never loses or duplicates rows. Superseded parts are deleted
        only if this instance wrote them; those from earlier runs are ignored by reads and left for
        their owner to expire. Returns the file counts per date before and after compaction.
        """
        stats_before = materialise(self.layout(), "layout")
        to_compact = stats_before.filter(
            f"files > ceil(events / {file_rows}) OR largest > {file_rows}"
        )
        date_dirs = [
            date_dir
            for (date_dir,) in to_compact.selectExpr(
                f"concat('{_DATE_PARTITION_PREFIX}', event_date)"
            ).collect()
        ]
        replaced_parts = {
            date_dir: (self._folder / date_dir).names("part=") for date_dir in date_dirs
        }

        events = self._scan(date_dirs, replaced_parts).drop("file")
        numbered_events = numbered(
            events, "event_date", "arrived_at", *POSITION_COLUMNS
        )
        first_row_expr = (
            "sum(events) OVER (ORDER BY event_date) - events + 1 AS first_row"
        )
        staging_dir = self._folder.staging()
        (
            join_lookup(
                numbered_events,
                to_compact.selectExpr("event_date", first_row_expr),
                ["event_date"],
            )
            .repartition(
                "event_date", *columns(file=f"(row_no - first_row) div {file_rows}")
            )
            .sortWithinPartitions("event_date", "arrived_at")
            .select(*_COLUMNS, "event_date")
            .write.option("maxRecordsPerFile", file_rows)
            .parquet(staging_dir.path, partitionBy="event_date")
        )
        for date_dir, parts in replaced_parts.items():
            (staging_dir / f"{date_dir}/{_REPLACES_MARKER}").write_text(
                "\n".join(parts)
            )
            self._publish(
                staging_dir / date_dir, date_dir, f"part=compact-{uuid.uuid4().hex}"
            )
            for part_key in self._own_parts.keys() & {
                (date_dir, part) for part in parts
            }:
                self._own_parts.pop(part_key).remove()
        stats_after = self.layout().selectExpr("event_date", "files AS files_after")
        return stats_before.selectExpr("event_date", "files AS files_before").join(
            stats_after, "event_date"
        )

    def _publish(self, staging_dir: Folder, date_dir: str, part: str) -> None:
        target = self._folder / f"{date_dir}/{part}"
        staging_dir.publish_as(target)
        self._own_parts[date_dir, part] = target

    def _without_stored(self, events: DataFrame) -> DataFrame:
        if not self._folder.names(_DATE_PARTITION_PREFIX):
            return events
        bounds_exprs = columns(
            days=f"collect_set(concat('{_DATE_PARTITION_PREFIX}', event_date))",
            earliest="unix_micros(min(arrived_at))",
            latest="unix_micros(max(arrived_at))",
        )
        date_dirs, min_arrival, max_arrival = events.agg(*bounds_exprs).first()
        if not date_dirs:
            return events
        existing_events = self._scan(date_dirs).filter(
            f"arrived_at BETWEEN timestamp_micros({min_arrival}) AND timestamp_micros({max_arrival})"
        )
        return events.join(
            existing_events, [*POSITION_COLUMNS, "arrived_at"], "left_anti"
        )

    def _scan(
        self,
        date_dirs: Iterable[str],
        parts_by_date: dict[str, list[str]] | None = None,
    ) -> DataFrame:
        """Read the given (or current) parts of these date partitions, adding a ``file`` column."""
        paths = []
        for date_dir in date_dirs:
            folder = self._folder / date_dir
            active_parts = set(
                parts_by_date[date_dir] if parts_by_date else folder.names("part=")
            )
            for compacted_part in [
                part for part in active_parts if part.startswith("part=compact-")
            ]:
                active_parts -= set(
                    (folder / f"{compacted_part}/{_REPLACES_MARKER}")
                    .read_text()
                    .split("\n")
                )
            paths += [f"{folder.path}/{part}" for part in sorted(active_parts)]
        reader = self._spark.read.schema(f"{_SCHEMA}, part string")
        if paths:
            reader = reader.option("basePath", self._folder.path)
        return reader.parquet(*paths).selectExpr(
            "* EXCEPT (part)", "_metadata.file_path AS file"
        )
