"""Track progress per source partition to determine the time up to which input is complete."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from footfall.functions.times import MICROS_PER_SECOND
from footfall.sources.streams import ReadOptions

# Timestamps are microseconds since the epoch. This sentinel precedes all real timestamps.
NEVER = -(2**62)


class StoredBatch(NamedTuple):
    """Metadata for a stored micro-batch: its arrival time range and when the job read it."""

    number: int
    earliest: int
    latest: int
    read_at: int


@dataclass(frozen=True)
class JournalProgress:
    """A job's read and release progress. Its size scales with partition count, not row count.

    ``partitions`` holds each partition's latest arrival time, and ``waiting`` the loads with
    unreleased rows. Each reader has received all rows before its watermark in ``marks`` from the
    loads up to ``released_load``.
    """

    rows: int = 0
    last_load: int = -1
    partitions: dict[str, int] = field(default_factory=dict)
    waiting: tuple[StoredBatch, ...] = ()
    releases: int = 0
    released_load: int = -1
    marks: dict[str, int] = field(default_factory=dict)
    # Watermarks of the in-flight release. After a failure it is retried with the same values.
    next_marks: dict[str, int] | None = None

    def with_load(
        self,
        load: StoredBatch,
        row_count: int,
        latest_arrivals: Iterable[tuple[str, int]],
    ) -> JournalProgress:
        """Return a copy updated with ``load`` and the latest arrival times of its partitions."""
        updated_partitions = {
            name: max(ts, self.partitions.get(name, NEVER))
            for name, ts in latest_arrivals
        }
        return replace(
            self,
            rows=self.rows + row_count,
            last_load=load.number,
            partitions=self.partitions | updated_partitions,
            waiting=(*self.waiting, load),
        )

    def frontier(
        self, options: ReadOptions, expected_partitions: int, drained_at: int | None
    ) -> float:
        """Return the low watermark: the arrival time before which no more rows are expected.

        It tracks the slowest partition. Idle partitions are ignored only if the source was drained
        at ``drained_at``, and only for loads that have reached the idle timeout.
        """
        frontier = -math.inf
        if len(self.partitions) >= max(expected_partitions, 1):
            frontier = (
                min(self.partitions.values())
                - options.disorder_seconds * MICROS_PER_SECOND
            )
        if drained_at is None:
            return frontier
        idle_cutoff = drained_at - options.idle_seconds * MICROS_PER_SECOND
        recent_load_starts = [
            load.earliest for load in self.waiting if load.read_at > idle_cutoff
        ]
        # Round down to a fixed interval so that an idle source does not trigger constant releases.
        wall_clock_frontier = idle_cutoff - idle_cutoff % (
            options.disorder_seconds * MICROS_PER_SECOND
        )
        return max(frontier, min([wall_clock_frontier, *recent_load_starts]))

    def to_json(self) -> str:
        """Serialize the progress to JSON for storage."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> JournalProgress:
        """Deserialize the output of :meth:`to_json`."""
        values = json.loads(text)
        return cls(
            **values
            | {"waiting": tuple(StoredBatch(*load) for load in values["waiting"])}
        )
