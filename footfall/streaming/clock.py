"""Time semantics for ordering and windowing rows in streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from footfall.functions.times import MICROS_PER_SECOND, MINUTE, micros_between


@dataclass(frozen=True)
class Clock:
    """A timestamp column and its allowed drift from the time that orders the stream.

    Rows are delivered in order of ``follows``, which is either arrival time or processing time.
    ``drift_seconds`` is the maximum absolute difference between ``column`` and that time.
    """

    column: str
    drift_seconds: int = 0
    follows: str = "arrived_at"

    @property
    def is_timely(self) -> str:
        """SQL predicate for rows within the drift. Unlike a watermark, it is batch-independent."""
        drift_expr = micros_between(self.column, self.follows)
        return f"(abs({drift_expr}) <= {self.drift_seconds * MICROS_PER_SECOND})"


ARRIVAL_TIME = Clock("arrived_at")
EVENT_TIME = Clock("ts", drift_seconds=10 * MINUTE)
PROCESSING_TIME = Clock("processed_at", follows="now()")
