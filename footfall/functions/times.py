"""SQL expressions for parsing, formatting and bucketing timestamps."""

from __future__ import annotations

from footfall.functions.sql import string_literal

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?\z"


def parse_local_time(text: str) -> str:
    """Parse an ISO timestamp with no time zone, truncated to microseconds; null for other input.

    A plain cast would also accept date-only strings, time zones and surrounding whitespace.
    """
    return f"if({text} RLIKE {string_literal(_LOCAL_TIME_PATTERN)}, try_cast({text} AS timestamp), NULL)"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, dropping fractional seconds."""
    pattern = string_literal("yyyy-MM-dd'T'HH:mm:ss")
    return f"date_format({timestamp}, {pattern})"


def window_start(timestamp: str, seconds: int | str) -> str:
    """Compute the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    micros = f"unix_micros({timestamp})"
    return (
        f"timestamp_micros({micros} - pmod({micros}, {seconds} * {MICROS_PER_SECOND}L))"
    )


def micros_between(start: str, end: str) -> str:
    """Compute ``end - start`` in whole microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Compute ``end - start`` in fractional seconds."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND}d)"


def in_hour_range(hour: str, start: int | str, end: int | str) -> str:
    """Check whether ``hour`` is in ``[start, end)``, wrapping past midnight if ``start > end``.

    The range is empty if the bounds are equal and covers the whole day if either is null.
    """
    return (
        f"CASE WHEN {start} IS NULL OR {end} IS NULL THEN true "
        f"WHEN {start} > {end} THEN {hour} >= {start} OR {hour} < {end} "
        f"ELSE {hour} >= {start} AND {hour} < {end} END"
    )
