"""Row-level filters and enrichments for batch or streaming events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.events import (
    IS_BROWSE,
    IS_PAYMENT,
    IS_PRODUCT_VIEW,
    IS_PURCHASE,
    IS_VALID_EVENT,
    is_browse_in_category,
)
from footfall.functions.times import in_hour_range
from footfall.model import FOCUS_CATEGORY

NIGHT_HOURS = (22, 5)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events that have a user ID, an event type and a timestamp."""
    return events.filter(IS_VALID_EVENT)


def product_views(events: DataFrame) -> DataFrame:
    """Return page views with a non-null product, excluding searches."""
    return events.filter(f"{IS_PRODUCT_VIEW} AND product IS NOT NULL")


def purchases(events: DataFrame, require_product: bool = False) -> DataFrame:
    """Return completed purchases, optionally requiring a non-null product."""
    completed = events.filter(IS_PURCHASE)
    return completed.filter("product IS NOT NULL") if require_product else completed


def payment_events(events: DataFrame) -> DataFrame:
    """Return all payment attempts with a ``succeeded`` flag."""
    return events.filter(IS_PAYMENT).selectExpr("*", f"{IS_PURCHASE} AS succeeded")


def browse_flags(events: DataFrame, category: str = FOCUS_CATEGORY) -> DataFrame:
    """Flag views and searches as ``is_browse``, and those in ``category`` as ``in_category``."""
    return events.selectExpr(
        "*",
        f"coalesce({IS_BROWSE}, false) AS is_browse",
        f"coalesce({is_browse_in_category(category)}, false) AS in_category",
    )


def within_hours(events: DataFrame, start: int, end: int) -> DataFrame:
    """Filter events to the hours ``[start, end)``, wrapping past midnight if ``start > end``."""
    return events.filter(in_hour_range("hour(ts)", start, end))


def enrich_calendar(events: DataFrame) -> DataFrame:
    """Add each event's date, hour, weekday (0 is Monday) and a weekend flag."""
    return events.selectExpr(
        "*",
        "to_date(ts) AS event_date",
        "hour(ts) AS event_hour",
        "weekday(ts) AS weekday_no",
        "weekday(ts) >= 5 AS is_weekend",
    )
