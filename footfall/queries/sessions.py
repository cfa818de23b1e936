"""Sessions and per-user state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.user_state import import_state, merge_events, state_table
from footfall.model import USER_STATE_COLUMNS
from footfall.operators import sessions
from footfall.runtime import new_folder
from footfall.sources.tables import Tables

_SESSION_KEYS = ("user_id", "session_no")


def _load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_table(Tables(spark, data_dir).events())


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each event's session, position in the session, and running cart and purchase counts."""
    events_df = Tables(spark, data_dir).events()
    return sessions.sessionize(events_df.select("seq", "user_id", "ts", "event_type"))


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions, closed or open, with the counters used by audience rules."""
    return _load_sessions(spark, data_dir).select(
        *_SESSION_KEYS,
        "closed",
        "start_ts",
        "end_ts",
        "agent_type",
        "total_events",
        "view_count",
        "category_views",
        "cart_adds",
        "purchases",
        "open_cart",
        "max_purchase",
        "lifetime_purchases",
    )


def user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's classifier state as of their last event."""
    return sessions.user_state(_load_sessions(spark, data_dir)).select(
        *USER_STATE_COLUMNS
    )


def merge_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the events into a stored copy of the saved user state and return the result."""
    tables = Tables(spark, data_dir)
    user_state_table = state_table(spark, new_folder(spark, "user-state"))
    import_state(tables.read("saved_user_state"), user_state_table)
    merge_events(tables.events(), user_state_table, load_no=1)
    return user_state_table.read()


def abandoned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed sessions with cart additions but no purchase, with abandonment counters."""
    abandoned_df = sessions.filter_abandoned_sessions(_load_sessions(spark, data_dir))
    return abandoned_df.select(
        *_SESSION_KEYS, "end_ts", "cart_adds", "cart_removes", "failed_payments"
    )


def open_sessions_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open sessions with five or more product views and no cart additions."""
    at_risk_df = sessions.open_sessions_at_risk(_load_sessions(spark, data_dir))
    return at_risk_df.selectExpr(
        *_SESSION_KEYS, "product_views", "start_ts", "end_ts AS last_ts"
    )
