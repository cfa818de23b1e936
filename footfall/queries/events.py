"""Queries that filter and format the raw events. Incomplete rows are not dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.messages import replay_events, topics_table
from footfall.operators import events, render
from footfall.runtime import new_folder
from footfall.sources.tables import Tables


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("shop_events")


def product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product page views that specify a product."""
    views_df = events.product_views(_read_raw_events(spark, data_dir))
    return views_df.select("seq", "user_id", "ts", "product", "category")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all completed purchases with their order values."""
    purchases_df = events.purchases(_read_raw_events(spark, data_dir))
    return purchases_df.select("seq", "user_id", "ts", "product", "city", "price")


def payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payment attempts, successful or failed, with their order values."""
    attempts_df = events.payment_events(_read_raw_events(spark, data_dir))
    return attempts_df.select(
        "seq", "user_id", "ts", "product", "city", "price", "succeeded"
    )


def browse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each event counts as browsing, and as browsing in the focus category."""
    return events.browse_flags(_read_raw_events(spark, data_dir)).select(
        "seq", "is_browse", "in_category"
    )


def within_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return night-time events, from 22:00 up to 05:00."""
    night_events_df = events.within_hours(
        _read_raw_events(spark, data_dir), *events.NIGHT_HOURS
    )
    return night_events_df.select("seq", "user_id", "agent_type", "event_type", "ts")


def enrich_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date, hour, weekday and a weekend flag to each event."""
    raw_df = _read_raw_events(spark, data_dir)
    return events.enrich_calendar(raw_df.select("seq", "user_id", "event_type", "ts"))


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each event as a line of debug text."""
    return render.event_lines(_read_raw_events(spark, data_dir)).selectExpr(
        "seq", "payload AS line"
    )


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each event as a JSON message and read the messages back from the topic folders."""
    topics = topics_table(spark, new_folder(spark, "topics"))
    replay_events(_read_raw_events(spark, data_dir), topics, load_no=0)
    return topics.read()
