"""Campaign performance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import campaigns
from footfall.operators.audiences import label_sessions
from footfall.operators.sessions import session_table
from footfall.sources.tables import Tables


def compare_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, event rate, users and conversion for each campaign."""
    tables = Tables(spark, data_dir)
    return campaigns.compare_campaigns(tables.events(), tables.read("campaign_periods"))


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's lift in conversion, traffic and order value with its plan."""
    tables = Tables(spark, data_dir)
    periods_df = tables.read("campaign_periods")
    plans_df = tables.read("campaign_plans")
    return campaigns.campaign_lift(tables.events(), periods_df, plans_df)


def campaign_audience_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audiences detected during each campaign, with their share of its sessions."""
    tables = Tables(spark, data_dir)
    labelled_df = label_sessions(session_table(tables.events()))
    return campaigns.campaign_audience_mix(labelled_df, tables.read("campaign_periods"))
