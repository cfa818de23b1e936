"""User behaviour, profile and identity resolution queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import identity, loyalty, shoppers
from footfall.operators.sessions import session_table
from footfall.sources.tables import Tables


def frequent_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with three or more purchases on a single day."""
    return shoppers.frequent_in_window(Tables(spark, data_dir).events())


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose all-time product views are mostly in Electronics."""
    return shoppers.category_affinity(Tables(spark, data_dir).events())


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return loyalty.customer_value(Tables(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly cohort's returning users and buyers in every subsequent week."""
    return loyalty.cohort_retention(Tables(spark, data_dir).events())


def segment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's sessions per user, views, cart adds, purchase rate and order range."""
    return shoppers.segment_behaviour(session_table(Tables(spark, data_dir).events()))


def profile_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deviations from each profile's expected hours, order values and session lengths."""
    tables = Tables(spark, data_dir)
    events_df = tables.events()
    profiles_df = tables.read("shopper_profiles")
    return shoppers.profile_conformance(
        events_df, session_table(events_df), profiles_df
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids that are linked by shared clients, directly or transitively."""
    return identity.build_identity_clusters(Tables(spark, data_dir).read("shop_events"))
