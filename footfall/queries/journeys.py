"""Customer journey queries, from page view to cart to payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import co_views, journeys, page_value
from footfall.sources.tables import Tables


def high_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart additions with no purchase in the next 30 minutes."""
    unconverted_df = journeys.find_unconverted_cart_adds(
        Tables(spark, data_dir).events()
    )
    return unconverted_df.select("seq", "user_id", "ts", "product")


def payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed payment, flag whether the user completed a purchase within 30 minutes."""
    return journeys.compute_payment_recovery(Tables(spark, data_dir).events())


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to a cart addition and compute the time between the two."""
    return journeys.attribute_purchases(Tables(spark, data_dir).events())


def abandoned_cart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products left in the cart in each closed session."""
    return journeys.find_abandoned_cart_products(Tables(spark, data_dir).events())


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel stage: browse, cart, payment and purchase."""
    return journeys.session_funnel(Tables(spark, data_dir).events())


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, probability and mean delay of each event type transition."""
    return journeys.event_transitions(Tables(spark, data_dir).events())


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the five products most often viewed in the same session."""
    return co_views.find_co_viewed_products(Tables(spark, data_dir).events())


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that browsing from each product page ends in a purchase."""
    return page_value.compute_purchase_reach_probability(
        Tables(spark, data_dir).events()
    )
