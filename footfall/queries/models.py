"""Model-based audiences, recommendations and forecasts. Each query retrains on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.learning import (
    forecast,
    lookalikes,
    profiles,
    propensity,
    recommendations,
    segments,
)
from footfall.runtime import new_folder
from footfall.sources.tables import Tables


def predict_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reported profile and the profile predicted from their behaviour."""
    return profiles.predict_profile(
        Tables(spark, data_dir).events(), new_folder(spark, "profiles")
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability for the last week's sessions, as of the first cart addition."""
    events_df = Tables(spark, data_dir).events()
    return propensity.purchase_propensity(events_df, new_folder(spark, "propensity"))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's similarity to premium buyers and select the top 5% of non-premium users."""
    events_df = Tables(spark, data_dir).events()
    return lookalikes.lookalike_audience(events_df, new_folder(spark, "lookalikes"))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight behavioural segments."""
    events_df = Tables(spark, data_dir).events()
    return segments.behaviour_clusters(events_df, new_folder(spark, "segments"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per user, holding out the last week's events."""
    events_df = Tables(spark, data_dir).events()
    return recommendations.recommend_products(
        events_df, new_folder(spark, "recommendations")
    )


def forecast_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's hourly event counts with a forecast from the preceding weeks."""
    events_df = Tables(spark, data_dir).events()
    return forecast.forecast_traffic(events_df, new_folder(spark, "forecast"))
