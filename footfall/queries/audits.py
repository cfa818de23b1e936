"""Data quality checks on the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audits
from footfall.sources.tables import Tables


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag per event type, to help choose the streaming watermark delay."""
    return audits.compute_arrival_lag(Tables(spark, data_dir).events())


def shared_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids shared by multiple clients, whose visits get merged into one session."""
    return audits.shared_user_ids(Tables(spark, data_dir).events())


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, categories and prices in events that do not match the catalog."""
    tables = Tables(spark, data_dir)
    return audits.catalog_audit(
        tables.read("shop_events"), tables.read("product_catalog")
    )
