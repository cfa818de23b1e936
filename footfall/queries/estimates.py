"""Approximate aggregations that use bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import estimates
from footfall.operators.audiences import detections
from footfall.operators.sessions import session_table
from footfall.runtime import new_folder
from footfall.sources.outputs import AppendTable
from footfall.sources.tables import Tables


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per hour, day and week."""
    return estimates.estimate_active_users(Tables(spark, data_dir).events())


def approx_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly reach of every union of audiences from stored daily sketches."""
    detections_df = detections(session_table(Tables(spark, data_dir).events()))
    sketch_table = AppendTable(
        spark, new_folder(spark, "reach"), estimates.REACH_SKETCH_SCHEMA
    )
    sketch_table.write(estimates.build_reach_sketches(detections_df), load_no=0)
    return estimates.estimate_weekly_reach(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each profile's order value percentiles, alongside its premium orders."""
    return estimates.estimate_order_value_quantiles(Tables(spark, data_dir).events())


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: products with at least 1% of a day's views."""
    return estimates.estimate_top_products(Tables(spark, data_dir).events())
