"""Clickstream metrics and audience segmentation for online shops, on Spark."""

__version__ = "0.1.0"
