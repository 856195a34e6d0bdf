"""Marketplace analytics on Spark: warehouse, basket mining, segmentation and recommendation."""

__version__ = "0.1.0"
