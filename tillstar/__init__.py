"""Retail sales warehousing on Spark: build a star schema and reports from point-of-sale records."""

__version__ = "0.1.0"
