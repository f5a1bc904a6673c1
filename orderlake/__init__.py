"""Spark ETL from order messages to a star schema, with data quality checks, reports and models."""

__version__ = "0.1.0"
