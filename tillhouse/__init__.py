"""Tillhouse: a Spark pipeline for retail sales data, from CSV ingestion to serving tables and reports."""

__version__ = "0.1.0"
