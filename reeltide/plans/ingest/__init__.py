"""Ingestion and data quality checks for input files and click messages."""
