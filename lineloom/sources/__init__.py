"""Readers for Parquet tables, database views, CSV exports and search responses."""
