"""Readers and writers for Parquet tables, CSV reports, capture files, databases and merged tables."""
