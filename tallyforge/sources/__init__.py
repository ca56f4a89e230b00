"""Readers and writers for Parquet tables, text, CSV, JSON Lines, databases and persistent tables."""
