"""Readers and writers: Parquet tables, message topics and JSON-array files."""
