"""Structured Streaming jobs: incremental landing and running counts over topics."""
