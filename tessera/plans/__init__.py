"""Workload queries, each a function from input DataFrames to a result DataFrame."""
