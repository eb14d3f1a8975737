"""Reusable DataFrame operators: metrics, ranking, relations, reshaping."""
