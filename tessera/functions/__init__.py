"""Column-to-column building blocks: time of day, calendar and JSON payloads."""
