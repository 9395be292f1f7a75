"""Data sources: stored tables, message topics, CSV snapshots and daily deliveries."""
