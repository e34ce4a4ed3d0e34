"""Streaming ingestion, aggregation, scoring and monitoring, with exactly-once semantics across restarts."""
