"""Structured Streaming jobs: page ingestion, current-listing upserts and
hourly keyword counts, each restartable from its checkpoint."""
