"""Incremental ingest and stream-fed loading, as Structured Streaming queries."""
