"""Structured Streaming versions of the feed ingest jobs."""
