"""Structured Streaming versions of the inspection and ingest jobs."""
