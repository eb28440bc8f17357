"""Structured Streaming jobs that keep ingest tables current as logs arrive."""
