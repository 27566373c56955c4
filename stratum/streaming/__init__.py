"""Structured Streaming ingest, dedup and running-count jobs."""
