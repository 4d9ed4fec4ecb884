"""Structured Streaming forms of the ingest, touch, summary and digest jobs."""
