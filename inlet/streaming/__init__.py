"""Structured Streaming jobs: micro-batch ingest, stream SQL and stateful dedup."""
