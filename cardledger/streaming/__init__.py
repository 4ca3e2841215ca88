"""Structured Streaming jobs: incremental ingest and continuous request answering."""
