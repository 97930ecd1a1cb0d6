"""Structured Streaming jobs: incremental page ingestion and running word counts."""
