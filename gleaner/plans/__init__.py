"""Composed jobs that write tables: ingestion commits, compaction, refresh."""
