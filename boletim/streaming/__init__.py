"""Structured Streaming jobs: incremental ingestion, de-duplication, live marts and access counts."""
