"""Structured Streaming jobs: ingestion, running statistics and alerts."""
