"""Structured Streaming jobs: status ingestion and sentiment serving."""
