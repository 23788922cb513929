"""Structured Streaming ingestion of newly landed transaction files."""
