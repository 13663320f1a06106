"""Structured Streaming ingestion and rollups."""
