"""Structured Streaming jobs for the ingestion pipeline and its monitoring."""
