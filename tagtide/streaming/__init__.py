"""Structured Streaming ingestion of landed pages."""
