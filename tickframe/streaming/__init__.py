"""Structured Streaming ingestion of bar deliveries."""
