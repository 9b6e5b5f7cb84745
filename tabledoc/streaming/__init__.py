"""Structured Streaming file ingestion with exactly-once micro-batch writes."""
