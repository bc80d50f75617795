"""Structured Streaming jobs that consume the record change feed."""
