"""Incremental loads and running counts with Structured Streaming."""
