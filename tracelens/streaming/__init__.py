"""Incremental loads and continuously maintained tables (Structured Streaming)."""
