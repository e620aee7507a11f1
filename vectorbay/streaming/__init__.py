"""Structured Streaming jobs over the write feeds and the request log."""
