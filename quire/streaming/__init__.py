"""Structured Streaming jobs over the lookup log."""
