"""Structured Streaming versions of the landing loads and running counts."""
