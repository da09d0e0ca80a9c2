"""Structured Streaming jobs over arriving clinic files."""
