"""Typed scans, writes and appends of the clinic tables."""
