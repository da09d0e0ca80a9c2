"""Batch operators: rule checks, loading, referential actions, dedup, matching, sketches, models."""
