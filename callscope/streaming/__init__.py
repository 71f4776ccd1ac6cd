"""Incremental stages as Structured Streaming queries with ``availableNow`` triggers."""
