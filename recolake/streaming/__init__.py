"""Structured Streaming jobs that incrementally update the serving tables."""
