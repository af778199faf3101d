"""Structured Streaming jobs that process variant calls incrementally."""
