"""Structured Streaming jobs: line sources, stream scoring and batch counts."""
