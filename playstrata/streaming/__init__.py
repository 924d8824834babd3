"""Structured Streaming jobs that update the warehouse layers as records arrive."""
