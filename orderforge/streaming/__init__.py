"""Structured Streaming jobs over extract batches as they land."""
