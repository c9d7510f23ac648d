"""Structured Streaming jobs and the state they maintain across micro-batches."""
