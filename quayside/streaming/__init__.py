"""Structured Streaming jobs. Each job persists a batch before marking it as consumed."""
