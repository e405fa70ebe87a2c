"""Durable sinks: Parquet tables with atomic, idempotent commits."""
