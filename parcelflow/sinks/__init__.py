"""Sinks: batch-idempotent tables, topics, console lines, progress."""
