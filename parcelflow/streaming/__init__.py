"""Structured Streaming forms of the jobs: incremental loads, per-record running
totals with keyed state, event-time and wall-clock windows, and replays."""
