"""DataFrame operators: ordered running aggregates, windows, deduplication."""
