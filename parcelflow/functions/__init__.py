"""Column-level functions: JSON envelopes and records, time, keys."""
