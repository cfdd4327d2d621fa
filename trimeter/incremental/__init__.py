"""Persisted tables that are updated incrementally, one load at a time, with exactly-once semantics."""
