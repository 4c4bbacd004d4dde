"""Batch jobs. Each takes a session and a source of raw lines, and returns a DataFrame."""
