"""Readers for raw feeds and typed tables, and storage for incrementally loaded tables."""
