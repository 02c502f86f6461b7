"""Readers for exports and logs, and table storage with atomic commits."""
