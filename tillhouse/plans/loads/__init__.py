"""Bulk loads from the insert log."""
