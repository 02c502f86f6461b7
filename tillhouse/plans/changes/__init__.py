"""Batch jobs that modify stored rows or incrementally update derived columns from those changes."""
