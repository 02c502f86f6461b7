"""Incremental maintenance of stored tables from a log, one batch of new rows at a time.

These classes are shared by the batch jobs in `plans` and the streaming jobs in `streaming`.
"""
