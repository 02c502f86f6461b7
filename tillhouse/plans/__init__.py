"""Batch jobs. Each takes a session and a data directory and returns its result as a DataFrame.

Jobs that write tables also take `out_dir`, the output store. If it is omitted, they write to a new
subdirectory of the shared checkpoint directory.
"""
