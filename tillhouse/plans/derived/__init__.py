"""Full recomputation of derived columns, and full-table reads and writes."""
