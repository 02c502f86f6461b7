"""Read-only data quality jobs that report violations of the shop's rules."""
