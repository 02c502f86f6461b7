"""Read-only reports and lookups on the shop."""
