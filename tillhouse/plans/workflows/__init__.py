"""End-to-end workflows that update the shop while keeping its tables consistent."""
