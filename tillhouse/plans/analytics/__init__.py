"""Analyses of sales, products, customers and activity."""
