"""Batch recommenders. Each scores all customers, items or requests at once."""
