"""Batch entry points. Each job reads from the given paths and publishes its results."""
