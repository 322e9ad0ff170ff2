"""Readers and writers for input tables, versioned output tables, databases and saved models."""
